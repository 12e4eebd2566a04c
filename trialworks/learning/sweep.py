"""Fit multiple estimators on the same seeded splits, saving each run as it completes."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
)
from pyspark.sql import DataFrame

from trialworks.functions.sql import literal, alias_columns
from trialworks.learning.classifiers import score_examples, settings_of, timed
from trialworks.learning.column_models import (
    Scorer,
    Tree,
    make_logistic_scorer,
    make_tree_scorer,
)
from trialworks.learning.data import Encoding, LabelledRecords
from trialworks.learning.inspection import summarize_model
from trialworks.learning.trials import TrialRecords, trial_records
from trialworks.operators.slots import FeatureLayout
from trialworks.operators.splits import is_train
from trialworks.session import (
    COUNTING_SETTINGS,
    WIDE_ROW_SETTINGS,
    cached,
    default_settings,
    map_concurrently,
)
from trialworks.sources.folders import list_child_names, publishing, write_small_file
from trialworks.sources.tables import write_table
from trialworks.vocabulary import COEFFICIENTS, SPLITS, TRAIN

# Maximum concurrent fits for jobs that don't report timings, memory permitting.
MAX_CONCURRENT_UNTIMED_FITS = 6
# A fit caches about 300 MB per full task; anything that doesn't fit in memory is reread from disk.
CACHED_TASKS_PER_CORE = 4

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

RUN_COLUMNS = (
    "trial long, model string, settings string, records_checksum long, attempt int,"
    " n_usable long, n_test long, train_accuracy double, test_accuracy double,"
    " encode_sec double, fit_sec double, score_sec double,"
    f" {COEFFICIENTS} string, model_intercept double, n_nonzero int,"
    " tree_depth int, num_nodes int"
)
SCORE_COLUMNS = (
    "trial long, model string, split string,"
    " label int, raw_score double, probability double, prediction int, n_rows long"
)


@dataclass(frozen=True)
class _Trial:
    """One seed's encoded splits (``sides``) and the metadata shared by its runs (``facts``)."""

    seed: int
    records: TrialRecords
    layout: FeatureLayout
    sides: Mapping[str, DataFrame]
    facts: dict


@dataclass(frozen=True)
class Sweep:
    """A resumable experiment on labelled records, split by ``key``, with runs saved under ``path``.

    Each run's directory is committed atomically on completion, so an interrupted sweep resumes
    where it stopped and rerunning a finished one changes nothing. Runs saved for different
    records or settings are rejected. Each run scores the splits in ``sides``. With
    ``keep_scores``, it also saves score frequencies for computing further metrics.
    """

    data: LabelledRecords
    key: str
    learners: Mapping[str, Estimator]
    seeds: Sequence[int]
    path: str
    keep_scores: bool = False
    sides: Sequence[str] = SPLITS

    def pending(self) -> list[tuple[int, str]]:
        """Return the (seed, estimator name) pairs with no saved run, in execution order."""
        saved_folders = set(list_child_names(self.data.spark, self.path))
        all_runs = [(seed, name) for seed in self.seeds for name in self.learners]
        return [run for run in all_runs if _run_folder(*run) not in saved_folders]

    def run(
        self,
        max_runs: int | None = None,
        concurrent_fits: int = 1,
        after_trial: Callable[[int], None] | None = None,
    ) -> Sweep:
        """Execute the pending runs, up to ``max_runs`` if given.

        One pass fits each trial's encoding on its own train split, and a second pass reads the
        records for all trials. Each train split is then encoded once for all estimators, and
        ``after_trial`` is called with the trial's seed when they finish.
        With ``concurrent_fits`` above 1, fits run in parallel, within a trial before across trials.
        This uses idle cores, but the recorded timings then include resource contention.
        Large fits already saturate the cores, so concurrency is reduced to limit memory use.
        """
        data, names_by_seed = self.data, {}
        for seed, name in self.pending()[:max_runs]:
            names_by_seed.setdefault(seed, []).append(name)
        train_predicates = [is_train(self.key, seed) for seed in names_by_seed]
        with default_settings(data.spark, COUNTING_SETTINGS):
            full_encoding, *trial_encodings = data.learn_encodings(
                train_predicates, self.key
            )
        encodings = dict(zip(names_by_seed, trial_encodings, strict=True))
        metadata = {
            "records_checksum": full_encoding.checksum,
            "n_usable": full_encoding.n_rows,
        }
        metadata["attempt"] = self._next_attempt(full_encoding.checksum)
        n_tasks = full_encoding.n_tasks(data.spark)
        n_cores = data.spark.sparkContext.defaultParallelism
        concurrent_fits = min(
            concurrent_fits, max(1, CACHED_TASKS_PER_CORE * n_cores // n_tasks)
        )
        fits_per_trial = min(concurrent_fits, self._n_fits_per_trial())

        def run_trial(seed: int) -> None:
            self._run_trial(
                records,
                seed,
                encodings[seed],
                names_by_seed[seed],
                metadata,
                fits_per_trial,
            )
            if after_trial:
                after_trial(seed)

        # Read the files into enough partitions to avoid repartitioning for every trial.
        min_partitions = max(n_tasks, n_cores)
        with (
            default_settings(
                data.spark,
                WIDE_ROW_SETTINGS | {_MIN_PARTITIONS_KEY: str(min_partitions)},
            ),
            trial_records(data, full_encoding, self.key, names_by_seed) as records,
        ):
            map_concurrently(
                data.spark, run_trial, names_by_seed, concurrent_fits // fits_per_trial
            )
        return self

    def runs(self) -> DataFrame:
        """Return one row per saved run, with schema ``RUN_COLUMNS``."""
        return self.data.spark.read.schema(RUN_COLUMNS).json(self._stored("run.json"))

    def scores(self) -> DataFrame:
        """Return all saved scores as ``SCORE_COLUMNS``; ``n_rows`` is each score's frequency."""
        return self.data.spark.read.schema(SCORE_COLUMNS).parquet(
            *self._stored("scores")
        )

    def _stored(self, artifact: str) -> list[str]:
        """Return the ``artifact`` path of each saved run, ignoring other seeds and estimators."""
        expected_folders = {
            _run_folder(seed, name) for seed in self.seeds for name in self.learners
        }
        folders = list_child_names(self.data.spark, self.path)
        return [
            f"{self.path}/{folder}/{artifact}"
            for folder in folders
            if folder in expected_folders
        ]

    def _next_attempt(self, checksum: int) -> int:
        """Validate the saved runs' checksums and settings, then return the next attempt number."""
        if not self._stored("run.json"):
            return 1
        saved_runs = (
            self.runs()
            .select("model", "settings", "records_checksum", "attempt")
            .collect()
        )
        for run in saved_runs:
            if run.records_checksum != checksum:
                raise ValueError(
                    f"the runs in {self.path} were made from other records"
                )
            if run.settings != settings_of(self.learners[run.model]):
                raise ValueError(
                    f"the {run.model} runs in {self.path} were made by {run.settings}"
                )
        return max(run.attempt for run in saved_runs) + 1

    def _run_trial(
        self,
        records: TrialRecords,
        seed: int,
        encoding: Encoding,
        names: Sequence[str],
        metadata: dict,
        n_threads: int,
    ) -> None:
        splits = records.sides(seed, encoding)
        with cached(splits[TRAIN]) as train_df:
            n_train, encode_sec = timed(train_df.count)
            trial_metadata = metadata | {
                "n_test": metadata["n_usable"] - n_train,
                "encode_sec": encode_sec,
            }
            trial = _Trial(
                seed, records, encoding.encoder.layout(), splits, trial_metadata
            )
            self._run_learners(trial, names, n_threads)

    def _n_fits_per_trial(self) -> int:
        return len(self.learners)

    def _run_learners(
        self, trial: _Trial, names: Sequence[str], n_threads: int
    ) -> None:
        map_concurrently(
            self.data.spark, partial(self._run_learner, trial), names, n_threads
        )

    def _run_learner(self, trial: _Trial, name: str) -> None:
        model, fit_sec = timed(self.learners[name].copy().fit, trial.sides[TRAIN])
        model_stats = {"fit_sec": fit_sec} | summarize_model(model)
        if isinstance(model, LogisticRegressionModel):
            model_stats["n_nonzero"] = int(model.coefficients.numNonzeros())
        if scorer := self._scorer(model, trial.layout):
            counts = self._counts(trial, scorer)
        else:
            split_scores = (
                score_examples(model, trial.sides[split], [f"'{split}' AS split"])
                for split in self.sides
            )
            scores = reduce(DataFrame.union, split_scores)
            counts = scores.groupBy(scores.columns).agg(
                *alias_columns(n_rows="count(*)")
            )
        self._store(trial, name, model_stats, counts)

    def _scorer(self, model: Transformer, layout: FeatureLayout) -> Scorer | None:
        """Return a column-based scorer, or None if the model requires feature vectors."""
        if isinstance(model, LogisticRegressionModel):
            return make_logistic_scorer(model, layout)
        if isinstance(model, DecisionTreeClassificationModel):
            return make_tree_scorer(Tree.of(self.data.spark, model), layout)
        return None

    def _counts(self, trial: _Trial, scorer: Scorer) -> DataFrame:
        """Score every record and return counts. Scores stay task-local unless ``keep_scores``."""
        count_fn = (
            trial.records.score_counts
            if self.keep_scores
            else trial.records.prediction_counts
        )
        return count_fn(trial.seed, self.sides, trial.layout, scorer)

    def _store(
        self, trial: _Trial, name: str, model_stats: dict, counts: DataFrame
    ) -> None:
        seed = trial.seed
        run = {
            "trial": seed,
            "model": name,
            "settings": settings_of(self.learners[name]),
        }
        run |= trial.facts | model_stats
        counts = counts.selectExpr(
            f"{seed}L AS trial", f"{literal(name)} AS model", "*"
        )
        with publishing(
            self.data.spark, f"{self.path}/{_run_folder(seed, name)}"
        ) as staging_dir:
            accuracies, run["score_sec"] = timed(self._assess, counts, staging_dir)
            write_small_file(
                self.data.spark, f"{staging_dir}/run.json", json.dumps(run | accuracies)
            )

    def _assess(self, counts: DataFrame, output_dir: str) -> dict[str, float | None]:
        if self.keep_scores:
            counts = write_table(counts, f"{output_dir}/scores")
        accuracy_exprs = [
            f"try_divide(sum(if(split = '{split}' AND label = prediction, n_rows, 0)),"
            f" sum(if(split = '{split}', n_rows, 0))) AS {split}_accuracy"
            for split in SPLITS
        ]
        return counts.selectExpr(*accuracy_exprs).first().asDict()


class DepthSweep(Sweep):
    """A sweep of decision trees that differ only in max depth.

    The trees share their upper levels, so each trial fits only the deepest and truncates it to
    each depth. Each tree is scored and saved as its own run, with the shared fit time.
    """

    def _n_fits_per_trial(self) -> int:
        return 1

    def _run_learners(
        self, trial: _Trial, names: Sequence[str], n_threads: int
    ) -> None:
        max_depths = {name: self.learners[name].getMaxDepth() for name in names}
        learner = self.learners[max(max_depths, key=max_depths.get)].copy()
        model, fit_sec = timed(learner.fit, trial.sides[TRAIN])
        deepest_tree = Tree.of(self.data.spark, model)
        for name, max_depth in max_depths.items():
            tree = deepest_tree.top(max_depth)
            model_stats = {
                "fit_sec": fit_sec,
                "tree_depth": tree.depth,
                "num_nodes": len(tree.nodes()),
            }
            self._store(
                trial,
                name,
                model_stats,
                self._counts(trial, make_tree_scorer(tree, trial.layout)),
            )


def _run_folder(seed: int, name: str) -> str:
    return f"run_{seed}_{name}"
