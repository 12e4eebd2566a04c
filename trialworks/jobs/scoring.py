"""Jobs that train and save models on connection records, and write features or scores.

Records are deduplicated by connection key. Records that a model cannot score are never
dropped silently: they are written to the ``set_aside`` table alongside the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame

from trialworks.functions.sql import literal, inline_rows
from trialworks.learning.classifiers import score, score_records, train
from trialworks.learning.data import LabelledRecords
from trialworks.operators.records import (
    filter_complete_records,
    filter_incomplete_records,
    deduplicate,
)
from trialworks.operators.saved_models import LinearModels, TreeModels
from trialworks.operators.slots import FeatureLayout, assemble_sparse_vectors
from trialworks.schema import CONNECTION_KEY, CONNECTION_SCHEMA, LABEL
from trialworks.session import map_concurrently
from trialworks.sources.folders import publishing
from trialworks.sources.tables import publish_tables, write_table


def train_and_save(
    history: DataFrame, learners: Mapping[str, Estimator], output: str
) -> dict[str, PipelineModel]:
    """Train the learners and save each fitted pipeline to ``output/<name>``.

    Each pipeline includes its category levels, column order and label encoding, so
    ``PipelineModel.load`` needs only that directory.
    """
    spark = history.sparkSession
    with publishing(spark, output) as staging:
        pipelines = train(LabelledRecords.of_connections(history), learners)
        map_concurrently(
            spark, lambda name: pipelines[name].save(f"{staging}/{name}"), pipelines
        )
    return pipelines


def check_reloaded_models(
    history: DataFrame,
    records: DataFrame,
    learners: Mapping[str, Estimator],
    output: str,
) -> DataFrame:
    """Train and save ``models``, reload them and write their ``scores`` for the records.

    Each row also has ``probability_fitted``, the model's probability before it was saved.
    """
    fitted_models = train_and_save(history, learners, f"{output}/models")
    reloaded_models = map_concurrently(
        records.sparkSession,
        lambda name: PipelineModel.load(f"{output}/models/{name}"),
        fitted_models,
    )
    # Score all models in one pass. Each overwrites the attributes, so keep a copy in a struct.
    scored = filter_complete_records(records, CONNECTION_SCHEMA).selectExpr(
        "struct(*) AS raw"
    )
    model_exprs = []
    for i, (name, reloaded_model) in enumerate(
        zip(fitted_models, reloaded_models, strict=True)
    ):
        for alias, pipeline in (
            (f"fitted{i}", fitted_models[name]),
            (f"loaded{i}", reloaded_model),
        ):
            scored = score(
                pipeline, scored.selectExpr("raw.*", "*"), scored.columns
            ).selectExpr(
                *scored.columns,
                f"probability AS {alias}",
                f"prediction AS {alias}_prediction",
            )
        model_exprs.append(
            {
                "model": literal(name),
                "probability_fitted": f"fitted{i}",
                "probability": f"loaded{i}",
                "prediction": f"loaded{i}_prediction",
            }
        )
    wide_scores = scored.selectExpr(
        f"raw.{CONNECTION_KEY}", f"raw.{LABEL}", "* EXCEPT (raw)"
    )
    scores = (
        deduplicate(wide_scores, CONNECTION_KEY)
        .selectExpr(CONNECTION_KEY, LABEL, inline_rows(model_exprs))
        .selectExpr("model", "* EXCEPT (model)")
    )
    return write_table(scores, f"{output}/scores")


def score_with_pipeline(
    pipeline: PipelineModel, records: DataFrame, output: str
) -> DataFrame:
    """Score records with a fitted pipeline and write ``scores``."""
    scores = score_records(pipeline, records, [CONNECTION_KEY, LABEL])
    return _publish(records, output, scores=deduplicate(scores, CONNECTION_KEY))


def score_with_linear_models(
    models: DataFrame, records: DataFrame, output: str
) -> DataFrame:
    """Score records with saved logistic models and write ``scores``."""
    scores = LinearModels.load(models, CONNECTION_SCHEMA).score(records, CONNECTION_KEY)
    return _publish(records, output, scores=scores)


def score_with_trees(nodes: DataFrame, records: DataFrame, output: str) -> DataFrame:
    """Score all records, including incomplete ones, with saved trees and write ``scores``."""
    scores = TreeModels.load(nodes, CONNECTION_SCHEMA).score(records, CONNECTION_KEY)
    return publish_tables(records.sparkSession, output, scores=scores)[0]


def store_feature_vectors(
    history: DataFrame, records: DataFrame, output: str
) -> DataFrame:
    """Write ``vectors``: one sparse vector per record, using category levels from ``history``."""
    layout = FeatureLayout.learn(history, CONNECTION_SCHEMA)
    attributes = records.selectExpr(CONNECTION_KEY, *CONNECTION_SCHEMA.attributes)
    indexed = layout.dictionary.index(
        filter_complete_records(attributes, CONNECTION_SCHEMA)
    )
    vectors = assemble_sparse_vectors(
        deduplicate(indexed, CONNECTION_KEY), CONNECTION_KEY, layout
    )
    return _publish(records, output, vectors=vectors)


def _publish(records: DataFrame, output: str, **tables: DataFrame) -> DataFrame:
    incomplete_records = deduplicate(
        filter_incomplete_records(records, CONNECTION_SCHEMA), CONNECTION_KEY
    )
    return publish_tables(
        records.sparkSession, output, **tables, set_aside=incomplete_records
    )[0]
