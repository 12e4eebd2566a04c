"""Cache records once and re-encode them for many train/test splits.

Scanning, validating and indexing a record costs far more than assigning its feature indices. The
records are therefore cached as compressed Arrow blocks, indexed by the category levels of the full
dataset, with partitioning and order preserved. A trial only remaps those indices to the ones
fitted on its training split. Only fitting needs feature vectors; the standard classifiers score
the blocks directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trialworks.functions.sql import alias_columns, index_of, quoted
from trialworks.learning.column_models import Scorer
from trialworks.learning.data import Encoding, LabelledRecords
from trialworks.learning.features import TARGET_COL
from trialworks.operators.slots import FeatureLayout
from trialworks.operators.splits import TRAIN_FRACTION, is_train
from trialworks.schema import LABEL
from trialworks.session import cached, default_settings
from trialworks.vocabulary import SPLITS, TEST, TRAIN

# Number of blocks (10,000 records each by default) aggregated at once when counting equal scores.
BLOCKS_PER_COUNT = 32
# Blocks guaranteed not to exceed this size can skip the per-row Arrow batch size check.
SMALL_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class TrialRecords:
    """Cached blocks of attributes indexed by ``layout``, the target and a train flag per trial."""

    records: DataFrame
    blocks: DataFrame
    layout: FeatureLayout

    def sides(self, seed: int, encoding: Encoding) -> dict[str, DataFrame]:
        """Return each split of a trial, with the same rows ``encoding.encode`` would produce."""
        layout = encoding.encoder.layout()
        schema = encoding.encode(self.records).schema
        return {split: self._examples(seed, split, layout, schema) for split in SPLITS}

    def score_counts(
        self, seed: int, splits: Sequence[str], layout: FeatureLayout, scorer: Scorer
    ) -> DataFrame:
        """Score the given splits, returning ``split`` and the ``score_examples`` columns.

        Each row represents ``n_rows`` records with equal scores, aggregated without a shuffle.
        """
        read_blocks = self._reader(seed, splits, layout)
        schema = "in_train boolean, label int, raw_score double, probability double, n_rows long"
        *group_cols, count_col = StructType.fromDDL(schema).names

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns, target, in_train in read_blocks(batches):
                yield pa.record_batch([in_train, target, *scorer(columns)], group_cols)

        def count_by_score(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batched(score(batches), BLOCKS_PER_COUNT):
                grouped = pa.Table.from_batches(chunk).group_by(
                    group_cols, use_threads=False
                )
                counts = grouped.aggregate([([], "count_all")])
                yield from counts.rename_columns([*group_cols, count_col]).to_batches()

        return self.blocks.mapInArrow(count_by_score, schema).selectExpr(
            f"if(in_train, '{TRAIN}', '{TEST}') AS split",
            *group_cols[1:],
            "int(probability > 0.5D) AS prediction",
            count_col,
        )

    def prediction_counts(
        self, seed: int, splits: Sequence[str], layout: FeatureLayout, scorer: Scorer
    ) -> DataFrame:
        """Like ``score_counts`` but without the scores, so each task emits at most eight rows."""
        read_blocks = self._reader(seed, splits, layout)
        schema = "in_train int, label int, prediction int, n_rows long"
        names = StructType.fromDDL(schema).names

        def compute_confusion_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((2, 2, 2), np.int64)
            for columns, target, in_train in read_blocks(batches):
                _, probability = scorer(columns)
                cells = 4 * in_train + 2 * target + (probability > 0.5)
                counts += np.bincount(cells, minlength=counts.size).reshape(
                    counts.shape
                )
            nonzero = np.nonzero(counts)
            yield pa.record_batch(
                [*np.array(nonzero, np.int32), counts[nonzero]], names
            )

        return self.blocks.mapInArrow(compute_confusion_counts, schema).selectExpr(
            f"if(in_train = 1, '{TRAIN}', '{TEST}') AS split", *names[1:]
        )

    def _examples(
        self, seed: int, split: str, layout: FeatureLayout, schema: StructType
    ) -> DataFrame:
        names = schema.names
        vector_type = to_arrow_type(VectorUDT.sqlType())
        offsets = np.array([*layout.offsets.values()], np.int32)
        width = layout.width
        one_hot_indices = [
            i for i, name in enumerate(layout.offsets) if name in layout.one_hot
        ]
        read_blocks = self._reader(seed, [split], layout)

        def build_sparse_vectors(columns: list[np.ndarray]) -> pa.StructArray:
            n_rows = len(columns[0])
            indices = np.tile(offsets, (n_rows, 1))
            for i in one_hot_indices:
                indices[:, i] += columns[i]
                columns[i] = np.ones(n_rows)
            values = np.array(columns, np.float64).T.ravel()
            nonzero = np.flatnonzero(values != 0)
            indptr = np.searchsorted(
                nonzero, np.arange(n_rows + 1) * len(offsets)
            ).astype(np.int32)
            lists = [
                pa.ListArray.from_arrays(
                    indptr, array.take(nonzero), vector_type[name].type
                )
                for name, array in {"indices": indices, "values": values}.items()
            ]
            sparse_tag = np.zeros(n_rows, np.int8)
            size = np.full(n_rows, width, np.int32)
            return pa.StructArray.from_arrays(
                [sparse_tag, size, *lists], fields=[*vector_type]
            )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for columns, target, _ in read_blocks(batches):
                yield pa.record_batch([build_sparse_vectors(columns), target], names)

        return self.blocks.mapInArrow(encode, schema)

    def _reader(
        self, seed: int, splits: Sequence[str], layout: FeatureLayout
    ) -> Callable:
        """Return a reader yielding each block's remapped attributes, target and train flag."""
        flag_col = _train_flag_column(seed)
        n_attributes = len(layout.offsets)
        include_train = TRAIN in splits
        include_test = TEST in splits
        index_mappings = {
            i: self._translation(name, layout)
            for i, name in enumerate(layout.offsets)
            if name in layout.schema.symbolic
        }

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            for block in (block for batch in batches for block in batch["block"]):
                rows = pa.ipc.open_stream(
                    block.as_buffer(), options=options
                ).read_next_batch()
                in_train = rows[flag_col].to_numpy(zero_copy_only=False)
                selected = np.flatnonzero(
                    np.where(in_train, include_train, include_test)
                )
                arrays = [
                    *(col.to_numpy() for col in rows.columns[: n_attributes + 1]),
                    in_train,
                ]
                if len(selected) < len(rows):
                    arrays = [array.take(selected) for array in arrays]
                *columns, target, in_train = arrays
                for i, mapping in index_mappings.items():
                    columns[i] = mapping.take(columns[i])
                yield columns, target, in_train

        return read_blocks

    def _translation(self, name: str, layout: FeatureLayout) -> np.ndarray:
        """Return a lookup array mapping an attribute's cached indices to those of ``layout``."""
        index_by_level = {
            level: i for i, level in enumerate(layout.dictionary.levels[name])
        }
        levels = [*self.layout.dictionary.levels[name], None]
        return np.array(
            [index_by_level.get(level, len(index_by_level)) for level in levels],
            np.int32,
        )


@contextmanager
def trial_records(
    data: LabelledRecords, whole: Encoding, key: str, seeds: Iterable[int]
) -> Iterator[TrialRecords]:
    """Cache the records until the context exits. ``whole`` is the encoding of the full dataset."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    layout = whole.encoder.layout()
    flags = {_train_flag_column(seed): is_train(key, seed) for seed in seeds}
    flagged = data.records.select("*", *alias_columns(**flags))
    indexed = layout.dictionary.index(flagged).selectExpr(
        *(f"{quoted(name)} AS _input{i}" for i, name in enumerate(layout.offsets)),
        f"{index_of(data.classes, LABEL)} AS {TARGET_COL}",
        *map(quoted, flags),
    )
    partitioned = whole.spread(indexed, flagged, TRAIN_FRACTION)
    with cached(partitioned.mapInArrow(serialize_batches, "block binary")) as blocks:
        if flags:
            # Materialize the cache now so that it does not count towards any trial's timing.
            with default_settings(data.spark, _arrow_batch_conf(partitioned)):
                blocks.count()
        yield TrialRecords(data.records, blocks, layout)


def _arrow_batch_conf(numeric_df: DataFrame) -> dict[str, str]:
    """Disable the byte limit for small batches, as it makes Spark re-measure all columns per row."""
    n_rows = int(
        numeric_df.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    is_small = 0 < 8 * len(numeric_df.columns) * n_rows <= SMALL_BLOCK_BYTES
    return (
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
        if is_small
        else {}
    )


def _train_flag_column(seed: int) -> str:
    return f"_in_train{seed}"
