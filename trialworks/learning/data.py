"""Training data for binary classifiers and the feature encodings fitted on it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

from trialworks.functions.sql import alias_columns, is_in, quoted
from trialworks.learning.features import FEATURES_COL, TARGET_COL, FeatureEncoder
from trialworks.operators.levels import InMemoryLevelDictionary, level_counts
from trialworks.operators.records import filter_complete_records
from trialworks.schema import CONNECTION_CLASSES, CONNECTION_SCHEMA, LABEL, RecordSchema
from trialworks.session import WIDE_ROW_SETTINGS, cached, default_settings

# Each categorical level becomes a model parameter, and the model must fit on a single machine.
MAX_MODEL_LEVELS = 2_000_000
MAX_MODEL_LEVEL_BYTES = 64_000_000

# Tree training uses four bytes per feature per record, roughly 30 times the Parquet size.
SLOTS_PER_TASK = 1 << 26
# Rebalancing is only worth a shuffle once a partition exceeds SLOTS_PER_TASK by this factor.
MAX_TASK_SKEW = 1.25


class Encoding(NamedTuple):
    """A fitted encoder, its training row count, and an optional checksum of the full dataset."""

    encoder: FeatureEncoder
    n_rows: int
    checksum: int = 0

    def encode(self, records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode records as ``features`` and ``target``, passing through the ``keep`` columns."""
        return self.encoder.transform(records).selectExpr(
            *keep, FEATURES_COL, TARGET_COL
        )

    def n_tasks(self, spark: SparkSession) -> int:
        """Return the minimum number of training tasks.

        If this exceeds the core count, it is rounded up to a multiple of it to balance the load.
        """
        n_tasks = -(-self.n_rows * self.encoder.layout().width // SLOTS_PER_TASK)
        n_cores = spark.sparkContext.defaultParallelism
        return n_tasks if n_tasks <= n_cores else n_tasks + -n_tasks % n_cores

    def spread(self, df: DataFrame, records: DataFrame, share: float = 1) -> DataFrame:
        """Partition ``df``, derived from ``records``, for training on a fraction ``share`` of it.

        Repartitions only if there are fewer partitions than ``n_tasks`` or one is oversized. Such
        skew occurs when files have fewer row groups than input splits, leaving most splits empty.
        """
        n_tasks = self._replace(n_rows=round(share * self.n_rows)).n_tasks(
            records.sparkSession
        )
        if n_tasks > 1 and (
            records.rdd.getNumPartitions() < n_tasks
            or share * self._most_slots(records) > MAX_TASK_SKEW * SLOTS_PER_TASK
        ):
            # Trees sample thresholds by row position, so sort after the shuffle for determinism.
            sort_key = xxhash64(*map(quoted, df.columns))
            return df.repartition(n_tasks).sortWithinPartitions(sort_key)
        return df

    @contextmanager
    def examples(
        self, records: DataFrame, keep: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Yield encoded training data, repartitioned if needed and cached within the context."""
        with cached(self.spread(self.encode(records, keep), records)) as train_df:
            yield train_df

    def _most_slots(self, records: DataFrame) -> int:
        with default_settings(records.sparkSession, WIDE_ROW_SETTINGS):
            partition_sizes = (
                records.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
            max_partition_rows = partition_sizes.agg(F.max("count")).first()[0] or 0
        return max_partition_rows * self.encoder.layout().width


@dataclass(frozen=True)
class LabelledRecords:
    """Complete records whose label is in ``classes``, the labels of class 0 and class 1.

    Fitting an encoding raises ``ValueError`` if the number of levels exceeds ``max_levels`` or
    their total size exceeds ``max_level_bytes``.
    """

    records: DataFrame
    schema: RecordSchema
    classes: tuple[str, ...]
    max_levels: int = MAX_MODEL_LEVELS
    max_level_bytes: int = MAX_MODEL_LEVEL_BYTES

    @classmethod
    def among(
        cls,
        records: DataFrame,
        schema: RecordSchema,
        classes: Sequence[str] | None = None,
    ) -> LabelledRecords:
        """Filter to complete records in ``classes`` (default: the two most frequent labels)."""
        complete_df = filter_complete_records(records, schema)
        if classes is None:
            label_counts = complete_df.groupBy(LABEL).agg(
                *alias_columns(n_rows="count(*)")
            )
            classes = [row[LABEL] for row in get_top_two_labels(label_counts)]
        return cls(complete_df.filter(is_in(LABEL, classes)), schema, tuple(classes))

    @classmethod
    def of_connections(cls, records: DataFrame) -> LabelledRecords:
        """Filter to complete connection records labelled as normal or attack."""
        return cls.among(records, CONNECTION_SCHEMA, CONNECTION_CLASSES)

    @property
    def spark(self) -> SparkSession:
        return self.records.sparkSession

    def learn_encodings(
        self, subsets: Sequence[str] = (), key: str | None = None
    ) -> list[Encoding]:
        limits = (self.max_levels, self.max_level_bytes)
        return learn_encodings(
            self.records, self.schema, self.classes, subsets, key, *limits
        )

    def learn_encoding(self) -> Encoding:
        return self.learn_encodings()[0]


def learn_encodings(
    records: DataFrame,
    schema: RecordSchema,
    classes: Sequence[str] = (),
    subsets: Sequence[str] = (),
    key: str | None = None,
    max_levels: int = MAX_MODEL_LEVELS,
    max_level_bytes: int = MAX_MODEL_LEVEL_BYTES,
) -> list[Encoding]:
    """Return the encoding of the full dataset, followed by one per SQL predicate in ``subsets``.

    All encodings are fitted in a single pass. If ``key`` is given, the same pass also computes
    an order-independent checksum of all records.
    """
    predicates = {f"_in_subset{i}": predicate for i, predicate in enumerate(subsets)}
    # Keep 20 bits of each record's hash so that the sum over trillions of records fits in a long.
    hash_expr = (
        f"hash({', '.join(map(quoted, (key, *schema.columns)))}) & 1048575"
        if key
        else "0"
    )
    counts_df = level_counts(
        records, [*schema.symbolic, LABEL], **predicates, _digest=hash_expr
    )
    with cached(counts_df):
        size_df = counts_df.selectExpr("count(*)", "nvl(sum(octet_length(level)), 0)")
        n_levels, n_bytes = size_df.first()
        if n_levels > max_levels or n_bytes > max_level_bytes:
            raise ValueError(
                f"{n_levels:,} levels of {n_bytes:,} bytes are too much for a model"
            )
        rows = counts_df.collect()
    checksum = sum(row["_digest"] for row in rows if row.column_name == LABEL) % 2**63
    encodings = []
    for count_col in ("n_rows", *predicates):
        counts = [(row.column_name, row.level, row[count_col]) for row in rows]
        n_rows = sum(n for name, _, n in counts if name == LABEL)
        if n_rows == 0:
            raise ValueError("there are no usable records to train on")
        levels = InMemoryLevelDictionary.from_counts(schema.symbolic, counts)
        encodings.append(
            Encoding(FeatureEncoder.of(schema, levels, classes), n_rows, checksum)
        )
    return encodings


def get_top_two_labels(label_counts: DataFrame) -> list[Row]:
    """Return the rows of the two labels with the highest ``n_rows``, as class 0 and class 1.

    Expects one row per label. Ties are broken by label in code point order.
    """
    labelled_df = label_counts.filter(f"{LABEL} IS NOT NULL")
    rows = labelled_df.orderBy(["n_rows", LABEL], ascending=[False, True]).take(2)
    if len(rows) < 2:
        labels = [row[LABEL] for row in rows]
        raise ValueError(
            f"training needs two labels, but the usable records have {labels}"
        )
    return rows
