"""Schemas and readers for the corpus tables used by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.sources.catalog import Table

DOCUMENTS = Table(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)
CONVERSATIONS = Table(
    "conversations", "conv_id long, turn long, role string, text string"
)
EMBEDDINGS = Table("embeddings", "vec_id long, embedding array<float>")

DOCUMENT_COLUMNS = [column.split()[0] for column in DOCUMENTS.columns.split(",")]

# Each running task holds several copies of a batch off-heap, where Spark cannot spill them.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(DOCUMENTS.read(spark, data_dir))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores; otherwise return it unchanged.

    As a side effect, this sets a small Arrow batch size for the session unless one is already
    configured.
    """
    spark = df.sparkSession
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
