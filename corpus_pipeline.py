"""Pipeline that transforms raw documents into a packed training sequence layout.

Each stage takes the Spark session, the previous stage's output and the table directory. Every
stage except the last returns the documents schema and drops any extra columns. Null and empty
texts are filtered out in the first stage, and duplicate rows in the third. Null ids, languages and
sources are treated like any other value, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.llm.boilerplate import BoilerplateRules, remove_boilerplate
from trialworks.llm.mixing import cyclic_weights, mix_sources
from trialworks.llm.quality import filter_by_quality
from trialworks.llm.queries import SOURCE_WEIGHTS, build_packing_layout
from trialworks.llm.simhash import drop_near_duplicates
from trialworks.llm.tables import DOCUMENT_COLUMNS, DOCUMENTS, ensure_parallelism
from trialworks.sources.tables import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range."""
    return filter_by_quality(_prepare_documents(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate cross-site lines, keeping each in its first document so no text is lost."""
    cleaned_df = remove_boilerplate(
        _prepare_documents(docs), BoilerplateRules(spare_first=True)
    )
    return cleaned_df.select(DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(_prepare_documents(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Upsampled copies keep their id."""
    return mix_sources(_prepare_documents(docs), cyclic_weights(SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token pieces of every row, including duplicates, into training sequences."""
    return build_packing_layout(_prepare_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(docs.select(DOCUMENT_COLUMNS))
