"""Named queries that run the corpus operators on full tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from trialworks.llm.boilerplate import remove_boilerplate
from trialworks.llm.chat import format_windows
from trialworks.llm.licences import scan_licences
from trialworks.llm.mixing import cyclic_weights, plan_mix
from trialworks.llm.neighbours import find_nearest_neighbours
from trialworks.llm.packing import PackingSettings, pack_pieces
from trialworks.llm.pii.examples import generate_synthetic_examples
from trialworks.llm.pii.redaction import fit_detector, redact
from trialworks.llm.pii.rules import RULE_KINDS
from trialworks.llm.pseudo_likelihood import fit_masked_model, with_pseudo_likelihood
from trialworks.llm.quality import COUNT_COLUMNS, PERPLEXITY_COLUMNS, assess_quality
from trialworks.llm.simhash import find_near_duplicate_groups
from trialworks.llm.tables import CONVERSATIONS, EMBEDDINGS, read_documents
from trialworks.llm.token_pieces import tokenize_into_pieces

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_ID_STEP = 20


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model fitted on the full corpus."""
    documents = read_documents(spark, data_dir)
    model = fit_masked_model(documents)
    return with_pseudo_likelihood(documents.select("doc_id", "text"), model).drop(
        "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, perplexities, per-language bounds and filter result."""
    _, quality_df = assess_quality(read_documents(spark, data_dir))
    band_cols = [
        "lang",
        *(
            prefix + name
            for name in PERPLEXITY_COLUMNS
            for prefix in ("", "min_", "max_")
        ),
    ]
    return quality_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *band_cols
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with their loss spans."""
    return format_windows(CONVERSATIONS.read(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    # Use the stored schema to preserve the vectors' single or double precision.
    vectors = spark.read.parquet(EMBEDDINGS.path_in(data_dir))
    return find_nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {QUERY_ID_STEP} = 0")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's smallest id."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with lines that appear in five or more sources removed."""
    return remove_boilerplate(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how much of each document to sample, with source weights cycling through 1, 2, 3."""
    return plan_mix(read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    return build_packing_layout(read_documents(spark, data_dir))


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based matches."""
    detector = fit_detector(generate_synthetic_examples(spark))
    spans_sql = "array_join(transform({}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"
    return (
        redact(read_documents(spark, data_dir), detector)
        .selectExpr(
            "*", "filter(findings, span -> span.probability IS NULL) AS by_rule"
        )
        .selectExpr(
            "doc_id",
            *[
                f"bigint(size(filter(by_rule, span -> span.kind = '{kind}'))) AS n_{kind}"
                for kind in RULE_KINDS
            ],
            f"sha2({spans_sql.format('by_rule')}, 256) AS base_sha256",
            f"{spans_sql.format('findings')} AS spans",
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their strictest terms and the matched sentences."""
    licences_df = scan_licences(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return licences_df.drop("text")


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    settings = PackingSettings()
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(documents, tokenizer_path, settings.capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), settings
    )
