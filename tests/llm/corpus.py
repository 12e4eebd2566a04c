"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trialworks.llm.tables import DOCUMENTS
from trialworks.sources.tables import create_local_dataframe

# Names that collide with the operators' intermediate or output columns, plus other edge cases.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row_key",
        "document",
        "key",
        "n",
        "size",
        "block",
        "item",
        "lines",
        "place",
        "tokens",
    ),
    *(
        "kept",
        "N_WORDS",
        "fingerprint",
        "offset",
        "findings",
        "terms",
        "a.b `c`",
        "____________",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int = 120, prefix: str = "w", n_kinds: int = 400
) -> str:
    """Generate Zipf-distributed words from a vocabulary of size `n_kinds`, twelve per line."""
    weights = [1 / (rank + 1) for rank in range(n_kinds)]
    ranks = random.Random(seed).choices(range(n_kinds), weights, k=n_words)
    words = [f"{prefix}{rank}" for rank in ranks]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


# Each row is (doc_id, text, lang, source).
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c\n", "en", "a"),
    (4, "One", "en", "b"),
    (5, "two  WORDS", "de", None),
    (6, "naïve\u00a0café 😀 \x00 \x1c\x85 <|endoftext|> É\u0301 a#b|c", "fr", "é"),
    (None, generate_text(1), "en", "a"),
    (None, generate_text(2), None, "b"),
    (7, generate_text(3), "en", "b"),
    (7, generate_text(3), "en", "b"),
    (7, generate_text(4), "en", ""),
    (-8, "same line\n \nsame line\n \nsame line \n" + "x" * 5000, "en", "a"),
    (2**62, generate_text(5, 70_000, n_kinds=50_000), "en", "a"),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows with optional lang and source."""
    padded_rows = [(*row, *("en", "a")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_local_dataframe(spark, rows_with_length, DOCUMENTS.columns).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
