"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within each source, documents are assigned consecutive intervals whose lengths equal their expected
copy counts, shifted by a single random offset. A document is sampled once per integer in its
interval, which gives its expected count rounded down or up. Documents are sorted by size, so a
source deviates from its target by at most the size of its largest document.

Requires the columns ``doc_id``, ``text`` and ``source``. Sizes are word counts (0 for null text).
A null source forms its own group, and duplicate rows are treated as separate documents. Sources
with no words or zero weight contribute no rows. The result is deterministic for a given input and
seed, regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    try_divide,
    when,
)

from trialworks.functions.sql import lookup
from trialworks.llm.rows import ROW_KEY, fetch_rows, row_key
from trialworks.llm.words import word_count
from trialworks.operators.joins import lookup_join
from trialworks.operators.ordered import with_range_blocks, with_running_totals
from trialworks.sources.tables import materialize

_CONTENT_COLUMNS = ("text", "source")

# Sum expected copies and weights as decimals so the results don't depend on summation order.
_COPIES_TYPE = "decimal(15, 12)"
_WEIGHT_TYPE = "decimal(38, 18)"


@dataclass(frozen=True)
class MixSettings:
    """Target ``share`` times the corpus word count, with at most ``max_copies`` per document."""

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    return coalesce(expr(lookup(weights, "source")), lit(default))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by name, nulls last."""
    return get(lit(list(weights)), (col("source_no") % len(weights)).cast("int"))


def mix_sources(
    documents: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the sampled documents with all their columns, one row per copy."""
    sampled = _sample_documents(documents, weight, settings).filter("copies > 0")
    keys = sampled.select(ROW_KEY, explode(sequence(lit(1), "copies")))
    return fetch_rows(documents, _CONTENT_COLUMNS, keys)


def plan_mix(
    documents: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the sampling plan, with one row per document.

    Each row has the document's ``size``, its source's ``source_size`` and ``target``, the sampled
    word count (``taken``) and the number of ``copies``.

    ``weight`` is evaluated once per source and can reference ``source``, ``source_size`` and
    ``source_no``, the source's zero-based index when sorted by name, nulls last.
    """
    return _sample_documents(documents, weight, settings).selectExpr(
        f"{ROW_KEY}.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def with_targets(
    sources: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Allocate ``target`` word counts by weight, redistributing any shortfall to other sources.

    Each source gets the same number of words per unit of weight, capped at its supply. Sources are
    never collected, so this scales to high-cardinality sources such as one per website.
    """
    weighted = materialize(
        _with_source_index(sources).select(
            *sources.columns,
            greatest(weight.cast("double"), lit(0.0)).alias("weight"),
            (settings.max_copies * col("source_size")).alias("supply"),
        )
    )
    allocation = _solve_words_per_weight(weighted, settings.share) * col("weight")
    return weighted.select(
        *sources.columns, least("supply", allocation).alias("target")
    )


def _with_source_index(sources: DataFrame) -> DataFrame:
    counted = sources.selectExpr("*", "0 AS corpus", "1 AS sources")
    blocked = with_range_blocks(counted, asc_nulls_last("source"))
    ranked = with_running_totals(blocked, ["corpus"], "source NULLS LAST", ["sources"])
    return ranked.select(*sources.columns, expr("sources_so_far - 1 AS source_no"))


def _solve_words_per_weight(weighted: DataFrame, share: float) -> float:
    """Solve for words per unit of weight, redistributing until no more sources hit their cap.

    This is Newton's method on a concave function, so it converges quickly and never overshoots.
    """
    rate = 0.0
    while True:
        is_uncapped = col("supply") > rate * col("weight")
        capped_supply = F.sum(when(~is_uncapped, col("supply")).otherwise(0))
        uncapped_weight = F.sum(
            when(is_uncapped, col("weight").cast(_WEIGHT_TYPE))
        ).cast("double")
        rate_expr = try_divide(
            share * F.sum("source_size") - capped_supply, uncapped_weight
        )
        (next_rate,) = weighted.select(rate_expr).first()
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _sample_documents(
    documents: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    doc_sizes = documents.select(
        row_key(_CONTENT_COLUMNS),
        "source",
        word_count("text").alias("size"),
        # Only a tiebreaker, so that duplicate rows can be assigned to different range blocks.
        monotonically_increasing_id().alias("row_no"),
    )
    doc_sizes = materialize(doc_sizes).selectExpr(
        "*", "nvl(concat('=', source), '') AS source_key"
    )
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    offset_sql = f"pmod(xxhash64(source_key, {settings.seed}), 1000000000) / 1000000000"
    rates = with_targets(sources, weight, settings).selectExpr(
        "source_key",
        "source_size",
        "target",
        f"CAST(nvl(try_divide(target, source_size), 0) AS {_COPIES_TYPE}) AS expected",
        f"CAST({offset_sql} AS {_COPIES_TYPE}) AS offset",
    )
    sort_keys = ["size", f"xxhash64({ROW_KEY}, {settings.seed})", "row_no"]
    blocked = with_range_blocks(doc_sizes, "source_key", *map(expr, sort_keys))
    with_rates = lookup_join(blocked, rates, ["source_key"], "row_no")
    end_sql = "offset + expected_so_far"
    return with_running_totals(
        with_rates, ["source_key"], ", ".join(sort_keys), ["expected"]
    ).selectExpr("*", f"int(floor({end_sql}) - floor({end_sql} - expected)) AS copies")
