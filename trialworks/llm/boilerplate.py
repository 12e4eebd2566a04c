"""Line deduplication: remove lines that appear on many different sites.

Boilerplate such as a cookie notice or share button is identified by its distinct site count rather
than its frequency. Sites per line are estimated with HyperLogLog sketches, which merge map-side
before the shuffle and stay small regardless of cardinality. Exact counts are computed only for
estimates too close to the threshold to be trusted.

Documents need ``doc_id``, ``text`` and the site column. Lines are split on line feeds and compared
by the 64-bit hash of their trimmed text. Blank lines are never removed. All null sites count as
one. Null texts stay null, and duplicate rows are preserved and cleaned identically.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode_outer,
    split,
    struct,
    xxhash64,
)

from trialworks.llm.rows import ROW_KEY, row_key
from trialworks.llm.words import WHITE_SPACE
from trialworks.operators.joins import lookup_join, merge_join
from trialworks.sources.tables import materialize

# An estimate is trusted if it is this many standard errors away from the threshold.
MARGIN_IN_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class BoilerplateRules:
    """Lines on at least ``min_sites`` sites are removed. Sketches use 2 ** ``sketch_bits`` registers.

    With ``spare_first``, the line is kept in the document with the smallest id, so one copy of an
    article syndicated across many sites remains in the corpus.
    """

    min_sites: int = 5
    site_column: str = "source"
    spare_first: bool = False
    sketch_bits: int = 12

    @property
    def doubt(self) -> int:
        standard_error = 1.04 / math.sqrt(2**self.sketch_bits)
        return math.ceil(MARGIN_IN_STANDARD_ERRORS * standard_error * self.min_sites)


def remove_boilerplate(
    documents: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Remove boilerplate from each document's ``text`` and set ``n_chars`` and ``n_lines_removed``.

    A text with all lines removed becomes empty. Document text is shuffled once; the text of
    individual lines is never shuffled.
    """
    lines = materialize(hash_lines(documents, rules.site_column))
    lines_to_remove = _join_selected_lines(
        lines, materialize(find_boilerplate_lines(lines, rules))
    )
    if rules.spare_first:
        lines_to_remove = lines_to_remove.filter(f"NOT {ROW_KEY} <=> first")
    removals = lines_to_remove.groupBy(ROW_KEY).agg(
        collect_set("line_no").alias("removed")
    )

    keyed = documents.select(row_key(["text"]), struct("*").alias("document"))
    kept_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    cleaned = (
        merge_join(keyed, removals, [ROW_KEY], "left")
        .selectExpr(
            "*", r"if(removed IS NULL, NULL, split(document.text, '\n')) AS lines"
        )
        .selectExpr(
            "*", rf"nvl2(lines, array_join({kept_lines}, '\n'), document.text) AS text"
        )
    )
    document = (
        col("document")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
        .withField("n_lines_removed", expr("bigint(nvl(array_size(removed), 0))"))
    )
    return cleaned.select(document.alias("document")).select("document.*")


def hash_lines(documents: DataFrame, site_column: str) -> DataFrame:
    """Return the document key, ``site``, ``line_no`` and ``line_hash`` for each non-blank line."""
    site = xxhash64(site_column).alias("site")
    return (
        documents.select(row_key(["text"]), site, split("text", "\n").alias("lines"))
        .select(ROW_KEY, "site", posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter("line != ''")
        .select(ROW_KEY, "site", "line_no", xxhash64("line").alias("line_hash"))
    )


def find_boilerplate_lines(lines: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Return ``line_hash``, ``first`` document, ``n_sites`` and ``is_exact`` per boilerplate line."""
    estimate = hll_sketch_estimate(hll_sketch_agg("site", rules.sketch_bits))
    candidates = materialize(
        lines.groupBy("line_hash")
        .agg(F.min(ROW_KEY).alias("first"), estimate.alias("n_sites"))
        .filter(f"n_sites >= {rules.min_sites - rules.doubt}")
    )
    is_confident = col("n_sites") >= rules.min_sites + rules.doubt
    verified = (
        _join_selected_lines(lines, candidates.filter(~is_confident))
        .groupBy("line_hash", "first")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(f"n_sites >= {rules.min_sites}")
    )
    return (
        candidates.filter(is_confident)
        .withColumn("is_exact", lit(False))
        .unionByName(verified)
    )


def _join_selected_lines(lines: DataFrame, selected: DataFrame) -> DataFrame:
    """Find occurrences of the selected lines, by broadcast join if few, otherwise by salted join."""
    joined = lookup_join(
        lines,
        selected.select("line_hash", "first"),
        ["line_hash"],
        f"{ROW_KEY}, line_no",
    )
    return joined.filter("first IS NOT NULL")
