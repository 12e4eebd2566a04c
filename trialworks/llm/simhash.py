"""Near-duplicate detection with SimHash (Charikar, 2002), bucketed by segment popcounts.

Each fingerprint is split into segments, whose popcounts form a point on a grid. Flipping a bit
moves the point by one step, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Each point is replicated to the grid cells within half
the maximum distance. Near-duplicate fingerprints then share a cell, where they are compared exactly.

Documents must have ``doc_id`` and ``text`` columns. Null texts and texts with no words have
fingerprint zero and therefore form one group. Every row gets a result, even with a duplicate or
null id; a group containing only null ids has a null ``component_id``.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, monotonically_increasing_id

from trialworks.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    find_component_roots,
)
from trialworks.llm.rows import ROW_KEY, fetch_rows, row_key
from trialworks.llm.span_hashes import xxh64_spans
from trialworks.llm.words import (
    WHITE_SPACE,
    iter_text_chunks,
    to_utf8_bytes,
    word_spans,
)
from trialworks.operators.joins import lookup_join, merge_join, salted_left_join
from trialworks.sources.tables import materialize

HASH_SEED = 42

_NORMALISATION_TABLE = bytes.maketrans(
    WHITE_SPACE.encode(), b" " * len(WHITE_SPACE)
).lower()


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. Only the first two affect the result; the others tune performance.

    Unrelated fingerprints share a point with probability 2e-14 at two bits per segment and 1e-9 at
    four, so two bits keep cells nearly empty even with tens of billions of documents. Skewed cells
    are split into blocks of about ``block_size`` fingerprints, and each pair of blocks is a tile.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2
    block_size: int = 4096

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("a segment has 2, 4, 8 or 16 bits")

    @property
    def n_segments(self) -> int:
        return 64 // self.segment_bits


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id)."""
    fingerprints, representatives = _fingerprints_and_representatives(
        documents, settings
    )
    joined_df = salted_left_join(
        fingerprints, representatives.filter("has_copies"), ["fingerprint"], "row_no"
    )
    return joined_df.selectExpr(
        f"{ROW_KEY}.doc_id",
        "fingerprint",
        f"nvl(first, {ROW_KEY}).doc_id AS component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one full row per group, choosing the smallest ``doc_id`` with nulls last."""
    _, representatives = _fingerprints_and_representatives(documents, settings)
    keys_to_keep = representatives.filter("holds_first").select(
        col("first").alias(ROW_KEY)
    )
    return fetch_rows(documents, ["text"], keys_to_keep)


def simhash_fingerprint(column: str, shingle_words: int) -> Column:
    """Compute the strict bitwise majority of a text's XXH64 shingle hashes, with A-Z lowercased."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            text_fingerprints(chunk, shingle_words)
            for _, chunk in iter_text_chunks(texts)
        ]
        return pa.array(np.concatenate(fingerprints))

    return fingerprint_udf(to_utf8_bytes(column))


def text_fingerprints(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Return signed 64-bit fingerprints. A text shorter than a shingle counts as one shingle."""
    return _majority_bits(*_shingle_hashes(texts, shingle_words))


def find_spanning_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that span each near-duplicate group."""
    width = settings.segment_bits
    mask = (1 << settings.segment_bits) - 1
    # A grid point is also encoded as a long, with each segment replaced by its popcount.
    point_expr = " | ".join(
        f"shiftleft(bigint(bit_count(shiftright(fingerprint, {shift}) & {mask})), {shift})"
        for shift in range(0, 64, width)
    )
    points = fingerprints.selectExpr("fingerprint", f"{point_expr} AS cell")
    cells = lookup_join(
        _explode_nearby_cells(points, settings),
        _find_skewed_cells(points, settings),
        ["cell"],
        "fingerprint",
    )
    tiles = cells.selectExpr(
        "fingerprint",
        "cell",
        "pmod(hash(fingerprint), nvl(n_blocks, 1)) AS block",
        "explode(sequence(0, nvl(n_blocks, 1) - 1)) AS other",
    )
    tile_expr = "xxhash64(cell, least(block, other), greatest(block, other)) AS tile"
    # The sort is a total order, so a retried task produces identical edges.
    return (
        tiles.selectExpr(tile_expr, "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(
            lambda batches: contract_to_stars(
                _find_near_pairs(batches, settings.max_distance)
            ),
            EDGE_SCHEMA,
        )
    )


def _shingle_hashes(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order and the number of shingles per text."""
    buffer, starts, ends, n_words = word_spans(texts)
    # Normalise to exactly one space after each word, so each shingle is a span of the buffer.
    data = np.frombuffer(buffer.translate(_NORMALISATION_TABLE), np.uint8)
    in_word = data != ord(" ")
    normalised = data[1:][in_word[1:] | in_word[:-1]].tobytes()
    offsets = np.append(0, np.cumsum(ends - starts + 1))

    widths = np.clip(n_words, 1, shingle_words)
    n_shingles = n_words - widths + 1
    n_skipped = np.cumsum(widths - 1) - (widths - 1)
    start_idx = np.arange(n_shingles.sum()) + np.repeat(n_skipped, n_shingles)
    end_idx = start_idx + np.repeat(widths, n_shingles)
    return (
        xxh64_spans(normalised, offsets[start_idx], offsets[end_idx] - 1, HASH_SEED),
        n_shingles,
    )


def _majority_bits(hashes: np.ndarray, n_shingles: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes.

    Each byte of a sum counts one bit position. Runs are capped at 255 hashes to avoid overflow.
    """
    text_ends = np.cumsum(n_shingles)
    run_starts = np.union1d(
        np.arange(0, len(hashes), 255), text_ends[text_ends < len(hashes)]
    )
    sums = [
        np.add.reduceat((hashes >> bit) & 0x0101010101010101, run_starts)
        for bit in range(8)
    ]
    run_counts = np.stack([bit_sum.view(np.uint8) for bit_sum in sums], axis=1).reshape(
        -1, 64
    )
    prefix_sums = np.vstack(
        [np.zeros(64, np.int64), np.cumsum(run_counts, axis=0, dtype=np.int64)]
    )
    n_set = np.diff(
        prefix_sums[np.searchsorted(run_starts, text_ends)], axis=0, prepend=0
    )
    return np.packbits(2 * n_set > n_shingles[:, None], bitorder="little").view("<i8")


def _fingerprints_and_representatives(
    documents: DataFrame, settings: SimHashSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint and, per fingerprint, its group representative's key."""
    fingerprint = simhash_fingerprint("text", settings.shingle_words).alias(
        "fingerprint"
    )
    row_no = monotonically_increasing_id().alias("row_no")
    fingerprints = materialize(documents.select(row_key(["text"]), fingerprint, row_no))
    sort_key = f"struct({ROW_KEY}.doc_id IS NULL AS unnamed, {ROW_KEY})"
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            expr(f"min({sort_key}) AS own"), expr("count(*) AS n")
        )
    )
    roots = find_component_roots(
        find_spanning_edges(distinct_df.select("fingerprint"), settings)
    )
    components = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    labelled_df = materialize(
        merge_join(distinct_df, components, ["fingerprint"], "left")
    )
    connected_df = labelled_df.filter("root IS NOT NULL")
    min_keys = connected_df.groupBy("root").agg(F.min("own").alias("least"))
    isolated_df = labelled_df.filter("root IS NULL").withColumn("least", col("own"))
    representatives = isolated_df.unionByName(
        salted_left_join(connected_df, min_keys, ["root"], "fingerprint")
    )
    return fingerprints, representatives.selectExpr(
        "fingerprint",
        f"least.{ROW_KEY} AS first",
        "own <=> least AS holds_first",
        "n > 1 OR root IS NOT NULL AS has_copies",
    )


def _explode_nearby_cells(points: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Replicate each row to every ``cell`` within half the maximum distance, rounded up."""
    width = settings.segment_bits
    other_cols = [name for name in points.columns if name != "cell"]
    moves = [(0, 0), *itertools.product(range(0, 64, width), (-1, 1))]
    moves_sql = ", ".join(
        f"struct({shift} AS shift, {delta} AS change)" for shift, delta in moves
    )
    popcount = f"(shiftright(cell, shift) & {(1 << width) - 1})"
    for step in range((settings.max_distance + 1) // 2):
        points = (
            points.selectExpr("*", f"inline(array({moves_sql}))")
            .filter(f"{popcount} + change BETWEEN 0 AND {width}")
            .selectExpr(
                *other_cols,
                f"cell ^ shiftleft({popcount} ^ ({popcount} + change), shift) AS cell",
            )
        )
        points = points.distinct() if step else points
    return points


def _find_skewed_cells(points: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Find cells that need multiple blocks, ignoring points too sparse to jointly fill a block."""
    n_nearby = (2 * settings.n_segments + 1) ** ((settings.max_distance + 1) // 2)
    threshold = max(1, settings.block_size // n_nearby)
    dense_points = points.groupBy("cell").count().filter(f"count > {threshold}")
    return (
        _explode_nearby_cells(dense_points.withColumn("origin", col("cell")), settings)
        .groupBy("cell")
        .agg(expr(f"int(ceil(sum(count) / {settings.block_size})) AS n_blocks"))
        .filter("n_blocks > 1")
    )


def _find_near_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield each tile's fingerprint pairs within ``max_distance``. Input must be sorted by tile."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        in_last_tile = tiles == tiles[-1:]
        tiles = np.append(tiles[in_last_tile], batch["tile"].to_numpy())
        fingerprints = np.append(
            fingerprints[in_last_tile], batch["fingerprint"].to_numpy()
        )
        rows = np.arange(in_last_tile.sum(), len(tiles))
        for lag in itertools.count(1):
            rows = rows[rows >= lag]
            rows = rows[tiles[rows - lag] == tiles[rows]]
            if not len(rows):
                break
            pairs = np.stack([fingerprints[rows], fingerprints[rows - lag]])
            yield pairs[
                :,
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance,
            ]
