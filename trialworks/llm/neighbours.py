"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Every vector is indexed in each hash table. Queries are shuffled to the buckets they probe, where
candidates are ranked by exact inner product. The probe count is tuned by running a brute-force
search on a bounded sample of queries and adding probes until the target recall is reached. Buckets
with many vectors or queries are split into tiles, which bounds the block size on both sides
without dropping any candidates.

Requires the columns ``vec_id`` and ``embedding``. Rows with a null id are dropped, as are vectors
that are null, zero or have a null or non-finite component. Duplicate ids keep the
lexicographically smallest vector. Short vectors are zero-padded. Self-matches are excluded, and
ties are broken by ascending id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    row_number,
    xxhash64,
)

from trialworks.llm.cross_polytope import CrossPolytopeHash
from trialworks.operators.joins import lookup_join, merge_join
from trialworks.sources.tables import materialize

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_SQUARED_NORM_SQL = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
_VALUES_PER_HASH_BATCH = 1 << 18


@dataclass(frozen=True)
class SearchSettings:
    """``tuning_queries`` caps the sample used to tune the probe count for ``target_recall``."""

    k: int = 20
    target_recall: float = 0.95
    n_tables: int = 8
    bucket_size: int = 256
    tile_size: int = 1024
    tuning_queries: int = 200
    seed: int = 0


@dataclass(frozen=True)
class NeighbourIndex:
    """LSH index. ``entries`` is a materialized table of ``vec_id``, ``embedding``, ``buckets``."""

    settings: SearchSettings
    hashing: CrossPolytopeHash
    entries: DataFrame

    @classmethod
    def of(
        cls, vectors: DataFrame, settings: SearchSettings = SearchSettings()
    ) -> NeighbourIndex:
        # Ties are broken by id, so only the first k + 1 duplicates of a vector can be neighbours.
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        valid_vectors = filter_valid_vectors(vectors).withColumn(
            "place", duplicate_rank
        )
        valid_vectors = materialize(
            valid_vectors.filter(f"place <= {settings.k + 1}").drop("place")
        )
        n_vectors, dimension, radius = valid_vectors.selectExpr(
            "count(*)",
            "nvl(max(size(embedding)), 1)",
            f"nvl(sqrt(max({_SQUARED_NORM_SQL})), 1)",
        ).first()
        hasher = CrossPolytopeHash(
            dimension,
            radius,
            settings.n_tables,
            n_vectors // settings.bucket_size,
            settings.seed,
        )
        return cls(
            settings,
            hasher,
            materialize(valid_vectors.withColumn("buckets", _hash_to_buckets(hasher))),
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's approximate top k as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Ranks start at 1. Queries with fewer than k candidates fall back to brute-force search.
        """
        queries = materialize(filter_valid_vectors(queries))
        n_probes, _ = self.tune_probes(queries)
        hashed_queries = materialize(
            queries.withColumn("buckets", _hash_to_buckets(self.hashing, n_probes))
        )
        results = materialize(self._best_in_buckets(hashed_queries, self.entries))
        complete_ids = results.filter(f"rank = {self.settings.k}").select(
            col("query_id").alias("vec_id")
        )
        fallback_queries = merge_join(queries, complete_ids, ["vec_id"], "left_anti")
        if fallback_queries.count() == 0:
            return results
        complete_results = merge_join(
            results, complete_ids.toDF("query_id"), ["query_id"], "left_semi"
        )
        return complete_results.unionByName(self.search_exactly(fallback_queries))

    def search_exactly(self, queries: DataFrame) -> DataFrame:
        """Run a blockwise brute-force search on valid queries, with the schema of ``search``."""
        single_bucket = array(lit(0).cast("long"))
        sides = [
            side.withColumn("buckets", single_bucket)
            for side in (queries, self.entries)
        ]
        return self._best_in_buckets(*sides)

    def tune_probes(self, queries: DataFrame) -> tuple[int, float]:
        """Return the fewest probes per table that reach the target on a sample, and the recall."""
        spark = queries.sparkSession
        settings = self.settings
        sample_df = queries.orderBy(xxhash64("vec_id"), "vec_id").limit(
            settings.tuning_queries
        )
        sample = sample_df.toArrow().sort_by("vec_id")
        ground_truth = self.search_exactly(
            spark.createDataFrame(sample, sample_df.schema)
        )
        neighbours = self.entries.join(broadcast(ground_truth), "vec_id").select(
            "query_id", "buckets"
        )
        neighbours = neighbours.toArrow()
        if not len(neighbours):
            return 1, 1.0
        vectors = _to_padded_matrix(sample["embedding"], self.hashing.dimension)
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), neighbours["query_id"].to_numpy()
        )
        buckets = np.array(neighbours["buckets"].to_pylist())[:, :, None]
        n_probes = 1
        while True:
            n_probes *= 4
            probes = np.vstack(
                [
                    self.hashing.probes(batch, n_probes)
                    for batch in _split_into_batches(vectors)
                ]
            )
            hits = np.logical_or.accumulate(
                (probes[query_idx] == buckets).any(axis=1), axis=1
            )
            recalls = hits.mean(axis=0)
            if (
                passing_idx := np.flatnonzero(recalls >= min(1, settings.target_recall))
            ).size:
                return int(passing_idx[0]) + 1, float(recalls[passing_idx[0]])

    def _best_in_buckets(self, queries: DataFrame, entries: DataFrame) -> DataFrame:
        k = self.settings.k
        dimension = self.hashing.dimension
        query_tiles, entry_tiles = _tile_buckets(
            queries, entries, self.settings.tile_size
        )
        scored = (
            query_tiles.groupBy("bucket", "query_block", "entry_block")
            .cogroup(entry_tiles.groupBy("bucket", "query_block", "entry_block"))
            .applyInArrow(
                lambda left, right: _top_k_in_tile(left, right, k, dimension),
                _SCORES_SCHEMA,
            )
        )
        # A pair can collide in several tables with the same score. Each task pre-filters to top k.
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = dense_rank().over(rank_window).alias("rank")
        return (
            scored.select("query_id", rank, "vec_id", "score")
            .filter(f"rank <= {k}")
            .distinct()
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Build an index and run a single search. The result is empty if either input is empty."""
    return NeighbourIndex.of(vectors, settings).search(queries)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep one finite, non-zero vector per id. Relies on Spark ordering NaN above infinity."""
    return (
        vectors.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
        .filter(f"vec_id IS NOT NULL AND abs(ln({_SQUARED_NORM_SQL})) < double('inf')")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _hash_to_buckets(hasher: CrossPolytopeHash, n_probes: int | None = None) -> Column:
    """Return each vector's index buckets, or the buckets to probe if ``n_probes`` is set."""

    def hash_batch(batch: np.ndarray) -> pa.Array:
        bucket_ids = (
            hasher.probes(batch, n_probes) if n_probes else hasher.buckets(batch)
        )
        lists = pa.FixedSizeListArray.from_arrays(
            bucket_ids.ravel(), bucket_ids.size // len(batch)
        )
        return lists.cast(pa.list_(pa.int64()))

    @arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        vectors = _to_padded_matrix(embeddings, hasher.dimension)
        return pa.concat_arrays(
            [hash_batch(batch) for batch in _split_into_batches(vectors, n_probes or 1)]
        )

    return hash_embeddings("embedding")


def _split_into_batches(vectors: np.ndarray, n_probes: int = 64) -> list[np.ndarray]:
    batch_size = max(
        1, _VALUES_PER_HASH_BATCH // max(4 * vectors.shape[1], n_probes**2)
    )
    return [
        vectors[start : start + batch_size]
        for start in range(0, len(vectors), batch_size)
    ]


def _tile_buckets(
    queries: DataFrame, entries: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split both sides of each bucket into blocks and replicate them to cover all block pairs."""
    query_rows, entry_rows = (
        side.select("vec_id", "embedding", explode("buckets").alias("bucket"))
        for side in (queries, entries)
    )
    oversized_buckets = materialize(
        query_rows.selectExpr("bucket", "true AS asks")
        .union(entry_rows.selectExpr("bucket", "false"))
        .groupBy("bucket")
        .agg(
            expr(f"ceil(count_if(asks) / {tile_size}) AS query_blocks"),
            expr(f"ceil(count_if(NOT asks) / {tile_size}) AS entry_blocks"),
        )
        .filter("query_blocks > 1 OR entry_blocks > 1")
    )

    def assign_blocks(side: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
        with_block_counts = lookup_join(side, oversized_buckets, ["bucket"], "vec_id")
        return with_block_counts.filter(
            f"nvl({other_prefix}_blocks, 1) > 0"
        ).selectExpr(
            *side.columns,
            f"pmod(xxhash64(vec_id), nvl({prefix}_blocks, 1)) AS {prefix}_block",
            f"explode(sequence(0L, nvl({other_prefix}_blocks, 1) - 1)) AS {other_prefix}_block",
        )

    return assign_blocks(query_rows, "query", "entry"), assign_blocks(
        entry_rows, "entry", "query"
    )


def _top_k_in_tile(
    queries: pa.Table, entries: pa.Table, k: int, dimension: int
) -> pa.Table:
    if not len(queries) or not len(entries):
        return _build_scores_table(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        )
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    left = _to_padded_matrix(queries["embedding"], dimension)
    right = _to_padded_matrix(entries["embedding"], dimension)
    is_not_self = query_ids[:, None] != entry_ids
    approx_scores = np.where(is_not_self, left @ right.T, -math.inf)
    # Rounding in a matrix product depends on a pair's position. Use the product only to shortlist
    # candidates within a tolerance, then rescore them with a deterministic summation order.
    tolerance = (
        1e-12 * np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
    )
    kth = max(0, len(right) - k)
    thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    rows, columns = np.nonzero(is_not_self & (approx_scores >= thresholds[:, None]))
    scores = np.zeros(len(rows))
    for query_components, entry_components in zip(
        left.T.copy(), right.T.copy(), strict=True
    ):
        scores += query_components[rows] * entry_components[columns]
    order = np.lexsort((entry_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return _build_scores_table(
        query_ids[rows[top_k]], entry_ids[columns[top_k]], scores[top_k]
    )


def _build_scores_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert lists to a matrix of doubles, zero-padding or truncating rows to ``dimension``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :dimension]
