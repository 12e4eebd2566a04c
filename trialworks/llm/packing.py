"""Pack document pieces into as few training sequences as possible without splitting them.

Pieces are hash-partitioned into *shards* of bounded size. Each shard is an independent bin packing
problem, solved by an island-model evolutionary algorithm with islands running in separate tasks.
After each epoch, a shuffle migrates every island's best packing to the next island in a ring
topology. The best packing across all islands is selected at the end. The search uses only the
lengths, so the payload columns are shuffled just once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from trialworks.functions.sql import alias_columns
from trialworks.llm.bin_evolution import Island
from trialworks.operators.joins import merge_join
from trialworks.session import shuffle_partitions
from trialworks.sources.tables import materialize

_POPULATION_SCHEMA = (
    "shard long, island int, is_elite boolean, cost double, packing array<int>"
)


@dataclass(frozen=True)
class PackingSettings:
    """A shard wastes half a sequence on average, so ``shard_size`` trades waste against memory."""

    capacity: int = 2048
    shard_size: int = 8192
    n_islands: int = 4
    n_epochs: int = 3
    population: int = 8
    children_per_epoch: int = 60
    seed: int = 0


def pack_pieces(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack rows contiguously by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Duplicate rows are packed separately. Null or negative lengths count as 0, and a piece that
    exceeds the capacity gets its own sequence. The input is evaluated only once.
    """
    items = pieces.select(
        monotonically_increasing_id().alias("item"),
        greatest(col("length").cast("long"), lit(0)).alias("length"),
        struct("*").alias("piece"),
    )
    items = materialize(items)
    fills_sequence = col("length") >= settings.capacity
    standalone = items.filter(fills_sequence).selectExpr(
        "piece", "item AS sequence_id", "0L AS offset"
    )
    packable = items.filter(~fills_sequence)
    packed = merge_join(
        packable, _compute_placements(packable.drop("piece"), settings), ["item"]
    )
    piece = col("piece")
    for name in ("sequence_id", "offset"):
        piece = piece.withField(name, col(name))
    return (
        standalone.union(packed.select(standalone.columns))
        .select(piece.alias("piece"))
        .select("piece.*")
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences of token ``ids``, with document ids and offsets."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def migrate_elites(populations: DataFrame, n_islands: int) -> DataFrame:
    """Return each island's ``packings``, adding the elite from the previous island in the ring."""
    destinations_sql = f"array_distinct(array(island, if(is_elite, (island + 1) % {n_islands}, island)))"
    return (
        populations.selectExpr(
            "shard", f"explode({destinations_sql}) AS island", "packing"
        )
        .repartition(shuffle_partitions(populations.sparkSession), "shard", "island")
        .groupBy("shard", "island")
        .agg(sort_array(collect_list("packing")).alias("packings"))
    )


def _compute_placements(items: DataFrame, settings: PackingSettings) -> DataFrame:
    """Assign each ``item`` a sequence and offset. A sequence's id is that of its first item."""
    n_shards = max(1, math.ceil(items.count() / settings.shard_size))
    shards = materialize(
        items.groupBy(expr(f"pmod(xxhash64(item), {n_shards}) AS shard"))
        .agg(
            *alias_columns(
                items="sort_array(collect_list(struct(length, item)), false)"
            )
        )
        .selectExpr("shard", "items.length AS lengths", "items.item AS items")
    )
    # Set the partition count explicitly: there are few rows, but each is expensive to process.
    islands = shards.selectExpr(
        "shard", "lengths", f"explode(sequence(0, {settings.n_islands - 1})) AS island"
    ).repartition(shuffle_partitions(items.sparkSession), "shard", "island")
    empty_islands = islands.withColumn("packings", lit([]).cast("array<array<int>>"))
    populations = _evolve_islands(empty_islands, 0, settings)
    for epoch in range(1, settings.n_epochs):
        seeded_islands = merge_join(
            islands,
            migrate_elites(populations, settings.n_islands),
            ["shard", "island"],
        )
        populations = _evolve_islands(seeded_islands, epoch, settings)

    best_packings = (
        populations.filter("is_elite")
        .groupBy("shard")
        .agg(*alias_columns(best="min((cost, packing))"))
    )
    bin_window = Window.partitionBy("shard", "bin").orderBy("item")
    return (
        merge_join(shards, best_packings, ["shard"])
        .selectExpr(
            "shard",
            "inline(arrays_zip(items, lengths, best.packing)) AS (item, length, bin)",
        )
        .select(
            "item",
            F.min("item").over(bin_window).alias("sequence_id"),
            (F.sum("length").over(bin_window) - col("length")).alias("offset"),
        )
    )


def _evolve_islands(
    islands: DataFrame, epoch: int, settings: PackingSettings
) -> DataFrame:
    def evolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                shard_id = row["shard"].as_py()
                island_id = row["island"].as_py()
                seed = [settings.seed, shard_id, island_id, epoch]
                island = Island(
                    row["lengths"].values.to_numpy(), settings.capacity, seed
                )
                initial_packings = [
                    packing.values.to_numpy() for packing in row["packings"]
                ]
                packings = island.evolve(
                    initial_packings, settings.population, settings.children_per_epoch
                )
                yield pa.record_batch(
                    {
                        "shard": np.full(len(packings), shard_id),
                        "island": np.full(len(packings), island_id, np.int32),
                        "is_elite": np.arange(len(packings)) == 0,
                        "cost": [island.cost(packing) for packing in packings],
                        "packing": pa.array(packings, pa.list_(pa.int32())),
                    }
                )

    return islands.mapInArrow(evolve_partition, _POPULATION_SCHEMA)
