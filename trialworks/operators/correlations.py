"""Pairwise Pearson and Spearman correlations between attributes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from trialworks.functions.sql import array, literal, alias_columns, quoted, inline_rows
from trialworks.operators.joins import MAX_BROADCAST_ROWS, merge_join
from trialworks.operators.ordered import with_range_blocks, with_running_totals
from trialworks.operators.profiling import stack_columns
from trialworks.operators.records import filter_complete_records
from trialworks.schema import RecordSchema
from trialworks.session import map_concurrently
from trialworks.sources.tables import create_local_dataframe, materialize


def attribute_correlations(
    records: DataFrame, schema: RecordSchema, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Compute Pearson and Spearman correlations over complete records; null for constant columns.

    Ranks are exact and derived from value counts, so a heavily skewed value takes up a single row,
    whereas MLlib's Spearman would sort all records with that value in one task.
    """
    names = schema.continuous
    spark = records.sparkSession
    complete_records = filter_complete_records(records, schema)
    values = stack_columns(complete_records, names)
    counts = values.groupBy("column_no", "value").agg(*alias_columns(n="count(*)"))
    blocked = with_range_blocks(counts, "column_no", "value")
    column_stats = blocked.groupBy("column_no").agg(
        *alias_columns(low="min(value)", high="max(value)", n_rows="sum(n)")
    )
    column_stats = sorted(column_stats.collect())
    non_constant = [stats for stats in column_stats if stats.low < stats.high]

    # Scale values and ranks to [0, 1] to avoid overflow and underflow when squaring.
    scaled = array(
        f"({quoted(names[i])} / 2 - {literal(low / 2)}) / {literal(high / 2 - low / 2)}"
        for i, low, high, _ in non_constant
    )
    ranks = with_running_totals(blocked, ["column_no"], "value", ["n"]).selectExpr(
        "column_no", "value", "n", "(n_so_far - n / 2) / n_total AS rank"
    )

    def build_rank_rows() -> DataFrame:
        return _rank_records(
            complete_records,
            {i: names[i] for i, *_ in non_constant},
            ranks,
            max_broadcast,
        )

    def correlate(rows: DataFrame) -> dict[tuple[str, str], float]:
        vectors = rows.select(array_to_vector(col("row")).alias("row"))
        matrix = Correlation.corr(vectors, "row").first()[0]
        indexed_names = enumerate(names[stats.column_no] for stats in non_constant)
        return {
            (a, b): float(matrix[i, j])
            for (i, a), (j, b) in combinations(indexed_names, 2)
        }

    pearson = spearman = {}
    if len(non_constant) > 1:
        input_builders = [
            lambda: complete_records.select(*alias_columns(row=scaled)),
            build_rank_rows,
        ]
        pearson, spearman = map_concurrently(
            spark, lambda build: correlate(build()), input_builders
        )
    n_rows = column_stats[0].n_rows if column_stats else 0
    return create_local_dataframe(
        spark,
        [
            (*pair, n_rows, pearson.get(pair), spearman.get(pair))
            for pair in combinations(names, 2)
        ],
        "attribute_a string, attribute_b string, n_rows long, pearson double, spearman double",
    )


def _rank_records(
    records: DataFrame, columns: Mapping[int, str], ranks: DataFrame, max_broadcast: int
) -> DataFrame:
    """Return each record's ranks in the array column ``row``.

    Ranks of the most frequent values are broadcast. Only the remaining values go through a
    shuffle join, and none of them is frequent enough to be a hot key.
    """
    ranks = materialize(ranks)
    frequent = ranks.orderBy(desc("n")).limit(max_broadcast).toArrow().sort_by("value")
    column_nos, *lookup_arrays = (
        frequent[name].to_numpy() for name in ("column_no", "value", "rank")
    )
    # Append an infinity sentinel so that searchsorted always returns a valid index.
    broadcast_ranks = records.sparkSession.sparkContext.broadcast(
        {
            i: [np.append(arr[column_nos == i], np.inf) for arr in lookup_arrays]
            for i in columns
        }
    )

    def look_up_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_columns = {}
            for i, (lookup_values, lookup_ranks) in broadcast_ranks.value.items():
                batch_values = batch[f"value{i}"].to_numpy()
                positions = np.searchsorted(lookup_values, batch_values)
                is_matched = lookup_values[positions] == batch_values
                output_columns[f"rank{i}"] = pa.array(
                    lookup_ranks[positions], mask=~is_matched
                )
                output_columns[f"rare{i}"] = pa.array(batch_values, mask=is_matched)
            yield pa.record_batch(output_columns)

    values = records.selectExpr(
        *(f"double({quoted(columns[i])}) AS value{i}" for i in columns)
    )
    output_schema = ", ".join(f"rank{i} double, rare{i} double" for i in columns)
    has_rare = f"coalesce({', '.join(f'rare{i}' for i in columns)}) IS NOT NULL"
    looked_up = materialize(
        values.mapInArrow(look_up_ranks, output_schema).select(
            "*",
            *alias_columns(record="monotonically_increasing_id()", has_rare=has_rare),
        )
    )
    unmatched = looked_up.filter("has_rare")
    unpivot_expr = inline_rows(
        {"column_no": str(i), "value": f"rare{i}"} for i in columns
    )
    rare_ranks = (
        merge_join(
            unmatched.selectExpr("record", unpivot_expr), ranks, ["column_no", "value"]
        )
        .groupBy("record")
        .agg(
            *alias_columns(
                **{
                    f"joined{i}": f"max(if(column_no = {i}, rank, NULL))"
                    for i in columns
                }
            )
        )
    )
    joined_ranks = merge_join(unmatched, rare_ranks, ["record"]).select(
        *alias_columns(row=array(f"nvl(rank{i}, joined{i})" for i in columns))
    )
    rank_array = alias_columns(row=array(f"rank{i}" for i in columns))
    return (
        looked_up.filter("NOT has_rare")
        .select(*rank_array)
        .union(materialize(joined_ranks))
    )
