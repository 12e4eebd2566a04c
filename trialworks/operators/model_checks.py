"""Evaluate saved models on labelled connections.

A single pass aggregates the records into counts per node or per model. These are safe to
collect: they are no larger than the models themselves, whose size was checked at load time.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame

from trialworks.functions.sql import array, alias_columns, is_in, value_at_index
from trialworks.operators.records import deduplicate
from trialworks.operators.saved_models import LinearModels, TreeModels
from trialworks.schema import ATTACK, CONNECTION_CLASSES, LABEL
from trialworks.sources.tables import collect_bounded, create_local_dataframe
from trialworks.vocabulary import LOGISTIC, TREE


def node_traffic(trees: TreeModels, records: DataFrame) -> DataFrame:
    """Compute the depth, class counts and Gini impurity of each node reachable from a root.

    Records are counted only at the leaves; the counts are then propagated up the tree.
    """
    leaf_counts_df = (
        trees.with_leaves(_filter_labelled(records))
        .selectExpr("_is_attack", f"explode({trees.leaves}) AS leaf")
        .groupBy("leaf")
        .agg(
            *alias_columns(
                n_normal="count_if(NOT _is_attack)", n_attack="count_if(_is_attack)"
            )
        )
    )
    normal_counts = [0] * len(trees.nodes)
    attack_counts = [0] * len(trees.nodes)
    for leaf_idx, n_normal, n_attack in collect_bounded(
        leaf_counts_df, len(trees.nodes), "leaves"
    ):
        normal_counts[leaf_idx], attack_counts[leaf_idx] = n_normal, n_attack

    rows = []
    reachable_nodes = [
        node for root in trees.roots.values() for node in trees.top_down(root)
    ]
    for node_idx, parent_idx, depth in reversed(reachable_nodes):
        if parent_idx is not None:
            normal_counts[parent_idx] += normal_counts[node_idx]
            attack_counts[parent_idx] += attack_counts[node_idx]
        node = trees.nodes[node_idx]
        rows.append(
            (
                node.model_id,
                node.node_id,
                depth,
                normal_counts[node_idx],
                attack_counts[node_idx],
            )
        )
    attack_rate = "try_divide(seen_attack, seen_normal + seen_attack)"
    return create_local_dataframe(
        records.sparkSession,
        rows,
        "model_id long, node_id long, depth int, seen_normal long, seen_attack long",
    ).selectExpr("*", f"2 * {attack_rate} * (1 - {attack_rate}) AS gini")


def build_leaderboard(
    linear_models: LinearModels,
    trees: TreeModels,
    records: DataFrame,
    copies_by: str | None = None,
) -> DataFrame:
    """Rank saved models by error count on the labelled records that every model can score.

    If the records may contain duplicates, pass the deduplication key as ``copies_by``.
    """
    model_keys = [(LOGISTIC, model_id) for model_id in linear_models.margins]
    model_keys += [(TREE, trees.nodes[root].model_id) for root in trees.roots.values()]
    outcomes_expr = array(
        [
            *[f"int({margin} > 0)" for margin in linear_models.margins.values()],
            *trees.roots,
        ]
    )
    leaf_prediction = value_at_index(
        [int(node.n_attack > node.n_normal) for node in trees.nodes], "outcome"
    )
    agg_exprs = alias_columns(
        n_rows="count(*)",
        false_alarms="count_if(alarm AND NOT _is_attack)",
        misses="count_if(_is_attack AND NOT alarm)",
    )
    scored_df = trees.with_leaves(
        linear_models.prepare(_filter_labelled(records))
    ).selectExpr("*", f"cast({outcomes_expr} AS array<int>) AS _outcomes")
    if copies_by:
        scored_df = deduplicate(
            scored_df.select(copies_by, "_is_attack", "_outcomes"), copies_by
        )
    # Use an outer explode so Spark does not rescore each record to check the array's size.
    counts_df = (
        scored_df.selectExpr(
            "_is_attack", "posexplode_outer(_outcomes) AS (at, outcome)"
        )
        .filter("at IS NOT NULL")
        .selectExpr(
            "*",
            f"if(at < {len(linear_models.margins)}, outcome, {leaf_prediction}) = 1 AS alarm",
        )
        .groupBy("at")
        .agg(*agg_exprs)
    )
    model_counts = [(0, 0, 0)] * len(model_keys)
    for model_idx, *counts in collect_bounded(counts_df, len(model_keys), "models"):
        model_counts[model_idx] = counts
    error_counts = [
        false_positives + false_negatives
        for _, false_positives, false_negatives in model_counts
    ]
    sorted_error_counts = sorted(error_counts)
    return create_local_dataframe(
        records.sparkSession,
        [
            (*model_key, *counts, bisect_left(sorted_error_counts, n_errors) + 1)
            for model_key, counts, n_errors in zip(
                model_keys, model_counts, error_counts, strict=True
            )
        ],
        "kind string, model_id long, n_rows long, false_alarms long, misses long, place int",
    ).selectExpr(
        "* EXCEPT (place)",
        "try_divide(n_rows - false_alarms - misses, n_rows) AS accuracy",
        "place AS accuracy_rank",
    )


def _filter_labelled(records: DataFrame) -> DataFrame:
    labelled_df = records.filter(is_in(LABEL, CONNECTION_CLASSES))
    return labelled_df.selectExpr("*", f"{LABEL} = '{ATTACK}' AS _is_attack")
