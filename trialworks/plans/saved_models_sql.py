"""DuckDB SQL for the queries in ``saved_models``."""

from trialworks.plans.sql_parts import ALL_FINITE, unpivot_sql
from trialworks.schema import CONNECTION_SCHEMA as SCHEMA

_LABELLED_RECORDS = "SELECT * FROM connections WHERE label IN ('normal', 'attack')"


def scoring_ctes(records_query: str) -> str:
    """Build the CTEs that score the rows of ``records_query`` with the saved models.

    ``margins`` holds the logistic scores, ``visits`` the tree nodes traversed, and ``leaves``
    the tree predictions.
    """
    return f"""RECURSIVE
records AS ({records_query}),
numbers AS ({unpivot_sql("records", SCHEMA.continuous)}),
symbols AS ({unpivot_sql("records", SCHEMA.symbolic)}),
terms AS (SELECT model_id, unnest(terms, recursive := true) FROM linear_models),
addends AS (
    SELECT model.model_id, conn_id, model.intercept AS addend
    FROM (SELECT conn_id, unnest((SELECT list({{model_id: model_id, intercept: intercept}})
                                  FROM linear_models)) AS model FROM records)
    UNION ALL SELECT model_id, conn_id, weight * value FROM terms JOIN numbers ON name = attribute
    UNION ALL SELECT model_id, conn_id, weight
              FROM terms JOIN symbols ON name = attribute AND value = level),
margins AS (
    SELECT model_id, conn_id, sum(addend) AS margin, 1 / (1 + exp(-margin)) AS probability
    FROM addends GROUP BY model_id, conn_id),
visits AS (
    SELECT conn_id, unnest((SELECT list(node_id) FROM tree_nodes WHERE is_root)) AS node_id,
           0 AS depth
    FROM records
    UNION ALL
    SELECT v.conn_id, child.node_id, v.depth + 1
    FROM visits v JOIN tree_nodes n ON n.node_id = v.node_id
    LEFT JOIN numbers x ON x.conn_id = v.conn_id AND x.name = n.attribute
    LEFT JOIN symbols s ON s.conn_id = v.conn_id AND s.name = n.attribute
    JOIN tree_nodes child
      ON child.node_id = if(x.value <= n.threshold OR s.value = n.level, n.left_id, n.right_id)),
leaves AS (
    SELECT model_id, conn_id, node_id, n_normal, n_attack, n_attack > n_normal AS alarm
    FROM visits JOIN tree_nodes USING (node_id)
    QUALIFY depth = max(depth) OVER (PARTITION BY model_id, conn_id))"""


LOGISTIC_SCORES = f"""
WITH {scoring_ctes(f"SELECT DISTINCT * FROM new_connections WHERE {ALL_FINITE}")}
SELECT *, (margin > 0)::INT AS prediction FROM margins
"""

TREE_SCORES = f"""
WITH {scoring_ctes("SELECT DISTINCT * FROM new_connections")}
SELECT model_id, conn_id, node_id AS leaf_id, n_attack::DOUBLE AS raw_score,
       n_attack / nullif(n_normal + n_attack, 0) AS probability, alarm::INT AS prediction
FROM leaves
"""

NODE_TRAFFIC = f"""
WITH {scoring_ctes(_LABELLED_RECORDS)},
reachable AS (
    SELECT model_id, node_id, left_id, right_id, 0 AS depth FROM tree_nodes WHERE is_root
    UNION ALL
    SELECT n.model_id, n.node_id, n.left_id, n.right_id, parent.depth + 1
    FROM reachable parent JOIN tree_nodes n ON n.node_id IN (parent.left_id, parent.right_id))
SELECT model_id, node_id, reachable.depth,
       count(*) FILTER (label = 'normal') AS seen_normal,
       count(*) FILTER (label = 'attack') AS seen_attack,
       2 * avg((label = 'attack')::INT) * avg((label = 'normal')::INT) AS gini
FROM reachable LEFT JOIN visits USING (node_id) LEFT JOIN records USING (conn_id)
GROUP BY model_id, node_id, reachable.depth
"""

LEADERBOARD = f"""
WITH {scoring_ctes(f"{_LABELLED_RECORDS} AND {ALL_FINITE}")},
models AS (
    SELECT 'LR' AS kind, model_id FROM linear_models
    UNION ALL SELECT 'DT', model_id FROM tree_nodes WHERE is_root),
alarms AS (
    SELECT 'LR' AS kind, model_id, conn_id, margin > 0 AS alarm FROM margins
    UNION ALL SELECT 'DT', model_id, conn_id, alarm FROM leaves)
SELECT kind, model_id, count(label) AS n_rows,
       count(*) FILTER (alarm AND label = 'normal') AS false_alarms,
       count(*) FILTER (NOT alarm AND label = 'attack') AS misses,
       avg((alarm = (label = 'attack'))::INT) AS accuracy,
       (rank() OVER (ORDER BY false_alarms + misses))::INT AS accuracy_rank
FROM models LEFT JOIN alarms USING (kind, model_id) LEFT JOIN records USING (conn_id)
GROUP BY kind, model_id
"""
