"""DuckDB SQL for the queries in ``records``."""

from trialworks.plans.sql_parts import (
    ALL_FINITE,
    parse_decimal_sql,
    sample_std,
    unpivot_sql,
    string_literals,
)
from trialworks.schema import CONNECTION_SCHEMA as SCHEMA

_CATEGORICAL_COLUMNS = (*SCHEMA.symbolic, "label")

_DECLARED_SCHEMA_CTE = """
declared AS (
    SELECT (line_no - 1)::INT AS field_no, split_part(line, ':', 1) AS attribute,
           if(ends_with(line, 'symbolic.'), 'symbolic', 'continuous') AS kind
    FROM attribute_lines
    UNION ALL SELECT 41, 'label', 'symbolic')"""

VALIDATED_LINES_CTES = f"""{_DECLARED_SCHEMA_CTE},
fields AS (SELECT *, string_split(line, ',') AS f FROM connection_lines),
bad AS (
    SELECT line_id, arg_min(attribute, field_no) AS attribute
    FROM (SELECT line_id, unnest(f) AS text, unnest(range(len(f))) AS field_no FROM fields)
    JOIN declared USING (field_no)
    WHERE kind = 'continuous' AND text <> '' AND {parse_decimal_sql("text")} IS NULL
    GROUP BY line_id),
checked AS (
    SELECT *, CASE WHEN len(f) <> 42 THEN 'field_count'
                   WHEN attribute IS NOT NULL THEN 'bad_number' END AS reason
    FROM fields LEFT JOIN bad USING (line_id))"""

_TYPED_FIELDS = ", ".join(
    (
        parse_decimal_sql(f"f[{i}]")
        if name in SCHEMA.continuous
        else f"nullif(f[{i}], '')"
    )
    + f' AS "{name}"'
    for i, name in enumerate(SCHEMA.columns, start=1)
)

ACCEPTED_RECORDS = f"""
WITH {VALIDATED_LINES_CTES}
SELECT line_id, {_TYPED_FIELDS} FROM checked WHERE reason IS NULL
"""

REJECTED_LINES = f"""
WITH {VALIDATED_LINES_CTES}
SELECT line_id, file_name, reason, len(f)::INT AS n_fields,
       if(reason = 'bad_number', attribute, NULL) AS attribute, line
FROM checked WHERE reason IS NOT NULL
"""


def _field_values_sql(table: str) -> str:
    return f"""
    SELECT unnest(range(42)) AS field_no, unnest(string_split(line, ',')) AS text
    FROM {table} WHERE len(string_split(line, ',')) = 42"""


DECLARED_AND_INFERRED_KINDS = f"""
WITH {_DECLARED_SCHEMA_CTE}
SELECT field_no::INT AS field_no, attribute, kind AS declared_kind,
       count(*) FILTER (text <> '') AS n_values,
       count(*) FILTER (text <> '' AND {parse_decimal_sql("text")} IS NULL) AS n_not_numbers,
       if(n_values > 0 AND n_not_numbers = 0, 'continuous', 'symbolic') AS inferred_kind,
       kind = inferred_kind AS agrees
FROM declared LEFT JOIN ({_field_values_sql("connection_lines")}) USING (field_no)
GROUP BY field_no, attribute, kind
"""


def _field_types_sql(split: str) -> str:
    return f"""
    SELECT field_no, count(*) FILTER (text = '') AS {split}_empty,
           CASE WHEN bool_and(regexp_full_match(text, ' *[+-]?[0-9]{{1,18}} *')) FILTER (text <> '')
                THEN 'integer'
                WHEN bool_and({parse_decimal_sql("text")} IS NOT NULL) FILTER (text <> '') THEN 'double'
                ELSE 'string' END AS {split}_type
    FROM range(42) AS fields(field_no) LEFT JOIN ({_field_values_sql(f"{split}_lines")}) USING (field_no)
    GROUP BY field_no"""


INFERRED_FIELD_TYPES = f"""
SELECT field_no::INT AS field_no, train_type, test_type, train_empty, test_empty,
       train_type = 'string' AS categorical, train_type = test_type AS agrees
FROM ({_field_types_sql("train")}) JOIN ({_field_types_sql("test")}) USING (field_no)
"""

_POSITIONAL_FIELDS = ", ".join(
    (f"f[{i + 1}]" if i in (1, 2, 3) else parse_decimal_sql(f"f[{i + 1}]"))
    + f" AS c{i}"
    for i in range(40)
)

PREPARED_PAIR = f"""
WITH lines AS (
    SELECT 'train' AS split, line_id, string_split(line, ',') AS fields FROM train_lines
    UNION ALL SELECT 'test', line_id, string_split(line, ',') FROM test_lines),
kept AS (SELECT *, fields[1:24] || fields[26:42] AS f FROM lines WHERE len(fields) = 42),
typed AS (
    SELECT split, line_id, {_POSITIONAL_FIELDS}, f[41] AS label
    FROM kept WHERE NOT list_contains(f, ''))
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
"""

_NULL_FLAGS = "(SELECT conn_id, COLUMNS(* EXCLUDE conn_id) IS NULL FROM connections)"

NULL_LOSSES = f"""
WITH cells AS (
    SELECT name, value AS is_null, sum(value::INT) OVER (PARTITION BY conn_id) AS nulls_in_row
    FROM ({unpivot_sql(_NULL_FLAGS, SCHEMA.columns)}))
SELECT name AS column_name,
       count(*) FILTER (is_null) AS n_null,
       count(*) FILTER (is_null AND nulls_in_row = 1) AS n_only_null,
       count(is_null) AS n_rows,
       count(*) FILTER (nulls_in_row = 0) AS n_complete
FROM unnest([{string_literals(SCHEMA.columns)}]) AS names(name) LEFT JOIN cells USING (name)
GROUP BY name
"""

_DISTINCT_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_distinct
    FROM (SELECT DISTINCT "{name}" FROM connections)""" for name in SCHEMA.columns
)

DISTINCT_COUNTS = f"""
SELECT *, n_distinct <= 1 AS is_constant,
       n_distinct > 1 AND column_name IN ({string_literals(SCHEMA.symbolic)}) AS one_hot
FROM ({_DISTINCT_PER_COLUMN})
"""

SUMMARY_BY_LABEL = f"""
WITH cells AS (
    SELECT label, name, if(isfinite(value), value, NULL) AS x
    FROM ({unpivot_sql("connections", SCHEMA.continuous, "label")}) WHERE label IS NOT NULL)
SELECT label, name AS attribute, count(x) AS n_values, count(*) - count(x) AS n_missing,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, {sample_std("x")} AS std
FROM cells GROUP BY label, name
"""

_LAYOUT_CTES = f"""
history AS ({unpivot_sql("connections", _CATEGORICAL_COLUMNS)}),
levels AS (
    SELECT name, value, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) - 1)::INT AS rank
    FROM history WHERE value IS NOT NULL GROUP BY name, value),
sizes AS (
    SELECT name, count(DISTINCT value)::INT AS n_levels,
           n_levels + (count(conn_id) > count(value))::INT > 1 AS one_hot
    FROM unnest([{string_literals(_CATEGORICAL_COLUMNS)}]) AS names(name) LEFT JOIN history USING (name) GROUP BY name),
widths AS (
    SELECT name, list_position([{string_literals(SCHEMA.attributes)}], name) AS place, one_hot,
           if(one_hot, n_levels + 1, 1) AS n_slots
    FROM unnest([{string_literals(SCHEMA.attributes)}]) AS names(name) LEFT JOIN sizes USING (name)),
layout AS (
    SELECT *, (sum(n_slots) OVER (ORDER BY place) - n_slots)::INT AS first_slot,
           (sum(n_slots) OVER ())::INT AS width
    FROM widths)"""


def _encoding_ctes(records_sql: str) -> str:
    return f"""{_LAYOUT_CTES},
records AS ({records_sql}),
indexes AS (
    SELECT conn_id, name, coalesce(rank, n_levels) AS rank, n_levels, one_hot
    FROM ({unpivot_sql("records", _CATEGORICAL_COLUMNS)})
    LEFT JOIN levels USING (name, value) JOIN sizes USING (name)),
entries AS (
    SELECT conn_id, first_slot AS slot, value, width
    FROM ({unpivot_sql("records", SCHEMA.continuous)}) JOIN layout USING (name)
    UNION ALL
    SELECT conn_id, first_slot + if(one_hot, rank, 0), if(one_hot, 1, rank), width
    FROM indexes JOIN layout USING (name, one_hot))"""


LEVEL_INDEXES = f"""
WITH {_LAYOUT_CTES}
SELECT name AS column_name, value AS level, n_rows, rank AS level_index FROM levels
"""

_INDEX_COLUMNS = ", ".join(
    f"max(rank) FILTER (name = '{name}') AS {name}" for name in _CATEGORICAL_COLUMNS
)
_INDEXED_COLUMNS = ", ".join(
    f'wide."{name}"' if name in _CATEGORICAL_COLUMNS else f'records."{name}"'
    for name in SCHEMA.columns
)

INDEXED_RECORDS = f"""
WITH {_encoding_ctes("SELECT DISTINCT * FROM new_connections")},
wide AS (SELECT conn_id, {_INDEX_COLUMNS} FROM indexes GROUP BY conn_id)
SELECT conn_id, {_INDEXED_COLUMNS} FROM records JOIN wide USING (conn_id)
"""

HOT_SLOTS = f"""
WITH {_encoding_ctes("SELECT DISTINCT * FROM new_connections")}
SELECT conn_id, name AS attribute, n_levels + 1 AS width, rank AS hot_slot,
       rank < n_levels AS is_known
FROM indexes WHERE one_hot AND name <> 'label'
"""

SLOT_LAYOUT = f"""
WITH {_LAYOUT_CTES},
slots AS (SELECT *, unnest(range(n_slots))::INT AS rank FROM layout)
SELECT first_slot + rank AS slot, name AS attribute,
       CASE WHEN one_hot IS NULL THEN 'continuous' WHEN NOT one_hot THEN 'index'
            WHEN value IS NULL THEN 'other' ELSE 'level' END AS kind,
       if(one_hot, value, NULL) AS level
FROM slots LEFT JOIN levels USING (name, rank)
"""

FEATURE_ENTRIES = f"""
WITH {_encoding_ctes(f"SELECT DISTINCT * FROM new_connections WHERE {ALL_FINITE}")}
SELECT * FROM entries WHERE value <> 0
"""

UNIT_FEATURE_ENTRIES = f"""
WITH {_encoding_ctes(f"SELECT * FROM connections WHERE {ALL_FINITE}")},
norms AS (SELECT conn_id, sqrt(sum(value * value)) AS norm FROM entries GROUP BY conn_id)
SELECT conn_id, slot, value / norm AS value, norm
FROM entries JOIN norms USING (conn_id) WHERE entries.value <> 0
"""

UNSEEN_LEVELS = f"""
WITH arrivals AS (SELECT DISTINCT * FROM new_connections)
SELECT name AS attribute, value AS level, count(*) AS n_records,
       count(*) FILTER (label = 'attack') AS n_attacks,
       count(*) / (SELECT count(*) FROM arrivals) AS share, min(seen_at) AS first_seen_at
FROM ({unpivot_sql("arrivals", SCHEMA.symbolic, "label, seen_at")})
ANTI JOIN ({unpivot_sql("connections", SCHEMA.symbolic)}) USING (name, value)
WHERE value IS NOT NULL GROUP BY name, value
"""
