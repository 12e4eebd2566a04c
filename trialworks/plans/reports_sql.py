"""DuckDB SQL for the queries in ``reports``."""

from trialworks.plans.results_sql import (
    BOX_PLOT_SUBQUERY,
    LATEST_RESULTS_CTE,
    PAIRS_CTE,
    SIGNED_RANK_CTES,
    SUMMARIES_CTE,
    T_TEST_CTES,
    Z_SCORES_CTE,
)
from trialworks.plans.sql_parts import (
    parse_decimal_sql,
    population_std,
    string_literals,
)
from trialworks.vocabulary import MODEL_STATS, RUN_METRICS, VARIANTS

_PARSED_LINES_CTES = f"""
lines AS (
    SELECT *, if(contains(line, ':'), split_part(line, ':', 1), NULL) AS name,
           {parse_decimal_sql("split_part(line, ':', 2)")} AS value,
           last_value(if(regexp_matches(line, '^SEED [0-9]'), line, NULL) IGNORE NULLS) OVER so_far
               AS heading,
           regexp_extract(heading, '[0-9]+')::BIGINT AS trial,
           CASE contains(heading, 'LOGISTIC') WHEN true THEN 'LR' WHEN false THEN 'DT' END AS model,
           last_value(if(line IN ('LR SUMMARY', 'DT SUMMARY'), line[:2], NULL) IGNORE NULLS)
               OVER so_far AS summary_model,
           last_value(if(line IN ({string_literals(VARIANTS)}, ''), line, NULL) IGNORE NULLS) OVER so_far
               AS variant
    FROM report_lines WINDOW so_far AS (PARTITION BY experiment_id ORDER BY line_no)),
metric_lines AS (
    SELECT experiment_id, line_no, trial, model, name AS metric, value
    FROM lines WHERE value IS NOT NULL AND name IN ({string_literals((*RUN_METRICS, *MODEL_STATS))})),
reported AS (
    SELECT * FROM metric_lines WHERE trial IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY experiment_id, trial, model, metric))"""

PARSED_RESULTS_CTES = f"{_PARSED_LINES_CTES}, results AS (FROM reported)"

METRIC_LINES = f"WITH {_PARSED_LINES_CTES} SELECT * FROM metric_lines"

MODEL_COMPARISON = f"""
WITH RECURSIVE {PARSED_RESULTS_CTES}, {PAIRS_CTE}, {T_TEST_CTES}, {SIGNED_RANK_CTES}
SELECT experiment_id, metric, t.n_pairs, dt_mean, dt_std, lr_mean, lr_std, t_stat,
       t.p_value AS t_p, w.p_value AS wilcoxon_p, significant
FROM t_tests t JOIN signed_rank_tests w USING (experiment_id, metric)
"""

MEAN_Z_SCORES = f"""
WITH {PARSED_RESULTS_CTES}, {Z_SCORES_CTE}
SELECT experiment_id, model, coalesce(metric, 'overall') AS metric, count(*) AS n_values,
       avg(z_score) AS mean_z
FROM z_scores WHERE z_score IS NOT NULL GROUP BY experiment_id, model, ROLLUP (z_scores.metric)
"""

REPORTED_BOX_FIGURES = f"WITH {PARSED_RESULTS_CTES} SELECT * FROM ({BOX_PLOT_SUBQUERY})"

MERGED_RESULTS = f"""
WITH {_PARSED_LINES_CTES}, {LATEST_RESULTS_CTE}
SELECT experiment_id, trial, model, metric, coalesce(reported.value, results.value) AS value,
       CASE WHEN line_no IS NULL THEN 'kept' WHEN entry_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM results FULL JOIN reported USING (experiment_id, trial, model, metric)
"""

FAULTY_LINES = f"""
WITH {_PARSED_LINES_CTES}
SELECT experiment_id, line_no,
       CASE WHEN starts_with(line, 'SEED') AND line IS DISTINCT FROM heading THEN 'bad_heading'
            WHEN name IS NULL OR name NOT IN ({string_literals(RUN_METRICS)}) THEN NULL
            WHEN lines.value IS NULL THEN 'bad_value'
            WHEN heading IS NOT NULL AND reported.value IS NULL THEN 'superseded' END AS reason,
       line
FROM lines LEFT JOIN reported USING (experiment_id, line_no) WHERE reason IS NOT NULL
"""

SUMMARY_AUDIT = f"""
WITH {PARSED_RESULTS_CTES}, {SUMMARIES_CTE},
stated AS (
    SELECT experiment_id, line_no, summary_model AS model, split_part(name, ' - ', 1) AS metric,
           split_part(name, ' - ', 2) AS stat, value AS stated
    FROM lines
    WHERE summary_model IS NOT NULL AND value IS NOT NULL
      AND regexp_full_match(name, '({"|".join(RUN_METRICS)}) - (min|max|avg|std)'))
SELECT stated.*,
       CASE stat WHEN 'min' THEN min_value WHEN 'max' THEN max_value WHEN 'avg' THEN mean
                 ELSE std END AS recomputed,
       stated.stated - recomputed AS deviation
FROM stated LEFT JOIN summaries USING (experiment_id, model, metric)
"""

VARIANT_COMPARISON = f"""
WITH {_PARSED_LINES_CTES},
variants AS (
    SELECT experiment_id, variant,
           arg_max(value, line_no) FILTER (name IN ('test_acc', 'test_accuracy')) AS test_accuracy,
           arg_max(value, line_no) FILTER (name IN ('test_roc', 'test_roc_auc')) AS test_auc,
           arg_max(value, line_no) FILTER (name IN ('runtime', 'runtime_sec')) AS runtime_sec
    FROM lines WHERE variant <> '' AND (line = variant OR value IS NOT NULL)
    GROUP BY experiment_id, variant)
SELECT *, test_accuracy - max(test_accuracy) FILTER (variant = 'BASELINE') OVER experiment AS gain,
       coalesce(test_accuracy = max(test_accuracy) OVER experiment, false) AS is_best
FROM variants WINDOW experiment AS (PARTITION BY experiment_id)
"""

_SLOTS_PATTERN = r"\[((?:[0-9]{1,9},)*[0-9]{1,9}|)\]"
_VALUES_PATTERN = r"\[([^ \]]*)\]"
_VECTOR_PATTERN = rf"model_coefficients: (?:\(([0-9]{{1,9}}),{_SLOTS_PATTERN},{_VALUES_PATTERN}\)|{_VALUES_PATTERN})"

_VECTORS_CTES = f"""{_PARSED_LINES_CTES},
vector_texts AS (
    SELECT experiment_id, line_no, trial,
           regexp_extract(line, '{_VECTOR_PATTERN}', ['width', 'slots', 'sparse', 'dense']) AS part
    FROM lines WHERE regexp_full_match(line, '{_VECTOR_PATTERN}')),
vector_parts AS (
    SELECT experiment_id, line_no, trial, part.width <> '' AS is_sparse,
           [{parse_decimal_sql("item")} FOR item IN
               coalesce(string_split(nullif(part.sparse || part.dense, ''), ','), [])] AS items,
           if(is_sparse, coalesce(string_split(nullif(part.slots, ''), ',')::INT[], []),
              range(len(items))::INT[]) AS slots,
           if(is_sparse, TRY_CAST(part.width AS INT), len(items)::INT) AS width
    FROM vector_texts),
vectors AS (
    SELECT * FROM vector_parts
    WHERE list_count(items) = len(items) AND len(items) = len(slots)
      AND slots = list_sort(list_distinct(slots)) AND coalesce(list_max(slots) < width, true)),
entries AS (
    SELECT * FROM (
        SELECT experiment_id, line_no, unnest(slots) AS slot, trial, width,
               unnest(items) AS coefficient, is_sparse
        FROM vectors)
    WHERE coefficient <> 0)"""

COEFFICIENT_ROWS = f"WITH {_VECTORS_CTES} SELECT * EXCLUDE is_sparse FROM entries"

SLOT_STABILITY = f"""
WITH {_VECTORS_CTES},
filled AS (
    SELECT experiment_id, width, slot, coalesce(coefficient, 0) AS x
    FROM (SELECT DISTINCT experiment_id, width, slot FROM entries WHERE is_sparse)
    JOIN (FROM vectors WHERE is_sparse) USING (experiment_id, width)
    LEFT JOIN entries USING (experiment_id, width, slot, line_no))
SELECT experiment_id, width, slot, count(*) AS n_models, count(*) FILTER (x > 0) AS n_positive,
       count(*) FILTER (x < 0) AS n_negative, avg(x) AS mean, {population_std("x")} AS std
FROM filled GROUP BY experiment_id, width, slot
"""
