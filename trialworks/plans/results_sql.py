"""DuckDB SQL for the queries in ``results``."""

from trialworks.plans.sql_parts import population_std, sample_std, string_literals
from trialworks.vocabulary import QUALITY_METRICS, RUN_METRICS, TEST_METRICS

LATEST_RESULTS_CTE = """
results AS (
    SELECT * FROM (
        SELECT * FROM run_metrics
        QUALIFY row_number() OVER (
            PARTITION BY experiment_id, trial, model, metric ORDER BY entry_id DESC) = 1)
    WHERE isfinite(value))"""

# The fragments below depend on a CTE named `results`.
SUMMARIES_CTE = f"""
summaries AS (
    SELECT experiment_id, model, metric, count(*) AS n_trials, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean, {population_std("value")} AS std
    FROM results GROUP BY experiment_id, model, metric)"""

PAIRS_CTE = f"""
pairs AS (
    SELECT experiment_id, metric, trial, dt.value AS dt_value, lr.value AS lr_value,
           dt.value - lr.value AS difference
    FROM results dt JOIN results lr USING (experiment_id, metric, trial)
    WHERE dt.model = 'DT' AND lr.model = 'LR' AND metric IN ({string_literals(QUALITY_METRICS)}))"""

Z_SCORES_CTE = f"""
z_scores AS (
    SELECT experiment_id, trial, model, metric, value,
           if(min(value) OVER pool < max(value) OVER pool,
              (value - avg(value) OVER pool) / stddev_pop(value) OVER pool, NULL) AS z_score
    FROM results WHERE metric IN ({string_literals(TEST_METRICS)})
    WINDOW pool AS (PARTITION BY experiment_id, metric))"""


def _build_t_test_ctes(variance_factor: str) -> str:
    """Build the paired t-test CTEs.

    The p-value uses the incomplete beta function I_x(a, b), evaluated as a hypergeometric series.
    """
    return f"""
t_stats AS (
    SELECT experiment_id, metric, count(*) AS n_pairs, avg(difference) AS mean_difference,
           avg(dt_value) AS dt_mean, {sample_std("dt_value")} AS dt_std,
           avg(lr_value) AS lr_mean, {sample_std("lr_value")} AS lr_std,
           if(max(difference) - min(difference) >= 1e-12,
              avg(difference) / sqrt(var_samp(difference) * ({variance_factor})), NULL) AS t_stat
    FROM pairs GROUP BY experiment_id, metric),
beta_arguments AS (
    SELECT *, abs(t_stat) > 3 AS in_tail,
           if(in_tail, (n_pairs - 1) / 2, 0.5) AS a, if(in_tail, 0.5, (n_pairs - 1) / 2) AS b,
           if(in_tail, n_pairs - 1, t_stat ** 2) / (n_pairs - 1 + t_stat ** 2) AS x
    FROM t_stats WHERE t_stat IS NOT NULL),
t_tails AS (
    SELECT experiment_id, metric, in_tail,
           sum(if(x = 0, 0, exp((a + k) * ln(x) + b * ln(1 - x)
                                + lgamma(a + b + k) - lgamma(a + k + 1) - lgamma(b)))) AS beta,
           if(in_tail, beta, 1 - beta) AS p
    FROM (SELECT *, unnest(range(500 + 5 * n_pairs)) AS k FROM beta_arguments)
    GROUP BY experiment_id, metric, in_tail),
t_tests AS (
    SELECT t_stats.*, if(p < 1e-100, 0, p) AS p_value, if(p < 0.05, 'YES', 'NO') AS significant
    FROM t_stats LEFT JOIN t_tails USING (experiment_id, metric))"""


T_TEST_CTES = _build_t_test_ctes("1 / count(*)")

# The exact p-value counts sign assignments recursively, one rank at a time. The normal
# approximation integrates the tail density beyond |z| using Simpson's rule.
SIGNED_RANK_CTES = """
sign_choices AS (
    SELECT 0::BIGINT AS n, 0::BIGINT AS w, 1::DOUBLE AS share
    UNION ALL
    SELECT n + 1, w, sum(share) / 2
    FROM (SELECT n, unnest([w, w + n + 1]) AS w, share FROM sign_choices WHERE n < 50)
    GROUP BY n, w),
exact_tails AS (
    SELECT n, w, least(1, 2 * sum(share) OVER (PARTITION BY n ORDER BY w)) AS exact_p
    FROM sign_choices),
ranks AS (
    SELECT experiment_id, metric, trial,
           count(*) OVER (PARTITION BY experiment_id, metric, abs(difference)) AS n_tied,
           rank() OVER (PARTITION BY experiment_id, metric ORDER BY abs(difference))
               + (n_tied - 1) / 2 AS mean_rank
    FROM pairs WHERE difference <> 0),
rank_sums AS (
    SELECT experiment_id, metric, count(*) AS n_pairs, count(mean_rank) AS n,
           sum(if(difference > 0, mean_rank, 0)) AS w_plus,
           sum(if(difference < 0, mean_rank, 0)) AS w_minus, least(w_plus, w_minus) AS w,
           n_pairs <= 50 AND n = n_pairs AND max(n_tied) = 1 AS is_exact,
           (n * (n + 1) / 4 - w)
               / sqrt(n * (n + 1) * (2 * n + 1) / 24 - sum(n_tied * n_tied - 1) / 48) AS z,
           0.004 / (1 + z / 4) AS h
    FROM pairs LEFT JOIN ranks USING (experiment_id, metric, trial)
    GROUP BY experiment_id, metric),
normal_tails AS (
    SELECT experiment_id, metric,
           2 * sum(h / 3 * if(k = 0, 1, 2 + 2 * (k % 2)) * exp(-((z + k * h) ** 2) / 2))
               / sqrt(2 * pi()) AS normal_p
    FROM (SELECT *, unnest(range(2500)) AS k FROM rank_sums WHERE NOT is_exact)
    GROUP BY experiment_id, metric),
signed_rank_tests AS (
    SELECT experiment_id, metric, n_pairs, n AS n_nonzero, w_plus, w_minus, is_exact,
           if(is_exact, exact_p, if(normal_p < 1e-100, 0, normal_p)) AS p_value
    FROM rank_sums LEFT JOIN exact_tails USING (n, w)
    LEFT JOIN normal_tails USING (experiment_id, metric))"""

REPORT_ROWS = f"""
WITH {LATEST_RESULTS_CTE}, {SUMMARIES_CTE},
figures AS (
    SELECT experiment_id, trial, model, metric, 0 AS stat_no, metric AS caption, value FROM results
    UNION ALL
    SELECT experiment_id, NULL, model, metric, unnest(range(4)),
           metric || ' - ' || unnest(['min', 'max', 'avg', 'std']),
           unnest([min_value, max_value, mean, std])
    FROM summaries),
value_lines AS (
    SELECT experiment_id, trial, model,
           4 * list_position([{string_literals(RUN_METRICS)}], metric) + stat_no AS place, caption, value
    FROM figures WHERE model IN ('LR', 'DT') AND metric IN ({string_literals(RUN_METRICS)})),
blocks AS (
    SELECT DISTINCT experiment_id, trial, model,
           coalesce('SEED ' || trial
                        || if(model = 'LR', ' - LOGISTIC REGRESSION', ' - DECISION TREE'),
                    model || ' SUMMARY') AS heading
    FROM value_lines)
SELECT experiment_id,
       row_number() OVER (PARTITION BY experiment_id ORDER BY trial NULLS LAST, model DESC, place)
           AS line_no,
       caption, value
FROM (FROM value_lines UNION ALL
      SELECT experiment_id, trial, model, unnest([0, 99]), unnest([heading, '']), NULL FROM blocks)
"""

METRIC_SUMMARIES = f"WITH {LATEST_RESULTS_CTE}, {SUMMARIES_CTE} SELECT * FROM summaries"

_MEAN_COLUMNS = ", ".join(
    f"avg(value) FILTER (metric = '{metric}') AS {metric}" for metric in QUALITY_METRICS
)

PIVOTED_MEANS = f"""
WITH {LATEST_RESULTS_CTE}
SELECT experiment_id, model, {_MEAN_COLUMNS}
FROM results WHERE metric IN ({string_literals(QUALITY_METRICS)}) GROUP BY experiment_id, model
"""

PAIRED_SCORES = f"""
WITH {LATEST_RESULTS_CTE}, {PAIRS_CTE}
SELECT *, ['LR', 'TIE', 'DT'][sign(difference) + 2] AS winner FROM pairs
"""

PAIRED_T_TEST = f"""
WITH {LATEST_RESULTS_CTE}, {PAIRS_CTE}, {T_TEST_CTES}
SELECT experiment_id, metric, n_pairs, mean_difference, t_stat, p_value, significant FROM t_tests
"""

CORRECTED_T_TEST = f"""
WITH {LATEST_RESULTS_CTE}, {PAIRS_CTE}
SELECT experiment_id, metric, plain.n_pairs, plain.mean_difference, plain.p_value AS uncorrected_p,
       corrected.t_stat, corrected.p_value, corrected.significant
FROM (WITH {T_TEST_CTES} FROM t_tests) plain
JOIN (WITH {_build_t_test_ctes("1 / count(*) + 3 / 7")} FROM t_tests) corrected USING (experiment_id, metric)
"""

SIGNED_RANK_TEST = f"""
WITH RECURSIVE {LATEST_RESULTS_CTE}, {PAIRS_CTE}, {SIGNED_RANK_CTES} SELECT * FROM signed_rank_tests
"""

TEST_Z_SCORES = f"WITH {LATEST_RESULTS_CTE}, {Z_SCORES_CTE} SELECT * FROM z_scores"

BOX_PLOT_SUBQUERY = f"""
WITH fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER series AS q1,
           quantile_cont(value, 0.5) OVER series AS median,
           quantile_cont(value, 0.75) OVER series AS q3,
           value < q1 - 1.5 * (q3 - q1) - 1e-12 AS is_low,
           value > q3 + 1.5 * (q3 - q1) + 1e-12 AS is_high
    FROM results WHERE metric IN ({string_literals(QUALITY_METRICS)})
    WINDOW series AS (PARTITION BY experiment_id, model, metric))
SELECT experiment_id, model, metric, count(*) AS n_trials,
       least(q1, min(value) FILTER (NOT is_low AND NOT is_high)) AS whisker_low, q1, median, q3,
       greatest(q3, max(value) FILTER (NOT is_low AND NOT is_high)) AS whisker_high,
       count(*) FILTER (is_low) AS n_low_outliers, count(*) FILTER (is_high) AS n_high_outliers
FROM fenced GROUP BY experiment_id, model, metric, q1, median, q3
"""

BOX_FIGURES = f"WITH {LATEST_RESULTS_CTE} SELECT * FROM ({BOX_PLOT_SUBQUERY})"

RADAR_POLYGONS = f"""
WITH {LATEST_RESULTS_CTE}, {SUMMARIES_CTE},
corners AS (
    SELECT *, unnest(range(6))::INT AS point_no,
           split || '_' || unnest(['accuracy', 'f1', 'precision', 'recall', 'roc_auc', 'accuracy'])
               AS metric,
           if(split = 'train', 'Train ', 'Test ')
               || unnest(['Accuracy', 'F1', 'Precision', 'Recall', 'Roc Auc', 'Accuracy'])
               AS axis_label
    FROM (SELECT DISTINCT experiment_id, model, split_part(metric, '_', 1) AS split
          FROM results WHERE metric IN ({string_literals(QUALITY_METRICS)})))
SELECT corners.*, 2 * pi() * (point_no % 5) / 5 AS angle, mean
FROM corners LEFT JOIN summaries USING (experiment_id, model, metric)
"""

Z_SCORE_DENSITIES = f"""
WITH {LATEST_RESULTS_CTE}, {Z_SCORES_CTE},
spans AS (
    SELECT experiment_id, metric, model, stddev_samp(z_score) * count(*) ** -0.2 AS bandwidth,
           min(z_score) - 2 * bandwidth AS low, max(z_score) + 2 * bandwidth AS high
    FROM z_scores GROUP BY experiment_id, metric, model HAVING min(value) < max(value)),
grid AS (
    SELECT *, low + (high - low) * point_no / 99 AS z
    FROM (SELECT *, unnest(range(100))::INT AS point_no FROM spans))
SELECT experiment_id, metric, model, point_no, z,
       avg(exp(-(((z - z_score) / bandwidth) ** 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density,
       bandwidth
FROM grid JOIN z_scores USING (experiment_id, metric, model)
GROUP BY experiment_id, metric, model, point_no, z, bandwidth
"""

TRAIN_TEST_GAPS = f"""
WITH {LATEST_RESULTS_CTE},
gaps AS (
    SELECT experiment_id, model, substr(test.metric, 6) AS measure, train.value - test.value AS gap
    FROM results train JOIN results test USING (experiment_id, trial, model)
    WHERE test.metric IN ({string_literals(TEST_METRICS)})
      AND train.metric = replace(test.metric, 'test_', 'train_'))
SELECT experiment_id, model, measure, count(*) AS n_trials,
       count(*) FILTER (gap > 0) AS n_worse_on_test, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM gaps GROUP BY experiment_id, model, measure
"""

OWED_RUNS = f"""
WITH {LATEST_RESULTS_CTE},
trials AS (
    SELECT experiment_id, trial FROM run_metrics
    UNION
    SELECT experiment_id, unnest(range(min(trial), min(trial) + 10))
    FROM run_metrics GROUP BY experiment_id),
owed AS (
    SELECT *, unnest([{string_literals(RUN_METRICS)}]) AS metric
    FROM (SELECT *, unnest(['LR', 'DT']) AS model FROM trials))
SELECT experiment_id, trial, model, count(*)::INT AS n_missing,
       string_agg(metric, ',' ORDER BY metric) AS missing_metrics,
       if(count(*) = 11, 'absent', 'incomplete') AS state
FROM owed ANTI JOIN results USING (experiment_id, trial, model, metric)
GROUP BY experiment_id, trial, model
"""
