"""DuckDB SQL for the queries in ``predictions``."""

_RUN_KEY = "experiment_id, trial, model"
_SPLIT_KEY = f"{_RUN_KEY}, split"
_HAS_LABEL_AND_PREDICTION = "label IS NOT NULL AND prediction IS NOT NULL"
_HAS_VALID_SCORE = "label IN (0, 1) AND isfinite(probability)"

CLASS_METRICS_CTES = f"""
used AS (SELECT * FROM predictions WHERE {_HAS_LABEL_AND_PREDICTION}),
class_ids AS (SELECT DISTINCT {_SPLIT_KEY}, unnest([label, prediction]) AS class_id FROM used),
classes AS (
    SELECT {_SPLIT_KEY}, class_id,
           count(*) FILTER (label = class_id) AS n_labelled,
           count(*) FILTER (prediction = class_id) AS n_predicted,
           count(*) FILTER (label = class_id AND prediction = class_id) AS n_correct,
           if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
           if(n_labelled = 0, 0, n_correct / n_labelled) AS class_recall,
           if(n_correct = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1,
           n_labelled / count(*) AS weight
    FROM class_ids JOIN used USING ({_SPLIT_KEY}) GROUP BY {_SPLIT_KEY}, class_id),
weighted AS (
    SELECT {_SPLIT_KEY}, sum(n_labelled)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy,
           sum(weight * class_precision) AS weighted_precision,
           sum(weight * class_recall) AS weighted_recall,
           sum(weight * class_f1) AS weighted_f1
    FROM classes GROUP BY {_SPLIT_KEY})"""


def _auc_sql(score_column: str, condition: str) -> str:
    """Return SQL for the Mann-Whitney AUC from the positives' rank sum, averaging tied ranks."""
    return f"""
    SELECT {_SPLIT_KEY}, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           (sum(label * mean_rank) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {_SPLIT_KEY} ORDER BY {score_column})
                    + (count(*) OVER (PARTITION BY {_SPLIT_KEY}, {score_column}) - 1) / 2 AS mean_rank
          FROM predictions WHERE {condition})
    GROUP BY {_SPLIT_KEY}"""


EVALUATED_RESULTS = f"""
WITH {CLASS_METRICS_CTES}
SELECT {_RUN_KEY},
       split || '_' || unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
       unnest([accuracy, weighted_precision, weighted_recall, weighted_f1, auc]) AS value
FROM (SELECT DISTINCT {_SPLIT_KEY} FROM predictions)
LEFT JOIN weighted USING ({_SPLIT_KEY})
LEFT JOIN ({_auc_sql("probability", _HAS_VALID_SCORE)}) USING ({_SPLIT_KEY})
"""

CONFUSION_MATRIX = f"""
SELECT {_SPLIT_KEY}, label, prediction, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY {_SPLIT_KEY}, label) AS label_share
FROM predictions WHERE {_HAS_LABEL_AND_PREDICTION} GROUP BY {_SPLIT_KEY}, label, prediction
"""

CLASS_METRICS = f"WITH {CLASS_METRICS_CTES} SELECT * FROM classes"

_BOTH_SCORES_VALID = f"{_HAS_VALID_SCORE} AND isfinite(raw_score)"

AUC_BY_SCORE = f"""
SELECT {_SPLIT_KEY}, p.n_positive, p.n_negative, p.auc AS roc_auc, r.auc AS roc_auc_raw
FROM ({_auc_sql("probability", _BOTH_SCORES_VALID)}) p
JOIN ({_auc_sql("raw_score", _BOTH_SCORES_VALID)}) r USING ({_SPLIT_KEY})
"""

HARD_AUC = f"""
SELECT {_SPLIT_KEY}, count(*) AS n_rows, count(*) FILTER (label = prediction) / count(*) AS accuracy,
       sum(label * prediction) / nullif(sum(label), 0) AS true_positive_rate,
       sum((1 - label) * prediction) / nullif(sum(1 - label), 0) AS false_positive_rate,
       (1 + true_positive_rate - false_positive_rate) / 2 AS roc_auc_hard
FROM predictions WHERE label IN (0, 1) AND prediction IN (0, 1) GROUP BY {_SPLIT_KEY}
"""


def _roc_curve_sql(split: str) -> str:
    return f"""
    SELECT DISTINCT {_RUN_KEY}, dense_rank() OVER downwards AS point_no, probability AS threshold,
           (sum(label) OVER downwards)::BIGINT AS true_positives,
           (sum(1 - label) OVER downwards)::BIGINT AS false_positives,
           sum(label) OVER run AS positives, sum(1 - label) OVER run AS negatives
    FROM predictions WHERE split = '{split}' AND {_HAS_VALID_SCORE}
    WINDOW run AS (PARTITION BY {_RUN_KEY}),
           downwards AS (PARTITION BY {_RUN_KEY} ORDER BY probability DESC)"""


ROC_CURVE = f"""
SELECT * EXCLUDE (positives, negatives),
       true_positives / nullif(positives, 0) AS true_positive_rate,
       false_positives / nullif(negatives, 0) AS false_positive_rate
FROM ({_roc_curve_sql("test")})
"""

BEST_F1_THRESHOLDS = f"""
WITH best AS (
    SELECT {_RUN_KEY}, threshold,
           2 * true_positives / (true_positives + false_positives + positives) AS train_f1
    FROM ({_roc_curve_sql("train")}) WHERE positives > 0
    QUALIFY row_number() OVER (PARTITION BY {_RUN_KEY} ORDER BY train_f1 DESC, threshold DESC) = 1)
SELECT {_RUN_KEY}, threshold, train_f1,
       2 * count(*) FILTER (label = 1 AND probability >= threshold)
           / nullif(count(*) FILTER (label = 1) + count(*) FILTER (probability >= threshold), 0)
           AS test_f1
FROM best LEFT JOIN (FROM predictions WHERE split = 'test' AND {_HAS_VALID_SCORE}) USING ({_RUN_KEY})
GROUP BY {_RUN_KEY}, threshold, train_f1
"""

CALIBRATION_BINS = f"""
SELECT experiment_id, model, least(floor(probability * 10), 9)::INT AS bin_no, count(*) AS n_rows,
       avg(probability) AS mean_probability, count(*) FILTER (label = 1) / n_rows AS positive_share,
       avg(if(label = 1, 1 - probability, probability) ** 2) AS brier_score
FROM predictions WHERE split = 'test' AND {_HAS_VALID_SCORE} AND probability BETWEEN 0 AND 1
GROUP BY experiment_id, model, bin_no
"""

ERRORS_BY_SERVICE = """
SELECT model, service, count(*) AS n_rows,
       count(*) FILTER (prediction > p.label) AS false_alarms,
       count(*) FILTER (prediction < p.label) AS misses,
       (false_alarms + misses) / n_rows AS error_rate
FROM predictions p LEFT JOIN connections USING (conn_id)
WHERE split = 'test' AND p.label IN (0, 1) AND prediction IN (0, 1)
GROUP BY model, service
"""

_TEST_PREDICTIONS_CTE = f"""
tested AS (
    SELECT DISTINCT {_RUN_KEY}, conn_id, prediction, prediction = label AS is_right
    FROM predictions WHERE split = 'test' AND {_HAS_LABEL_AND_PREDICTION})"""

DISAGREEMENT = f"""
WITH {_TEST_PREDICTIONS_CTE}
SELECT experiment_id, trial, count(*) AS n_pairs,
       count(*) FILTER (lr.is_right AND dt.is_right) AS both_right,
       count(*) FILTER (lr.is_right AND NOT dt.is_right) AS only_lr_right,
       count(*) FILTER (dt.is_right AND NOT lr.is_right) AS only_dt_right,
       count(*) FILTER (NOT lr.is_right AND NOT dt.is_right) AS both_wrong,
       count(*) FILTER (lr.prediction <> dt.prediction) / count(*) AS disagreement
FROM tested lr JOIN tested dt USING (experiment_id, trial, conn_id)
WHERE lr.model = 'LR' AND dt.model = 'DT' GROUP BY experiment_id, trial
"""

# Compute the exact p-value by summing the binomial tail term by term.
MCNEMAR_TEST = f"""
SELECT experiment_id, trial, n_pairs, only_lr_right, only_dt_right,
       least(1, 2 * sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) - n * ln(2))))
           AS p_value,
       if(p_value < 0.05, if(only_dt_right > only_lr_right, 'DT', 'LR'), 'NONE') AS winner
FROM (SELECT *, only_lr_right + only_dt_right AS n,
             unnest(range(least(only_lr_right, only_dt_right) + 1)) AS k
      FROM ({DISAGREEMENT}))
GROUP BY experiment_id, trial, n_pairs, only_lr_right, only_dt_right
"""

MOST_MISCLASSIFIED = f"""
WITH {_TEST_PREDICTIONS_CTE},
counted AS (
    SELECT model, conn_id, count(*) AS n_tested, count(*) FILTER (NOT is_right) AS n_wrong
    FROM tested GROUP BY model, conn_id HAVING n_wrong > 0)
SELECT model,
       (row_number() OVER (PARTITION BY model ORDER BY n_wrong DESC, n_tested, conn_id))::INT
           AS place,
       conn_id, n_tested, n_wrong, service, label
FROM counted LEFT JOIN connections USING (conn_id) QUALIFY place <= 100
"""

SPLIT_AUDIT = f"""
WITH sides AS (
    SELECT DISTINCT {_SPLIT_KEY}, conn_id, label FROM predictions WHERE split IN ('train', 'test'))
SELECT {_RUN_KEY}, count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test,
       count(*) - count(DISTINCT conn_id) AS n_both, n_train / count(*) AS train_share,
       avg((label = 1)::INT) FILTER (split = 'train') AS train_positive_share,
       avg((label = 1)::INT) FILTER (split = 'test') AS test_positive_share,
       n_both = 0 AND n_train > 0 AND n_test > 0 AS is_sound
FROM sides GROUP BY {_RUN_KEY}
"""
