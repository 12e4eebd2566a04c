"""DuckDB SQL for the output of the queries in ``streams`` once all input has been processed."""

from trialworks.plans.predictions_sql import CLASS_METRICS_CTES
from trialworks.plans.records_sql import VALIDATED_LINES_CTES
from trialworks.plans.reports_sql import PARSED_RESULTS_CTES
from trialworks.plans.results_sql import LATEST_RESULTS_CTE, SUMMARIES_CTE
from trialworks.plans.saved_models_sql import scoring_ctes
from trialworks.plans.sql_parts import ALL_FINITE, string_literals
from trialworks.vocabulary import QUALITY_METRICS

FILE_TALLY = f"""
WITH {VALIDATED_LINES_CTES}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (reason = 'field_count') AS n_field_count,
       count(*) FILTER (reason = 'bad_number') AS n_bad_number,
       count(*) FILTER (reason IS NULL) AS n_accepted,
       count(*) FILTER (reason IS NULL AND f[42] = 'attack') AS n_attack
FROM checked GROUP BY file_name
"""

LOGISTIC_ALERTS = f"""
WITH {scoring_ctes(f"SELECT DISTINCT * FROM new_connections WHERE {ALL_FINITE}")}
SELECT model_id, conn_id, seen_at, service, probability
FROM margins JOIN records USING (conn_id) WHERE margin > 0
"""

HOURLY_TREE_ACCURACY = f"""
WITH {scoring_ctes("SELECT DISTINCT * FROM new_connections WHERE seen_at IS NOT NULL")}
SELECT model_id, date_trunc('hour', seen_at) AS hour_start, count(*) AS n_records,
       count(*) FILTER (alarm) AS n_alarms,
       count(*) FILTER (label IN ('normal', 'attack')) AS n_labelled,
       count(*) FILTER (label = if(alarm, 'attack', 'normal')) / nullif(n_labelled, 0) AS accuracy
FROM leaves JOIN records USING (conn_id) GROUP BY model_id, hour_start
"""

WEIGHTED_METRICS = f"WITH {CLASS_METRICS_CTES} SELECT * FROM weighted"

CURRENT_ENTRIES = f"""
WITH {LATEST_RESULTS_CTE}
SELECT experiment_id, trial, model, metric, entry_id, value, logged_at FROM results
"""

REPORT_SUMMARIES = f"""
WITH {PARSED_RESULTS_CTES}, {SUMMARIES_CTE}
SELECT * FROM summaries WHERE metric IN ({string_literals(QUALITY_METRICS)})
"""
