"""Tests that every query with an exactly defined result matches its DuckDB reference SQL."""

import pytest

from tests.awkward_tables import write_awkward_tables, write_empty_tables
from tests.support import assert_matches_sql
from trialworks.plans import (
    predictions,
    predictions_sql,
    records,
    records_sql,
    reports,
    reports_sql,
    results,
    results_sql,
    saved_models,
    saved_models_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    records.connection_ingest_job: records_sql.ACCEPTED_RECORDS,
    records.csv_rejected_lines: records_sql.REJECTED_LINES,
    records.attribute_kind_check: records_sql.DECLARED_AND_INFERRED_KINDS,
    records.csv_type_inference: records_sql.INFERRED_FIELD_TYPES,
    records.holdout_prepare: records_sql.PREPARED_PAIR,
    records.incomplete_row_losses: records_sql.NULL_LOSSES,
    records.constant_column_check: records_sql.DISTINCT_COUNTS,
    records.attribute_summary_by_label: records_sql.SUMMARY_BY_LABEL,
    records.category_index: records_sql.LEVEL_INDEXES,
    records.indexed_records: records_sql.INDEXED_RECORDS,
    records.unseen_level_audit: records_sql.UNSEEN_LEVELS,
    records.one_hot_encode: records_sql.HOT_SLOTS,
    records.feature_slot_layout: records_sql.SLOT_LAYOUT,
    records.feature_vectors: records_sql.FEATURE_ENTRIES,
    records.l2_normalized_features: records_sql.UNIT_FEATURE_ENTRIES,
    saved_models.saved_logistic_scores: saved_models_sql.LOGISTIC_SCORES,
    saved_models.saved_tree_scores: saved_models_sql.TREE_SCORES,
    saved_models.saved_tree_node_traffic: saved_models_sql.NODE_TRAFFIC,
    saved_models.saved_model_leaderboard: saved_models_sql.LEADERBOARD,
    predictions.run_evaluation_job: predictions_sql.EVALUATED_RESULTS,
    predictions.confusion_matrix: predictions_sql.CONFUSION_MATRIX,
    predictions.per_class_metrics: predictions_sql.CLASS_METRICS,
    predictions.roc_auc_by_score: predictions_sql.AUC_BY_SCORE,
    predictions.roc_auc_hard: predictions_sql.HARD_AUC,
    predictions.roc_curve_points: predictions_sql.ROC_CURVE,
    predictions.best_f1_threshold: predictions_sql.BEST_F1_THRESHOLDS,
    predictions.probability_calibration: predictions_sql.CALIBRATION_BINS,
    predictions.errors_by_service: predictions_sql.ERRORS_BY_SERVICE,
    predictions.model_disagreement: predictions_sql.DISAGREEMENT,
    predictions.mcnemar_test: predictions_sql.MCNEMAR_TEST,
    predictions.most_misclassified_records: predictions_sql.MOST_MISCLASSIFIED,
    predictions.split_audit: predictions_sql.SPLIT_AUDIT,
    results.run_report_job: results_sql.REPORT_ROWS,
    results.run_summary: results_sql.METRIC_SUMMARIES,
    results.metric_means_pivot: results_sql.PIVOTED_MEANS,
    results.paired_scores: results_sql.PAIRED_SCORES,
    results.paired_t_test: results_sql.PAIRED_T_TEST,
    results.corrected_t_test: results_sql.CORRECTED_T_TEST,
    results.wilcoxon_signed_rank: results_sql.SIGNED_RANK_TEST,
    results.metric_z_scores: results_sql.TEST_Z_SCORES,
    results.box_summary: results_sql.BOX_FIGURES,
    results.radar_points: results_sql.RADAR_POLYGONS,
    results.violin_density: results_sql.Z_SCORE_DENSITIES,
    results.train_test_gap: results_sql.TRAIN_TEST_GAPS,
    results.unfinished_runs: results_sql.OWED_RUNS,
    reports.report_significance_job: reports_sql.MODEL_COMPARISON,
    reports.report_zscore_job: reports_sql.MEAN_Z_SCORES,
    reports.report_chart_job: reports_sql.REPORTED_BOX_FIGURES,
    reports.report_results_upsert: reports_sql.MERGED_RESULTS,
    reports.report_validation: reports_sql.FAULTY_LINES,
    reports.report_metric_rows: reports_sql.METRIC_LINES,
    reports.report_summary_audit: reports_sql.SUMMARY_AUDIT,
    reports.variant_report_comparison: reports_sql.VARIANT_COMPARISON,
    reports.report_coefficient_rows: reports_sql.COEFFICIENT_ROWS,
    reports.coefficient_stability: reports_sql.SLOT_STABILITY,
    streams.stream_connection_ingest: streams_sql.FILE_TALLY,
    streams.stream_logistic_alerts: streams_sql.LOGISTIC_ALERTS,
    streams.stream_tree_hourly_accuracy: streams_sql.HOURLY_TREE_ACCURACY,
    streams.stream_running_metrics: streams_sql.WEIGHTED_METRICS,
    streams.stream_results_upsert: streams_sql.CURRENT_ENTRIES,
    streams.stream_report_summary: streams_sql.REPORT_SUMMARIES,
}


@pytest.fixture(scope="module", params=[write_awkward_tables, write_empty_tables])
def folder(request, small_tables, tmp_path_factory):
    return request.param(small_tables, tmp_path_factory.mktemp("tables"))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), REFERENCE_SQL[query], folder)
