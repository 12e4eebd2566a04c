"""Queries that load, validate and profile connection records, and encode them as features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialworks.jobs.holdout import prepare_pair
from trialworks.jobs.ingest import run_ingest, run_quarantine
from trialworks.jobs.scoring import store_feature_vectors
from trialworks.operators import (
    correlations,
    drift,
    field_types,
    levels,
    profiling,
    slots,
    splits,
)
from trialworks.operators.records import filter_complete_records, deduplicate
from trialworks.operators.slots import FeatureLayout
from trialworks.plans.inputs import csv_paths, train_test_files
from trialworks.schema import CONNECTION_KEY, LABEL
from trialworks.schema import CONNECTION_SCHEMA as SCHEMA
from trialworks.sources.catalog import (
    ATTRIBUTE_LINES,
    CONNECTION_LINES,
    CONNECTIONS,
    NEW_CONNECTIONS,
    TEST_LINES,
    TRAIN_LINES,
)
from trialworks.sources.folders import new_work_folder
from trialworks.sources.text import read_schema


def connection_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw lines into a typed table using their schema file, quarantining malformed lines."""
    return run_ingest(spark, *csv_paths(folder), new_work_folder(spark, "ingest")).drop(
        "file_name"
    )


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that fail schema validation, with the reason and first invalid attribute."""
    return run_quarantine(
        spark, *csv_paths(folder), new_work_folder(spark, "quarantine")
    )


def attribute_kind_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each field's kind in the schema file with the kind inferred from its values."""
    schema = read_schema(spark, ATTRIBUTE_LINES.path_in(folder))
    return field_types.check_declared_kinds(
        CONNECTION_LINES.read(spark, folder), schema
    )


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the field types of the training and test lines, and flag mismatches."""
    train_df = TRAIN_LINES.read(spark, folder)
    test_df = TEST_LINES.read(spark, folder)
    return field_types.compare_field_types(train_df, test_df, len(SCHEMA.columns))


def holdout_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the complete training and test lines into typed records with positional column names."""
    return prepare_pair(spark, train_test_files(folder), new_work_folder(spark, "pair"))


def incomplete_row_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many rows would be lost by dropping incomplete records, broken down by column."""
    return profiling.compute_null_impact(
        CONNECTIONS.read(spark, folder), SCHEMA.columns
    )


def constant_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each column's exact distinct count to determine whether it needs encoding."""
    return profiling.count_distinct_values(CONNECTIONS.read(spark, folder), SCHEMA)


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Cheaply estimate each column's distinct count, with an exact check for constant columns."""
    return profiling.estimate_distinct_counts(
        CONNECTIONS.read(spark, folder), SCHEMA.columns
    )


def attribute_summary_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics per continuous attribute and label, to show class separation."""
    return profiling.summarize_by_label(
        CONNECTIONS.read(spark, folder), SCHEMA.continuous
    )


def attribute_bin_edges_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the edges of 32 equal-frequency bins per attribute (a tree's candidate thresholds)."""
    return profiling.compute_bin_edges(
        CONNECTIONS.read(spark, folder), SCHEMA.continuous
    )


def attribute_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise linear and rank correlations to identify redundant continuous attributes."""
    history_df = CONNECTIONS.read(spark, folder)
    return correlations.attribute_correlations(history_df, SCHEMA)


def feed_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of new traffic from the training data, per day and attribute."""
    history_df = CONNECTIONS.read(spark, folder)
    incoming_df = NEW_CONNECTIONS.read(spark, folder)
    return drift.daily_drift(history_df, incoming_df, CONNECTION_KEY, SCHEMA)


def seeded_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every record to the train or test split in each of the ten default trials."""
    history_df = CONNECTIONS.read(spark, folder)
    return splits.assign_splits(history_df, CONNECTION_KEY, splits.trial_seeds())


def split_twin_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per trial, the test records that duplicate a training record with a different ID."""
    history_df = CONNECTIONS.read(spark, folder)
    seeds = splits.trial_seeds()
    return splits.count_train_test_duplicates(
        history_df, CONNECTION_KEY, SCHEMA.attributes, seeds
    )


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index the levels of each categorical attribute and of the label by frequency."""
    history_df = CONNECTIONS.read(spark, folder)
    return levels.rank_levels(
        levels.level_counts(history_df, [*SCHEMA.symbolic, LABEL])
    )


def indexed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encode new records' categorical values and labels with indexes fitted on the training data."""
    history_df = CONNECTIONS.read(spark, folder)
    dictionary = levels.fit_level_dictionary(history_df, [*SCHEMA.symbolic, LABEL])
    incoming_df = NEW_CONNECTIONS.read(spark, folder).selectExpr(
        CONNECTION_KEY, *SCHEMA.columns
    )
    return deduplicate(dictionary.index(incoming_df), CONNECTION_KEY)


def unseen_level_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find categorical values in new traffic that the models never saw in the training data."""
    history_df = CONNECTIONS.read(spark, folder)
    incoming_df = NEW_CONNECTIONS.read(spark, folder)
    return levels.find_unseen_levels(history_df, incoming_df, SCHEMA.symbolic)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode new records' categorical attributes with levels fitted on the training data."""
    layout = FeatureLayout.learn(CONNECTIONS.read(spark, folder), SCHEMA)
    incoming_df = NEW_CONNECTIONS.read(spark, folder).selectExpr(
        CONNECTION_KEY, *SCHEMA.symbolic
    )
    indexed_df = deduplicate(layout.dictionary.index(incoming_df), CONNECTION_KEY)
    return slots.hot_slots(indexed_df, CONNECTION_KEY, layout)


def feature_slot_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Map each slot to its attribute and level, for interpreting coefficients and tree splits."""
    return slots.build_slot_table(
        spark, FeatureLayout.learn(CONNECTIONS.read(spark, folder), SCHEMA)
    )


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Store a vector per new record and return its non-zero entries, quarantining incomplete records."""
    history_df = CONNECTIONS.read(spark, folder)
    incoming_df = NEW_CONNECTIONS.read(spark, folder)
    vectors_df = store_feature_vectors(
        history_df, incoming_df, new_work_folder(spark, "features")
    )
    return slots.explode_vectors(vectors_df).select(
        CONNECTION_KEY, "slot", "value", "width"
    )


def l2_normalized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-zero entries of each complete training record's L2-normalized feature vector."""
    history_df = CONNECTIONS.read(spark, folder)
    layout = FeatureLayout.learn(history_df, SCHEMA)
    indexed_df = layout.dictionary.index(filter_complete_records(history_df, SCHEMA))
    entries_df = slots.explode_normalized_vectors(
        slots.assemble_sparse_vectors(indexed_df, CONNECTION_KEY, layout)
    )
    return entries_df.select(CONNECTION_KEY, "slot", "value", "norm")
