"""Tests for the proportions, independence and reproducibility of seeded train/test splits."""

import math
from itertools import combinations

import pytest

from tests.support import NAN, assert_rows_equal, read_pandas
from trialworks.operators import splits
from trialworks.plans import records
from trialworks.schema import CONNECTION_SCHEMA


@pytest.fixture(scope="module")
def in_train(spark, tables):
    """Return a boolean training set mask with one row per record and one column per trial."""
    assignments = records.seeded_splits(spark, tables).toPandas()
    return (
        assignments.pivot(index="conn_id", columns="trial", values="split") == "train"
    )


def assert_fraction_close(mask, fraction):
    assert abs(mask.sum() - fraction * len(mask)) <= 2.5 * math.sqrt(len(mask))


def test_split_ratio_is_70_30_across_subsets(in_train, tables):
    labels = read_pandas(tables, "connections").set_index("conn_id").label
    assert in_train.shape == (len(labels), 10)
    midpoint = len(labels) // 2
    by_label = [subset for _, subset in in_train.groupby(labels)]
    for subset in (
        in_train,
        in_train.iloc[:midpoint],
        in_train.iloc[midpoint:],
        *by_label,
    ):
        for trial in splits.trial_seeds():
            assert_fraction_close(subset[trial], 0.7)


def test_trials_are_independent(in_train):
    for first, second in combinations(in_train, 2):
        assert_fraction_close(in_train[first] == in_train[second], 0.7**2 + 0.3**2)


def test_splits_are_independent_of_partitioning_and_row_order(spark):
    ids_df = spark.range(-200, 200)
    shuffled_df = ids_df.repartition(7).sortWithinPartitions("id", ascending=False)
    expected = splits.assign_splits(ids_df, "id", [1, 2]).collect()
    assert_rows_equal(splits.assign_splits(shuffled_df, "id", [1, 2]), expected)


def test_audit_counts_test_records_duplicated_in_training_set(spark, tables, in_train):
    connections = (
        read_pandas(tables, "connections").set_index("conn_id").loc[in_train.index]
    )
    group_ids = connections.groupby(
        list(CONNECTION_SCHEMA.attributes), dropna=False
    ).ngroup()
    expected = []
    for trial, is_train in in_train.items():
        is_duplicate = group_ids[~is_train].isin(group_ids[is_train])
        expected.append(
            (trial, len(is_duplicate), int(is_duplicate.sum()), is_duplicate.mean())
        )
    assert_rows_equal(records.split_twin_audit(spark, tables), expected)


def test_duplicate_detection_is_null_and_nan_safe(spark):
    duplicates_df = spark.range(100).selectExpr(
        "id", "string(NULL) AS a", f"double('{NAN}') AS b"
    )
    assert (
        splits.count_train_test_duplicates(duplicates_df, "id", ["a", "b"], [5])
        .first()
        .seen_share
        == 1
    )
    assert_rows_equal(
        splits.count_train_test_duplicates(duplicates_df.limit(0), "id", ["a"], [5]),
        [(5, 0, 0, None)],
    )
