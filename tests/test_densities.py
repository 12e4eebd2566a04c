"""Test kernel density estimates against NumPy across sample sizes, and check shuffle volume."""

import numpy as np

from tests.support import NAN, assert_rows_equal, measure_shuffle_bytes
from trialworks.operators.charts import z_score_densities
from trialworks.operators.results import get_latest_runs
from trialworks.sources.tables import create_local_dataframe
from trialworks.vocabulary import TEST_METRICS

LOG_SCHEMA = "experiment_id long, trial long, model string, metric string, value double, entry_id long"


def compute_densities(spark, entries):
    return z_score_densities(
        get_latest_runs(
            create_local_dataframe(spark, entries, LOG_SCHEMA), TEST_METRICS
        )
    )


def make_log_entries(experiment_id, values):
    return [
        (experiment_id, 37 * i, "LR", "test_f1", value, i)
        for i, value in enumerate(values)
    ]


def expected_density_curve(experiment_id, values):
    z_scores = (values - values.mean()) / values.std()
    bandwidth = z_scores.std(ddof=1) * len(z_scores) ** -0.2
    grid = np.linspace(
        z_scores.min() - 2 * bandwidth, z_scores.max() + 2 * bandwidth, 100
    )
    for point_no, z in enumerate(grid):
        kernel_mean = np.exp(-(((z - z_scores) / bandwidth) ** 2) / 2).mean()
        density = kernel_mean / (bandwidth * np.sqrt(2 * np.pi))
        yield experiment_id, "test_f1", "LR", point_no, z, density, bandwidth


def test_densities_use_deduplicated_values_for_small_and_large_samples(spark):
    samples = {n: np.random.default_rng(n).random(n) for n in (2, 15, 16, 17, 1000)}
    entries = [
        entry for sample in samples.items() for entry in make_log_entries(*sample)
    ]
    zero_variance = [
        *make_log_entries(-1, [0.5]),
        *make_log_entries(-2, [0.5, 0.5]),
        *make_log_entries(-3, [0.5, NAN, None]),
    ]
    null_keys = [*make_log_entries(None, [0.1, 0.2]), (16, 1, None, "test_f1", 0.9, 0)]
    actual_df = compute_densities(
        spark, [*entries, *entries[:50], *zero_variance, *null_keys]
    )
    assert_rows_equal(
        actual_df,
        [row for sample in samples.items() for row in expected_density_curve(*sample)],
    )
    assert compute_densities(spark, []).isEmpty()


def test_grid_points_are_not_shuffled_for_small_samples(spark):
    samples = np.random.default_rng(0).random((500, 10))
    densities_df = compute_densities(
        spark,
        [entry for sample in enumerate(samples) for entry in make_log_entries(*sample)],
    )
    two_doubles_per_point_bytes = 16 * 100 * len(samples)
    assert (
        0
        < measure_shuffle_bytes(spark, densities_df.collect)
        < two_doubles_per_point_bytes
    )
