"""Significance tests that compare two models across all experiments and metrics at once.

Unless stated otherwise, the input has one row per pair of results, with a finite
``difference``. All tests are two-sided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from trialworks.functions.distributions import (
    exact_signed_rank_p,
    binomial_test_p,
    normal_p,
    student_t_p,
    zero_if_negligible,
)
from trialworks.functions.numbers import sample_std
from trialworks.functions.sql import alias_columns
from trialworks.operators.joins import merge_join
from trialworks.operators.ordered import rank_statistics
from trialworks.operators.results import winner_expr
from trialworks.operators.splits import TRAIN_FRACTION
from trialworks.sources.tables import create_local_dataframe

ALPHA = 0.05
MAX_EXACT_PAIRS = 50
# Differences with a smaller range are equal up to rounding error; the t-statistic would be noise.
MIN_SPAN = 1e-12


def t_test(pairs: DataFrame, keys: Sequence[str], **extra_aggs: str) -> DataFrame:
    """Run a paired t-test per group, computing any ``extra_aggs`` in the same pass."""
    t_stat = "try_divide(avg(difference), stddev_samp(difference) / sqrt(count(*)))"
    agg_exprs = alias_columns(
        n_pairs="count(*)",
        **extra_aggs,
        mean_difference="avg(difference)",
        t_stat=f"if(max(difference) - min(difference) >= {MIN_SPAN}, {t_stat}, NULL)",
    )
    test_results = _with_p_value(
        pairs.groupBy(*keys).agg(*agg_exprs), student_t_p("t_stat", "n_pairs - 1")
    )
    return test_results.selectExpr(
        "*", f"{_significance_flag_expr('p_value')} AS significant"
    )


def corrected_resampled_t_test(
    pairs: DataFrame, keys: Sequence[str], train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Run the corrected resampled t-test, also returning the uncorrected p-value.

    Trials that resample the same records overlap, inflating the standard test's Type I error rate.
    The Nadeau and Bengio (2003) correction raises the mean's variance factor from 1/n to
    1/n + n_test/n_train.
    """
    correction_factor = f"sqrt(1 + n_pairs * {(1 - train_fraction) / train_fraction}D)"
    corrected = t_test(pairs, keys).selectExpr(
        *keys,
        "n_pairs",
        "mean_difference",
        "p_value AS uncorrected_p",
        f"t_stat / {correction_factor} AS t_stat",
    )
    test_results = _with_p_value(corrected, student_t_p("t_stat", "n_pairs - 1"))
    return test_results.selectExpr(
        "*", f"{_significance_flag_expr('p_value')} AS significant"
    )


def signed_rank_test(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the Wilcoxon signed-rank test per group, dropping zero differences.

    The p-value is exact for up to ``MAX_EXACT_PAIRS`` pairs without zeros or tied magnitudes.
    Otherwise it uses the normal approximation with tie correction and no continuity correction.
    """
    rank_stats = rank_statistics(
        pairs.selectExpr("*", "abs(difference) AS magnitude"),
        keys,
        "magnitude",
        "if(difference = 0, NULL, difference > 0)",
    )
    # The rank of a positive difference is the number of negative differences with a smaller
    # magnitude, plus its rank among the positive ones.
    rank_sums = rank_stats.selectExpr(
        *keys,
        "n_positive + n_negative + n_neither AS n_pairs",
        "n_positive + n_negative AS n_nonzero",
        "wins + n_positive * (n_positive + 1D) / 2 AS w_plus",
        "double(n_positive) * n_negative - wins + n_negative * (n_negative + 1D) / 2 AS w_minus",
        "tie_term",
    ).selectExpr(
        "*",
        "double(n_nonzero) AS n",
        "least(w_plus, w_minus) AS w",
        f"n_pairs <= {MAX_EXACT_PAIRS} AND n_pairs = n_nonzero AND tie_term = 0 AS is_exact",
    )
    exact_p_values = create_local_dataframe(
        pairs.sparkSession,
        exact_signed_rank_p(MAX_EXACT_PAIRS),
        "n double, w double, p double",
    )
    z_score = "try_divide(w - n * (n + 1) / 4, sqrt(n * (n + 1) * (2 * n + 1) / 24 - tie_term / 48))"
    joined = rank_sums.join(broadcast(exact_p_values), ["n", "w"], "left")
    return _with_p_value(joined, f"if(is_exact, p, {normal_p(z_score)})").selectExpr(
        *keys, "n_pairs", "n_nonzero", "w_plus", "w_minus", "is_exact", "p_value"
    )


def compare_models(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each model's mean and sample standard deviation, with t-test and Wilcoxon results.

    The t-test determines significance.
    """
    moments = {
        "dt_mean": "avg(dt_value)",
        "dt_std": sample_std("dt_value"),
        "lr_mean": "avg(lr_value)",
        "lr_std": sample_std("lr_value"),
    }
    t_test_results = t_test(pairs, keys, **moments)
    wilcoxon_results = signed_rank_test(pairs, keys).selectExpr(
        *keys, "p_value AS wilcoxon_p"
    )
    return merge_join(t_test_results, wilcoxon_results, keys).selectExpr(
        *keys,
        "n_pairs",
        *moments,
        "t_stat",
        "p_value AS t_p",
        "wilcoxon_p",
        "significant",
    )


def mcnemar_test(disagreement_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run McNemar's exact test on model disagreement counts. A single trial is sufficient.

    Under the null hypothesis, a discordant pair is equally likely to favor either model.
    """
    counts = disagreement_counts.selectExpr(
        *keys, "n_pairs", "only_lr_right", "only_dt_right"
    )
    test_results = _with_p_value(
        counts, binomial_test_p("only_lr_right", "only_dt_right")
    )
    return test_results.selectExpr(
        "*", f"{significant_winner_expr('only_dt_right - only_lr_right')} AS winner"
    )


def significant_winner_expr(difference: str, p_value_expr: str = "p_value") -> str:
    """Build SQL for the model favored by a tree-minus-logistic difference, or NONE if not significant."""
    return f"if({p_value_expr} < {ALPHA}D, {winner_expr(difference)}, 'NONE')"


def _with_p_value(df: DataFrame, p_value_expr: str) -> DataFrame:
    raw_p_values = df.withColumn("p_value", expr(p_value_expr))
    return raw_p_values.withColumn("p_value", expr(zero_if_negligible("p_value")))


def _significance_flag_expr(p_value_expr: str) -> str:
    return f"if({p_value_expr} < {ALPHA}D, 'YES', 'NO')"
