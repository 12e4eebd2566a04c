"""Seeded train/test splits.

Each record is assigned to a split by hashing its key with the seed. This needs no sort or
shuffle, and is deterministic across clusters, file layouts and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trialworks.functions.sql import array, alias_columns, quoted, inline_rows
from trialworks.vocabulary import TEST, TRAIN

BASE_SEED = 296
N_TRIALS = 10
TRAIN_FRACTION = 0.7

_N_HASH_BUCKETS = 1_000_000


def trial_seeds(base_seed: int = BASE_SEED, n_trials: int = N_TRIALS) -> range:
    """Return consecutive seeds, one for each trial of an experiment."""
    return range(base_seed, base_seed + n_trials)


def is_train(key: str, seed: int | str, train_fraction: float = TRAIN_FRACTION) -> str:
    """Return a SQL predicate that matches training records. ``seed`` is a number or a column name."""
    bucket_expr = f"pmod(xxhash64({quoted(key)}, bigint({seed})), {_N_HASH_BUCKETS})"
    return f"({bucket_expr} < {round(train_fraction * _N_HASH_BUCKETS)})"


def split_name_expr(
    key: str, seed: int | str, train_fraction: float = TRAIN_FRACTION
) -> str:
    return f"if({is_train(key, seed, train_fraction)}, '{TRAIN}', '{TEST}')"


def assign_splits(
    df: DataFrame,
    key: str,
    seeds: Sequence[int],
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return one row per record and seed, with the key, ``trial`` and ``split``."""
    seeds_expr = array(f"{seed}L" for seed in seeds)
    per_trial_df = df.selectExpr(quoted(key), f"explode({seeds_expr}) AS trial")
    return per_trial_df.selectExpr(
        "*", f"{split_name_expr(key, 'trial', train_fraction)} AS split"
    )


def count_train_test_duplicates(
    df: DataFrame, key: str, attributes: Sequence[str], seeds: Sequence[int]
) -> DataFrame:
    """Count, per trial, the test records that duplicate a training record on all attributes.

    This data leakage inflates test metrics. Duplicates are aggregated into training counts for
    all seeds at once, which avoids a self-join.
    """
    train_count_columns = {seed: f"_train{i}" for i, seed in enumerate(seeds)}
    count_exprs = {
        name: f"count_if({is_train(key, seed)})"
        for seed, name in train_count_columns.items()
    }
    trial_rows_expr = inline_rows(
        {
            "trial": f"{seed}L",
            "n_test": f"nvl(sum(_n - {n_train}), 0)",
            "n_seen_in_training": f"nvl(sum(_n - {n_train}) FILTER (WHERE {n_train} > 0), 0)",
        }
        for seed, n_train in train_count_columns.items()
    )
    return (
        df.groupBy(*map(quoted, attributes))
        .agg(*alias_columns(**count_exprs, _n="count(*)"))
        .selectExpr(trial_rows_expr)
        .selectExpr("*", "try_divide(n_seen_in_training, n_test) AS seen_share")
    )
