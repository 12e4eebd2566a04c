"""Record-level model error analysis and train/test split validation.

Predictions with the same run, split and ``conn_id`` are considered duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from trialworks.functions.sql import alias_columns, is_in, quoted
from trialworks.operators.confusion import IS_CLASSIFIED, IS_TWO_CLASS
from trialworks.operators.joins import MAX_BROADCAST_ROWS, merge_join
from trialworks.sources.tables import collect_if_small, create_local_dataframe
from trialworks.vocabulary import LOGISTIC, MODELS, RUN_KEY, SPLITS, TEST, TRAIN, TREE


def errors_by_attribute(
    predictions: DataFrame, records: DataFrame, attribute: str
) -> DataFrame:
    """Count false positives and false negatives on the test splits, per model and attribute value.

    Predictions are pre-aggregated per record, so a frequently tested record cannot skew the join.
    """
    counts = {
        "n_rows": "count(*)",
        "false_alarms": "count_if(label = 0 AND prediction = 1)",
        "misses": "count_if(label = 1 AND prediction = 0)",
    }
    test_predictions = predictions.filter(f"split = '{TEST}' AND {IS_TWO_CLASS}")
    per_record = test_predictions.groupBy("conn_id", "model").agg(
        *alias_columns(**counts)
    )
    return (
        merge_join(
            per_record,
            records.select("conn_id", quoted(attribute)),
            ["conn_id"],
            "left",
        )
        .groupBy("model", quoted(attribute))
        .agg(*alias_columns(**{name: f"sum({name})" for name in counts}))
        .selectExpr("*", "(false_alarms + misses) / n_rows AS error_rate")
    )


def disagreement(predictions: DataFrame) -> DataFrame:
    """Compare logistic regression and decision tree per trial on the test records both scored.

    Grouping by record pairs the two models and deduplicates in the same shuffle.
    """
    record_aggs = {
        f"{prefix}_{name}": f"max({expr}) FILTER (WHERE model = '{model}')"
        for prefix, model in (("lr", LOGISTIC), ("dt", TREE))
        for name, expr in (
            ("prediction", "prediction"),
            ("right", "prediction = label"),
        )
    }
    trial_aggs = alias_columns(
        n_pairs="count(*)",
        both_right="count_if(lr_right AND dt_right)",
        only_lr_right="count_if(lr_right AND NOT dt_right)",
        only_dt_right="count_if(dt_right AND NOT lr_right)",
        both_wrong="count_if(NOT lr_right AND NOT dt_right)",
        disagreement="avg(int(lr_prediction != dt_prediction))",
    )
    return (
        _filter_test_predictions(predictions)
        .filter(is_in("model", MODELS))
        .groupBy("experiment_id", "trial", "conn_id")
        .agg(*alias_columns(**record_aggs))
        .filter("lr_prediction IS NOT NULL AND dt_prediction IS NOT NULL")
        .groupBy("experiment_id", "trial")
        .agg(*trial_aggs)
    )


def most_misclassified(
    predictions: DataFrame, details: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return each model's ``top_n`` most often misclassified test records, joined to ``details``.

    Spark applies the ``row_number`` limit within each task before the shuffle, so the final
    ranking sees at most ``top_n`` candidates per task and model.
    """
    rank_expr = "row_number() OVER (PARTITION BY model ORDER BY n_wrong DESC, n_tested, conn_id)"
    top_errors = (
        _filter_test_predictions(predictions)
        .selectExpr(*RUN_KEY, "conn_id", "prediction != label AS is_wrong")
        .distinct()
        .groupBy("model", "conn_id")
        .agg(*alias_columns(n_tested="count(*)", n_wrong="count_if(is_wrong)"))
        .filter("n_wrong > 0")
        .selectExpr("model", f"{rank_expr} AS place", "conn_id", "n_tested", "n_wrong")
        .filter(f"place <= {top_n}")
    )
    if (rows := collect_if_small(top_errors, MAX_BROADCAST_ROWS)) is not None:
        top_errors = create_local_dataframe(
            top_errors.sparkSession, rows, top_errors.schema
        )
        details = details.join(
            broadcast(top_errors.select("conn_id")), "conn_id", "left_semi"
        )
    joined = merge_join(top_errors, details, ["conn_id"], "left")
    return joined.select(*top_errors.columns, *details.drop("conn_id").columns)


def audit_splits(predictions: DataFrame) -> DataFrame:
    """Report split sizes, class balance and train/test leakage for each run."""
    record_aggs = alias_columns(
        in_train=f"bool_or(split = '{TRAIN}')",
        in_test=f"bool_or(split = '{TEST}')",
        train_positive=f"max(int(label = 1)) FILTER (WHERE split = '{TRAIN}')",
        test_positive=f"max(int(label = 1)) FILTER (WHERE split = '{TEST}')",
    )
    run_aggs = alias_columns(
        n_train="count_if(in_train)",
        n_test="count_if(in_test)",
        n_both="count_if(in_train AND in_test)",
        train_share="count_if(in_train) / (count_if(in_train) + count_if(in_test))",
        train_positive_share="avg(train_positive)",
        test_positive_share="avg(test_positive)",
    )
    return (
        predictions.filter(is_in("split", SPLITS))
        .groupBy(*RUN_KEY, "conn_id")
        .agg(*record_aggs)
        .groupBy(*RUN_KEY)
        .agg(*run_aggs)
        .selectExpr("*", "n_both = 0 AND n_train > 0 AND n_test > 0 AS is_sound")
    )


def _filter_test_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(f"split = '{TEST}' AND {IS_CLASSIFIED}")
