"""Check that grouped evaluation matches running MLlib's evaluators on each group."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from trialworks.operators.confusion import hard_roc_auc
from trialworks.operators.evaluation import evaluate

MLLIB_METRIC_NAMES = {
    "accuracy": "accuracy",
    "weighted_precision": "weightedPrecision",
    "weighted_recall": "weightedRecall",
    "weighted_f1": "f1",
}


@pytest.fixture(scope="module")
def scored(spark):
    """Build predictions with tied scores and a third class that is never predicted."""
    labelled_df = spark.range(600).selectExpr(
        "1 AS run", "id", "if(id % 50 = 0, 2, id % 2) AS label"
    )
    scores_df = labelled_df.selectExpr(
        "*", "(pmod(hash(id), 40) + 9 * label) / 60 AS probability"
    )
    return scores_df.selectExpr("*", "double(probability > 0.5) AS prediction")


def test_weighted_metrics_and_auc_match_mllib(scored):
    metrics = evaluate(scored, ["run"]).first()
    for name, mllib_name in MLLIB_METRIC_NAMES.items():
        evaluator = MulticlassClassificationEvaluator(metricName=mllib_name)
        expected = evaluator.evaluate(scored.select("label", "prediction"))
        assert metrics[name] == pytest.approx(expected, abs=1e-12)
    unbinned_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    )
    assert metrics.roc_auc == pytest.approx(
        unbinned_evaluator.evaluate(scored.filter("label < 2")), abs=1e-12
    )


def test_hard_prediction_auc_matches_mllib(scored):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
    expected = evaluator.evaluate(scored.filter("label < 2"))
    assert hard_roc_auc(scored, ["run"]).first().roc_auc_hard == pytest.approx(
        expected, abs=1e-12
    )
