"""Principal component analysis (PCA) of the feature vectors."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from trialworks.learning.classifiers import logistic_regression
from trialworks.learning.data import learn_encodings
from trialworks.learning.features import FEATURES_COL
from trialworks.learning.wide_pca import WidePCA
from trialworks.operators.records import filter_complete_records
from trialworks.schema import LABEL, RecordSchema
from trialworks.session import cached
from trialworks.sources.tables import create_local_dataframe, materialize

N_COMPONENTS = 5
COMPONENTS_COL = "components"


def compute_principal_axes(
    records: DataFrame, schema: RecordSchema, k: int = N_COMPONENTS
) -> DataFrame:
    """Return the per-feature loadings and explained variance of the top ``k`` components."""
    with cached(
        _build_feature_vectors(records, schema).select(FEATURES_COL)
    ) as vectors:
        model = _make_pca(k).fit(vectors)
        total_variance = float(
            sum(vectors.select(Summarizer.variance(vectors[FEATURES_COL])).first()[0])
        )
    axes = zip(
        model.pc.toArray().T.tolist(), model.explainedVariance.tolist(), strict=True
    )
    rows = [
        (
            component,
            feature_index,
            loading,
            variance_ratio * total_variance,
            variance_ratio,
        )
        for component, (axis, variance_ratio) in enumerate(axes, start=1)
        for feature_index, loading in enumerate(axis)
    ]
    return create_local_dataframe(
        records.sparkSession,
        rows,
        "component int, slot int, loading double, variance double, variance_share double",
    )


def project(
    records: DataFrame, key: str, schema: RecordSchema, k: int = N_COMPONENTS
) -> DataFrame:
    """Project each uncentred feature vector onto the principal axes as ``pc1`` to ``pc<k>``."""
    with cached(
        _build_feature_vectors(records, schema).select(key, FEATURES_COL)
    ) as vectors:
        projected_df = _make_pca(k).fit(vectors).transform(vectors)
        arrays_df = projected_df.withColumn("pc", vector_to_array(COMPONENTS_COL))
        component_exprs = [f"pc[{i}] AS pc{i + 1}" for i in range(k)]
        return materialize(arrays_df.selectExpr(key, *component_exprs))


def logistic_on_components(
    standardize: bool = False, k: int = N_COMPONENTS
) -> Pipeline:
    """Build a PCA and logistic regression pipeline, with PCA as the second-to-last stage.

    Without standardization, the features with the largest scale dominate the components.
    """
    scaler_stages = (
        [StandardScaler(inputCol=FEATURES_COL, outputCol="scaled")]
        if standardize
        else []
    )
    pca = _make_pca(k, "scaled" if standardize else FEATURES_COL)
    return Pipeline(
        stages=[*scaler_stages, pca, logistic_regression(features=COMPONENTS_COL)]
    )


def _make_pca(k: int, input_col: str = FEATURES_COL) -> WidePCA:
    return WidePCA(k=k, inputCol=input_col, outputCol=COMPONENTS_COL)


def _build_feature_vectors(records: DataFrame, schema: RecordSchema) -> DataFrame:
    """Encode the complete records using categorical levels learned from all records."""
    (encoding,) = learn_encodings(records, schema)
    return encoding.encoder.transform(
        filter_complete_records(records, schema).drop(LABEL)
    )
