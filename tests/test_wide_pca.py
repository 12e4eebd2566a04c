"""Compare subspace iteration with an exact SVD on vectors too wide for MLlib's PCA."""

import numpy as np
from pyspark.ml.linalg import Vectors

from trialworks.learning.wide_pca import WidePCA


def test_wide_pca_matches_svd_of_nonzero_features(spark):
    rng = np.random.default_rng(0)
    values = (
        rng.normal(5, 1, (300, 40))
        * 0.6 ** np.arange(40)
        * (rng.random((300, 40)) < 0.5)
    )
    indices = 1700 * np.arange(40)
    rows = [
        (Vectors.sparse(70_000, indices[row != 0], row[row != 0]),) for row in values
    ]
    vectors_df = spark.createDataFrame(rows, ["features"]).coalesce(2)
    model = WidePCA(k=3, inputCol="features", outputCol="reduced").fit(vectors_df)

    _, singular_values, components = np.linalg.svd(
        values - values.mean(axis=0), full_matrices=False
    )
    variance_ratios = singular_values**2 / np.square(singular_values).sum()
    np.testing.assert_allclose(
        model.explainedVariance.toArray(), variance_ratios[:3], rtol=1e-6
    )
    reduced = [row.reduced.toArray() for row in model.transform(vectors_df).collect()]
    np.testing.assert_allclose(
        np.abs(reduced), np.abs(values @ components[:3].T), atol=1e-5
    )
