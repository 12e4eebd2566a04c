"""PCA for vectors with too many features to materialize the covariance matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt

from trialworks.session import cached

# Up to this width the covariance matrix takes a few megabytes, and one pass is enough.
MAX_DENSE_WIDTH = 512

N_OVERSAMPLES = 10
MAX_ITERATIONS = 100
TOLERANCE = 1e-6


class WidePCA(PCA):
    """MLlib PCA that switches to subspace iteration for wide vectors (Halko et al., 2011).

    Each pass computes the product of the covariance matrix and a small basis directly from the
    sparse vectors, so memory is linear rather than quadratic in the width. Iteration stops when
    the variances converge.
    """

    def _fit(self, dataset: DataFrame) -> PCAModel:
        vectors = dataset.select(col(self.getInputCol()).alias("vector"))
        width = vectors.schema[0].metadata.get("ml_attr", {}).get("num_attrs")
        if (width or len(vectors.first().vector)) <= MAX_DENSE_WIDTH:
            return super()._fit(dataset)
        components, variance_ratios = _compute_top_components(vectors, self.getK())
        matrix = DenseMatrix(*components.shape, components.ravel(order="F"))
        java_class = "org.apache.spark.ml.feature.PCAModel"
        model = PCAModel(
            self._new_java_obj(
                java_class, self.uid, matrix, DenseVector(variance_ratios)
            )
        )
        return self._copyValues(model)


def _compute_top_components(
    vectors: DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` principal components as columns, and their explained variance ratios."""
    entries = vectors.select(unwrap_udt("vector").alias("parts")).selectExpr(
        "nvl(parts.indices, sequence(0, size(parts.values) - 1)) AS slots",
        "parts.values",
    )
    summary = Summarizer.metrics("count", "mean", "variance").summary(col("vector"))
    n_rows, mean, variance = vectors.select(summary).first()[0]
    mean, prev_variances = mean.toArray(), np.zeros(k)
    subspace = np.random.default_rng(0).normal(size=(len(mean), k + N_OVERSAMPLES))
    with cached(entries):
        for _ in range(MAX_ITERATIONS):
            basis, _ = np.linalg.qr(subspace)
            subspace = _multiply_scatter_matrix(entries, mean, basis) / max(
                1, n_rows - 1
            )
            variances, eigenvectors = np.linalg.eigh(basis.T @ subspace)
            variances, eigenvectors = variances[::-1][:k], eigenvectors[:, ::-1]
            if np.allclose(
                variances, prev_variances, rtol=TOLERANCE, atol=1e-15 * variances[0]
            ):
                break
            prev_variances, subspace = variances, subspace @ eigenvectors
    return basis @ eigenvectors[:, :k], variances / variance.toArray().sum()


def _multiply_scatter_matrix(
    entries: DataFrame, mean: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Multiply the scatter matrix, the sum of (x - mean)(x - mean)' over all rows, by ``basis``."""
    width, n_axes = basis.shape
    axis_cols = [f"axis{i}" for i in range(n_axes)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_axes, width))
        for batch in batches:
            rows = np.repeat(
                np.arange(len(batch)), batch["slots"].value_lengths().to_numpy()
            )
            indices, values = (column.flatten().to_numpy() for column in batch.columns)
            for axis, total in zip(basis.T, sums, strict=True):
                scores = (
                    np.bincount(rows, values * axis[indices], len(batch)) - mean @ axis
                )
                total += (
                    np.bincount(indices, values * scores[rows], width)
                    - mean * scores.sum()
                )
        yield pa.record_batch([np.arange(width), *sums], ["slot", *axis_cols])

    schema = ", ".join(["slot long", *(f"{name} double" for name in axis_cols)])
    totals = (
        entries.mapInArrow(multiply, schema).groupBy("slot").sum(*axis_cols).toArrow()
    )
    return np.column_stack(
        [column.to_numpy() for column in totals.sort_by("slot").columns[1:]]
    )
