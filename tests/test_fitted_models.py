"""Check fitted model outputs against values recomputed from the records with NumPy."""

import numpy as np
import pandas as pd
import pytest

from tests.awkward_tables import write_awkward_tables
from tests.support import pairwise_auc, read_complete_records, read_labelled_records
from trialworks.plans import records, training
from trialworks.schema import CONNECTION_SCHEMA as SCHEMA


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    return write_awkward_tables(tables, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def layout(spark, folder):
    return records.feature_slot_layout(spark, folder).orderBy("slot").collect()


@pytest.fixture(scope="module")
def coefficients(spark, folder):
    return training.logistic_coefficients(spark, folder).collect()


@pytest.fixture(scope="module")
def tree(spark, folder):
    return {
        node.node: node for node in training.tree_structure(spark, folder).collect()
    }


@pytest.fixture(scope="module")
def least_objective(folder, layout):
    """Compute the minimum regularized log loss using accelerated proximal gradient descent."""
    train_pdf = read_labelled_records(folder)
    features = build_feature_matrix(train_pdf, layout, train_pdf)
    features = features[:, features.std(axis=0) > 0]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0, ddof=1)
    scaled = np.column_stack([np.ones(len(scaled)), scaled])
    is_attack = (train_pdf.label == "attack").to_numpy()
    step = 4 * len(scaled) / np.linalg.norm(scaled, 2) ** 2
    weights = lookahead = np.zeros(scaled.shape[1])
    for iteration in range(400):
        updated = lookahead - step * scaled.T @ (
            sigmoid(scaled @ lookahead) - is_attack
        ) / len(scaled)
        proximal = (
            np.sign(updated)
            * np.maximum(abs(updated) - 0.005 * step, 0)
            / (1 + 0.005 * step)
        )
        proximal[0] = updated[0]
        weights, lookahead = proximal, proximal + iteration / (iteration + 3) * (
            proximal - weights
        )
    return objective(scaled @ weights, is_attack, weights[1:])


def build_feature_matrix(pdf, features, train_pdf):
    """Build a matrix with one column per feature, defined by its kind, attribute and level."""

    def build_column(feature):
        if feature.kind == "intercept":
            return np.ones(len(pdf))
        values = pdf[feature.attribute]
        if feature.kind == "continuous":
            return values
        if feature.kind == "level":
            return values == feature.level
        return ~values.isin(train_pdf[feature.attribute].dropna())

    return np.column_stack([build_column(feature) for feature in features]).astype(
        float
    )


def sigmoid(margins):
    return (1 + np.tanh(margins / 2)) / 2


def objective(margins, is_attack, scaled_weights):
    loss = np.mean(np.logaddexp(0, margins) - is_attack * margins)
    return loss + 0.01 * np.sum(0.5 * abs(scaled_weights) + 0.25 * scaled_weights**2)


def reach(tree, pdf, train_pdf, node_id=1):
    """Traverse the tree in preorder, yielding each node and the rows routed to it."""
    yield tree[node_id], pdf
    if (attribute := tree[node_id].attribute) is not None:
        if attribute in SCHEMA.continuous:
            left_mask = pdf[attribute] <= tree[node_id].threshold
        elif tree[node_id].level is None:
            left_mask = ~pdf[attribute].isin(train_pdf[attribute].dropna())
        else:
            left_mask = pdf[attribute] == tree[node_id].level
        yield from reach(tree, pdf[left_mask], train_pdf, 2 * node_id)
        yield from reach(tree, pdf[~left_mask], train_pdf, 2 * node_id + 1)


def impurity(node):
    return 2 * node.n_normal * node.n_attack / (node.n_normal + node.n_attack)


def accuracy(scores):
    labelled = scores[scores.label.isin(["normal", "attack"])]
    return ((labelled.label == "attack") == labelled.prediction).mean()


def test_coefficients_minimize_objective(folder, coefficients, least_objective):
    train_pdf = read_labelled_records(folder)
    features = build_feature_matrix(train_pdf, coefficients, train_pdf)
    weights = np.array([row.coefficient for row in coefficients])
    stddevs = features.std(axis=0, ddof=1)
    actual = objective(
        features @ weights, train_pdf.label == "attack", weights * stddevs
    )
    assert actual == pytest.approx(least_objective, rel=1e-3)
    assert all(weights) and sum(stddevs == 0) == 1


def test_training_summary_matches_fitted_model(
    spark, folder, coefficients, least_objective
):
    summary = training.logistic_training_summary(spark, folder).toPandas()
    train_pdf = read_labelled_records(folder)
    margins = build_feature_matrix(train_pdf, coefficients, train_pdf) @ [
        row.coefficient for row in coefficients
    ]
    is_attack = train_pdf.label == "attack"
    assert (
        summary.iteration.tolist() == list(range(len(summary))) and len(summary) <= 101
    )
    assert summary.objective.is_monotonic_decreasing
    last_row = summary.iloc[-1]
    assert last_row.objective == pytest.approx(least_objective, rel=1e-3)
    assert last_row.n_train == len(train_pdf)
    assert last_row.train_accuracy == pytest.approx(((margins > 0) == is_attack).mean())
    assert last_row.train_roc_auc == pytest.approx(
        pairwise_auc(is_attack, margins), abs=1e-5
    )


def test_logistic_scores_are_consistent_with_coefficients(spark, folder, coefficients):
    scores = (
        training.logistic_holdout_scores(spark, folder).orderBy("conn_id").toPandas()
    )
    holdout_pdf = read_complete_records(folder, "new_connections")
    features = build_feature_matrix(
        holdout_pdf, coefficients, read_labelled_records(folder)
    )
    margins = features @ [row.coefficient for row in coefficients]
    assert scores.conn_id.tolist() == holdout_pdf.conn_id.tolist()
    np.testing.assert_allclose(scores.margin, margins, atol=1e-6)
    np.testing.assert_allclose(scores.probability, sigmoid(margins), atol=1e-6)
    assert accuracy(scores) > 0.88


def test_tree_node_counts_match_routed_records(folder, tree):
    train_pdf = read_labelled_records(folder)
    visited = list(reach(tree, train_pdf, train_pdf))
    assert len(visited) == len(tree) > 1
    for node, node_pdf in visited:
        n_attack = sum(node_pdf.label == "attack")
        assert (node.n_normal, node.n_attack) == (len(node_pdf) - n_attack, n_attack)
        assert node.prediction == (2 * n_attack > len(node_pdf))
        assert 2**node.depth <= node.node < 2 ** (node.depth + 1) <= 64


def test_importance_equals_normalized_impurity_decrease(spark, folder, tree):
    gains = pd.DataFrame(
        (
            node.attribute,
            impurity(node)
            - impurity(tree[2 * node_id])
            - impurity(tree[2 * node_id + 1]),
        )
        for node_id, node in tree.items()
        if node.attribute is not None
    ).groupby(0)[1]
    assert gains.min().min() > 0
    ranked = (
        training.tree_attribute_importance(spark, folder)
        .orderBy("importance_rank")
        .collect()
    )
    assert sorted(row.attribute for row in ranked) == sorted(SCHEMA.attributes)
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.attribute))
    expected_importances = gains.sum() / gains.sum().sum()
    for row in ranked:
        assert row.n_splits == gains.size().get(row.attribute, 0)
        assert row.importance == pytest.approx(
            expected_importances.get(row.attribute, 0)
        )


def test_tree_scores_match_leaf_statistics(spark, folder, tree):
    scores = training.tree_holdout_scores(spark, folder).toPandas().set_index("conn_id")
    holdout_pdf = read_complete_records(folder, "new_connections")
    assert len(scores) == len(holdout_pdf)
    for node, node_pdf in reach(tree, holdout_pdf, read_labelled_records(folder)):
        if node.attribute is None:
            leaf_scores = scores.loc[node_pdf.conn_id]
            assert all(leaf_scores.raw_score == node.n_attack)
            assert np.allclose(
                leaf_scores.probability, node.n_attack / (node.n_normal + node.n_attack)
            )
    assert accuracy(scores) > 0.88


def test_scores_are_unchanged_after_model_reload(spark, folder):
    scores = (
        training.model_save_reload_score(spark, folder).orderBy("conn_id").toPandas()
    )
    assert scores.probability.equals(scores.probability_fitted)
    for model in ("LR", "DT"):
        model_scores = scores[scores.model == model]
        assert (
            model_scores.conn_id.tolist()
            == read_complete_records(folder, "new_connections").conn_id.tolist()
        )
        assert accuracy(model_scores) > 0.88


def test_pca_components_match_leading_eigenvectors(spark, folder, layout):
    train_pdf = read_complete_records(folder, "connections")
    features = build_feature_matrix(train_pdf, layout, train_pdf)
    _, singular_values, expected_axes = np.linalg.svd(
        features - features.mean(axis=0), False
    )
    variances = singular_values**2 / (len(features) - 1)

    components = training.pca_components(spark, folder).toPandas()
    axes = components.pivot(
        index="slot", columns="component", values="loading"
    ).to_numpy()
    reported = components.groupby("component").first()
    np.testing.assert_allclose(axes.T @ axes, np.eye(5), atol=1e-9)
    np.testing.assert_allclose(
        (features @ axes).var(axis=0, ddof=1), variances[:5], rtol=1e-4
    )
    np.testing.assert_allclose(reported.variance, variances[:5], rtol=1e-6)
    np.testing.assert_allclose(
        reported.variance_share, variances[:5] / variances.sum(), rtol=1e-6
    )

    projected = training.pca_projection(spark, folder).orderBy("conn_id").toPandas()
    assert projected.pop("conn_id").tolist() == train_pdf.conn_id.tolist()
    for actual, expected in zip(
        projected.to_numpy().T, expected_axes[:5] @ features.T, strict=True
    ):
        error = min(
            np.linalg.norm(actual - expected), np.linalg.norm(actual + expected)
        )
        assert error < 1e-4 * np.linalg.norm(expected)


def test_standardization_improves_pca_logistic_regression(spark, folder):
    variants = {
        row.variant: row
        for row in training.scaled_pca_logistic(spark, folder).collect()
    }
    unscaled = variants["unscaled"]
    scaled = variants["scaled"]
    expected_counts = len(read_labelled_records(folder)), len(
        read_labelled_records(folder, "new_connections")
    )
    assert {(row.n_train, row.n_test) for row in variants.values()} == {expected_counts}
    assert scaled.test_accuracy > 0.82 and unscaled.test_accuracy > 0.62
    assert 0 < scaled.variance_share < 0.99 < unscaled.variance_share
