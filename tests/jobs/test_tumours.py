import math

import numpy as np
import pytest

from fitloom.plans.tumours.samples import MEAN_COLUMNS
from tests.comparison import (
    pairwise_distances,
    exact_silhouette,
    accuracy_score,
    matrix,
    standardise,
)


def load_samples(run):
    return (
        run.sql("FROM tumours")
        .set_index("sample_id")
        .replace([np.inf, -np.inf], np.nan)
    )


@pytest.mark.job("rbf_features", "odd")
def test_rbf_features_match_gaussian_kernel_of_landmark_distances(run):
    complete_samples = load_samples(run)[MEAN_COLUMNS].dropna()
    rows = run.rows.set_index("sample_id").loc[complete_samples.index]
    landmarks = list(rows.landmark_ids.iloc[0])
    assert (
        len(rows) == len(run.rows)
        and landmarks == sorted(set(landmarks))
        and len(landmarks) == 50
    )
    np.testing.assert_allclose(
        matrix(rows.scaled), standardise(complete_samples.to_numpy()), atol=1e-12
    )
    distances = pairwise_distances(matrix(rows.scaled), matrix(rows.scaled[landmarks]))
    np.testing.assert_allclose(matrix(rows.similarities), np.exp(-0.1 * distances**2))


@pytest.mark.job("tumour_cluster_sweep", "medium")
def test_cluster_sweep_reports_exact_inertia_and_silhouette(run):
    features = load_samples(run)[MEAN_COLUMNS]
    points = standardise(features.fillna(features.median()).to_numpy())
    for row in run.rows.itertuples():
        distances = pairwise_distances(points, np.stack(row.centres))
        labels = distances.argmin(axis=1)
        wcss = sum(
            points[labels == label].var(axis=0).sum() * np.sum(labels == label)
            for label in set(labels)
        )
        assert (len(row.centres), row.row_count) == (row.k, len(points))
        assert (
            row.inertia == pytest.approx(np.sum(distances.min(axis=1) ** 2))
            and row.inertia < 1.01 * wcss
        )
        assert row.silhouette == pytest.approx(exact_silhouette(points, labels))
    metrics_by_k = run.rows.set_index("k").sort_index()
    assert (
        metrics_by_k.silhouette.idxmax() == 2
        and metrics_by_k.inertia.is_monotonic_decreasing
    )


@pytest.mark.job("decision_tree_rules", "medium")
def test_tree_rules_match_node_counts_and_root_split_is_near_optimal(run):
    rules = run.rows.set_index("node").sort_index()
    samples = (
        load_samples(run).dropna(subset=MEAN_COLUMNS).query("diagnosis in ('B', 'M')")
    )
    rows_by_node = {1: samples}
    for node, rule in rules.iterrows():
        rows = rows_by_node[node]
        assert rule.row_count == len(rows) and rule.p_malignant == pytest.approx(
            (rows.diagnosis == "M").mean()
        )
        if rule.feature:
            left_mask = rows[rule.feature] <= rule.threshold
            rows_by_node |= {2 * node: rows[left_mask], 2 * node + 1: rows[~left_mask]}
    assert set(rows_by_node) == set(rules.index) <= set(range(1, 8))

    def min_split_impurity(feature):
        malignant = (samples.sort_values(feature).diagnosis == "M").cumsum().to_numpy()
        left = malignant[:-1]
        right = malignant[-1] - malignant[:-1]
        left_size = np.arange(1, len(samples))
        return np.min(
            2 * left * (1 - left / left_size)
            + 2 * right * (1 - right / left_size[::-1])
        )

    impurity = rules.gini * rules.row_count
    assert impurity[1] - impurity[2] - impurity[3] >= 0.95 * (
        impurity[1] - min(map(min_split_impurity, MEAN_COLUMNS))
    )


@pytest.mark.job("tumour_decision_boundary", "medium")
def test_decision_boundary_matches_probability_threshold(run):
    curve = run.rows.sort_values("point")
    (boundary,) = curve.x[curve.is_boundary]
    assert ((curve.p_malignant >= 0.5) == (curve.x >= boundary)).all()
    labelled = (
        load_samples(run).dropna(subset="radius_mean").query("diagnosis in ('B', 'M')")
    )
    assert (
        accuracy_score(labelled.radius_mean >= boundary, labelled.diagnosis == "M")
        > 0.8
    )


@pytest.mark.job("bagged_trees", "medium")
def test_bagging_and_pasting_are_accurate_on_test_split(run):
    test = run.rows.query("split == 'test'")
    assert len(test) == math.ceil(len(run.rows) / 4) and not test.p_bagging.equals(
        test.p_pasting
    )
    reported_accuracy = run.written("test_accuracy").set_index("model").accuracy
    for model in ("bagging", "pasting"):
        assert reported_accuracy[model] == pytest.approx(
            accuracy_score(test[f"p_{model}"] > 0.5, test.malignant)
        )
        assert reported_accuracy[model] >= 0.88


@pytest.mark.job("tumour_diagnosis_vote", "medium")
def test_feature_sets_share_split_and_soft_voting_is_accurate(run):
    rows = run.rows
    assert (rows.groupby("sample_id").split.agg(["nunique", "size"]) == [1, 4]).all(
        axis=None
    )
    assert (
        rows.vote == (rows[["p_logistic", "p_forest", "p_kernel"]].mean(axis=1) > 0.5)
    ).all()
    for _, test in rows[rows.split == "test"].groupby("feature_set"):
        assert accuracy_score(test.vote, test.malignant) >= 0.88
    assert 1 < run.written("component_count").components[0] < 30


@pytest.mark.job("tumour_random_search", "medium")
def test_only_best_candidate_per_family_is_evaluated_on_test_split(run):
    assert run.rows.family.value_counts().to_dict() == {"kernel": 100, "forest": 100}
    for family, rows in run.rows.set_index("candidate").sort_index().groupby("family"):
        assert rows.index[rows.is_best].tolist() == [rows.mean_accuracy.idxmax()]
        assert (
            rows.test_accuracy.notna() == rows.is_best
        ).all() and rows.test_accuracy.max() >= 0.88
        assert (
            rows.gamma.between(0.001, 0.2).all()
            == (family == "kernel")
            == rows.max_depth.isna().all()
        )
