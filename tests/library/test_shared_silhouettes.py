"""Test that silhouette scores computed with shared distances match independently computed scores."""

import numpy as np
import pytest

from fitloom.ml.silhouette import compute_silhouette_scores


def test_each_clustering_uses_its_own_sample_size(table):
    points = np.random.default_rng(3).normal(size=(900, 4))
    df = table(
        "id bigint, features array<double>", enumerate(points.tolist())
    ).coalesce(2)
    centre_sets = [points[:2], points[2:9]]
    sample_sizes = [60, 15]
    expected = [
        compute_silhouette_scores(df, "features", ["id"], [centres], size)[0]
        for centres, size in zip(centre_sets, sample_sizes)
    ]
    assert compute_silhouette_scores(
        df, "features", ["id"], centre_sets, sample_sizes
    ) == pytest.approx(expected)
