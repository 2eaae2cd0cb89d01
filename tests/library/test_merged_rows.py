"""Tests that rows with identical feature bins are pre-aggregated without changing the resulting trees."""

import numpy as np
import pytest

from fitloom.ml import growth

ROW_COUNT = 20_000


def assert_same_branch_from_fewer_rows(monkeypatch, params, bins, labels):
    weights = np.random.default_rng(1).integers(1, 4, ROW_COUNT, np.uint8)
    root = growth._create_leaves(
        np.zeros((1, max(params.classes, 1))), np.array([float(weights.sum())]), 0
    )
    root |= {"tree": np.zeros(1, int), "depth": np.zeros(1, int)}
    row_counts, original_sums = [], growth._sums

    def sums_spy(params, cells, *args):
        row_counts.append(len(cells))
        return original_sums(params, cells, *args)

    monkeypatch.setattr(growth, "_sums", sums_spy)
    ((_, nodes, gains),) = growth._grow_subtrees(
        params, root, 0, [((0, 0, 0), bins, labels, weights)]
    )
    assert max(row_counts) < ROW_COUNT / 10
    monkeypatch.setattr(growth, "_MOST_COMBINATIONS", 0)
    ((_, expected_nodes, expected_gains),) = growth._grow_subtrees(
        params, root, 0, [((0, 0, 0), bins, labels, weights)]
    )
    assert max(row_counts) == ROW_COUNT and len(nodes["left"]) > 50
    np.testing.assert_equal((nodes, gains), (expected_nodes, expected_gains))


@pytest.mark.parametrize("entropy", [False, True])
def test_classification_aggregates_duplicate_rows_per_class(monkeypatch, entropy):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 8, (3, ROW_COUNT), np.uint8)
    labels = np.where(
        bins[0] < 2, 0, (bins[1] + rng.integers(0, 2, ROW_COUNT)) % 3
    ).astype(np.int32)
    assert_same_branch_from_fewer_rows(
        monkeypatch, growth.TreeParams(1, 18, 5, 3, 2, 8, 3, entropy, 0), bins, labels
    )


def test_regression_sums_labels_of_duplicate_rows(monkeypatch):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 8, (3, ROW_COUNT), np.uint8)
    labels = np.where(
        bins[0] < 2, 7.5, 2.5 * (bins[1] * bins[2] + rng.integers(0, 9, ROW_COUNT))
    )
    assert_same_branch_from_fewer_rows(
        monkeypatch, growth.TreeParams(1, 30, 5, 3, 2, 8, 0, False, 0), bins, labels
    )
