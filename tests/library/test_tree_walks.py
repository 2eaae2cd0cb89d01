"""Test that forest scoring cost scales with each row's path length, not the maximum tree depth."""

import numpy as np
import pytest

from fitloom.ml.trees import descend_one_level, descend_levels

TREE_DEPTH = 30


class AccessCountingArray(np.ndarray):
    """An array that counts the elements accessed through ``take``."""

    taken = 0

    def take(self, indices):
        self.taken += len(indices)
        return np.asarray(self).take(indices)


def build_skewed_tree():
    """Build a tree whose split at depth n routes values <= n to a leaf and the rest to the right subtree."""
    node_ids = np.arange(2 * TREE_DEPTH + 1)
    is_split = (node_ids % 2 == 0) & (node_ids < 2 * TREE_DEPTH)
    return {
        "left": node_ids + is_split,
        "right": node_ids + 2 * is_split,
        "feature": 0 * node_ids,
        "threshold": node_ids // 2,
    }


@pytest.mark.parametrize("levels", [0, 1, 7, 100])
def test_descend_levels_matches_stepwise_traversal_and_skips_rows_at_leaves(levels):
    nodes = build_skewed_tree()
    points = np.concatenate([np.zeros(1000), np.arange(TREE_DEPTH + 2)])[:, None]
    expected = roots = np.tile([0, 4], (len(points), 1))
    for _ in range(levels):
        expected = descend_one_level(nodes, points, expected)
    thresholds = nodes["threshold"].view(AccessCountingArray)
    np.testing.assert_array_equal(
        descend_levels(nodes | {"threshold": thresholds}, points, roots, levels),
        expected,
    )
    assert thresholds.taken < 2 * roots.size
