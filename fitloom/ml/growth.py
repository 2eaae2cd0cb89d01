"""Distributed training of deep decision trees on large tables, in two phases (Panda et al., 2009).

Nodes too large for one task are split using histograms aggregated across tasks, one tree level per pass. These top
levels are stored in `crown`. Rows are then shuffled once to their subtree roots (`stems`), and each task grows its
subtrees locally. Regardless of tree depth, the driver collects only finished nodes, at a few bytes each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from fitloom.ml.blocks import Block

_ROWS_PER_TASK = 200_000
_CODES_PER_TASK = 48_000_000
_TASKS_PER_CORE = 2
# Above this many bin combinations, duplicate rows are too rare to be worth merging.
_MOST_COMBINATIONS = 2**48
# Gains within this relative tolerance are tied. Otherwise, summation order would determine which feature is chosen.
_TIE_TOLERANCE = 1e-9


class TreeParams(NamedTuple):
    """Tree hyperparameters. `classes` is 0 for regression, and `tried` is the number of candidate features per node."""

    trees: int
    max_depth: int
    least_leaf: float
    width: int
    tried: int
    bins: int
    classes: int
    entropy: bool
    seed: int


def grow_forest(
    blocks: RDD[Block], count: int, rules: TreeParams
) -> tuple[Block, np.ndarray]:
    """Train a forest on cached `binned_blocks` and return its linked nodes and a (tree, feature) gain matrix.

    Thresholds are bin indices. If there are multiple trees, each is trained on a bootstrap sample.
    """
    max_task_rows = min(_ROWS_PER_TASK, _CODES_PER_TASK // rules.width)
    crown = _create_leaves(
        np.zeros((rules.trees, max(rules.classes, 1))),
        np.full(rules.trees, float(count)),
        0,
    )
    crown |= {"tree": np.arange(rules.trees), "depth": np.zeros(rules.trees, int)}
    rng = np.random.default_rng(rules.seed)
    frontier = np.arange(rules.trees)
    roots_by_level = []
    indexed_rdd = blocks.mapPartitionsWithIndex(_with_block_ids)
    # Each task emits one histogram per node. Cap the task count so the shuffle is not quadratic in the table size.
    if blocks.getNumPartitions() > (
        max_tasks := _TASKS_PER_CORE * blocks.context.defaultParallelism
    ):
        indexed_rdd = indexed_rdd.coalesce(max_tasks)
    while len(
        frontier := frontier[
            _can_split(rules, crown, frontier) | (frontier < rules.trees)
        ]
    ):
        roots_by_level.append(frontier[crown["size"][frontier] <= max_task_rows])
        if not len(large_nodes := frontier[crown["size"][frontier] > max_task_rows]):
            break
        features = _sample_candidate_features(rules, len(large_nodes), rng)
        partials_rdd = indexed_rdd.mapPartitions(
            partial(_build_node_histograms, rules, dict(crown), large_nodes, features)
        )
        histograms_rdd = partials_rdd.reduceByKey(
            add, min(len(large_nodes), indexed_rdd.getNumPartitions())
        )
        splits = dict(
            histograms_rdd.mapValues(partial(_find_best_node_split, rules)).collect()
        )
        histograms_rdd.cleanShuffleDependencies()
        frontier = _split_nodes(
            crown,
            large_nodes,
            features,
            _concat_blocks([splits[node] for node in large_nodes]),
        )

    subtree_roots = np.concatenate(roots_by_level)
    sizes = crown["size"][subtree_roots]
    _, tasks = np.unique((sizes.cumsum() - sizes) // max_task_rows, return_inverse=True)
    subtrees = []
    if len(subtree_roots):
        routed_rdd = blocks.mapPartitionsWithIndex(
            partial(_route_rows_to_subtrees, rules, crown, subtree_roots, tasks)
        )
        partitioned_rdd = routed_rdd.partitionBy(int(tasks[-1]) + 1, int).values()
        subtrees = partitioned_rdd.mapPartitionsWithIndex(
            partial(_grow_subtrees, rules, crown)
        ).collect()
        # The shuffle files hold a copy of the rows per tree and would otherwise stay on disk until the next driver GC.
        partitioned_rdd.cleanShuffleDependencies()
    return _attach_subtrees(crown, subtrees, rules)


def _create_leaves(values: np.ndarray, sizes: np.ndarray, start_id: int) -> Block:
    """Create leaf nodes with consecutive IDs from `start_id`.

    A leaf's `left` points to itself. An internal node's right child is at `left + 1`.
    """
    return {
        "left": np.arange(start_id, start_id + len(sizes), dtype=np.int32),
        "feature": np.zeros(len(sizes), np.int32),
        "threshold": np.zeros(len(sizes), np.int32),
        "gain": np.zeros(len(sizes)),
        "value": values,
        "size": sizes,
    }


def _concat_blocks(blocks: list[Block]) -> Block:
    return {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }


def _can_split(rules: TreeParams, nodes: Block, node_ids: np.ndarray) -> np.ndarray:
    return (nodes["depth"][node_ids] < rules.max_depth) & (
        nodes["size"][node_ids] >= 2 * rules.least_leaf
    )


def _sample_candidate_features(
    rules: TreeParams, count: int, source: np.random.Generator
) -> np.ndarray:
    if rules.tried == rules.width:
        return np.broadcast_to(np.arange(rules.width), (count, rules.width))
    return np.sort(
        source.random((count, rules.width), np.float32).argpartition(rules.tried)[
            :, : rules.tried
        ]
    )


def _split_nodes(
    nodes: Block, node_ids: np.ndarray, features: np.ndarray, splits: Block
) -> np.ndarray:
    """Split the given nodes in place where their best split has positive gain, and return the child IDs."""
    nodes["value"][node_ids] = splits["whole"][:, 1:] / splits["whole"][:, :1]
    split_idx = np.flatnonzero(splits["gain"] > 0)
    start_id = len(nodes["left"])
    parents = node_ids[split_idx]
    left = splits["left"][split_idx]
    nodes["left"][parents] = start_id + 2 * np.arange(len(parents))
    nodes["feature"][parents] = features[split_idx, splits["slot"][split_idx]]
    nodes["threshold"][parents], nodes["gain"][parents] = (
        splits["threshold"][split_idx],
        splits["gain"][split_idx],
    )
    sums = np.stack([left, splits["whole"][split_idx] - left], axis=1).reshape(
        -1, left.shape[1]
    )
    children = _create_leaves(sums[:, 1:] / sums[:, :1], sums[:, 0], start_id)
    children |= {
        "tree": nodes["tree"][parents].repeat(2),
        "depth": nodes["depth"][parents].repeat(2) + 1,
    }
    nodes.update(_concat_blocks([nodes, children]))
    return np.arange(start_id, len(nodes["left"]))


def _encode_targets(
    rules: TreeParams, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the targets for `_sums`: class indices for classification, weighted labels for regression."""
    return labels if rules.classes else weights * labels


def _sums(
    rules: TreeParams,
    cells: np.ndarray,
    count: int,
    targets: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Aggregate rows into `count` histogram cells, one per output column.

    Each column holds the total weight, followed by the weighted label sum or the weight of each class.
    """
    if not rules.classes:
        return np.array(
            [np.bincount(cells, weights, count), np.bincount(cells, targets, count)],
            float,
        )
    class_weights = np.bincount(
        targets * np.intp(count) + cells, weights, rules.classes * count
    ).reshape(-1, count)
    return np.vstack([class_weights.sum(axis=0), class_weights], dtype=float)


def _find_best_splits(
    rules: TreeParams, count: int, histograms: Iterable[tuple[np.ndarray, np.ndarray]]
) -> Block:
    """Find the best split for each of `count` nodes.

    For each candidate feature, `histograms` provides the non-empty cells, ordered by node, and their `_sums`.
    """
    best = {
        "gain": np.zeros(count),
        "slot": np.zeros(count, int),
        "threshold": np.zeros(count, int),
    }
    best["left"] = np.zeros((count, 1 + max(rules.classes, 1)))
    for candidate_idx, (cells, sums) in enumerate(histograms):
        node_idx = cells // rules.bins
        lengths = np.bincount(node_idx)
        starts = lengths.cumsum() - lengths
        totals = np.add.reduceat(sums, starts, axis=1)
        sums[:, starts[1:]] -= totals[:, :-1]
        left = sums.cumsum(axis=1)
        gains = _impurity_gains(rules, left, totals.repeat(lengths, axis=1) - left)
        max_gains = np.maximum.reduceat(gains, starts)
        improved = np.flatnonzero(max_gains > best["gain"] * (1 + _TIE_TOLERANCE))
        max_gain_idx = np.flatnonzero(gains == max_gains.repeat(lengths))
        best_idx = max_gain_idx[max_gain_idx.searchsorted(starts[improved])]
        best["gain"][improved], best["slot"][improved], best["whole"] = (
            gains[best_idx],
            candidate_idx,
            totals.T,
        )
        best["threshold"][improved], best["left"][improved] = (
            cells[best_idx] % rules.bins,
            left[:, best_idx].T,
        )
    return best


def _impurity_gains(
    rules: TreeParams, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each split's impurity decrease, weighted by its row count.

    Gini impurity is the variance of the one-hot class labels, so it shares the regression formula.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        if rules.entropy:
            parent_probs = (left[1:] + right[1:]) / (left[0] + right[0])
            gains = sum(
                np.nansum(side[1:] * np.log2(side[1:] / side[0] / parent_probs), axis=0)
                for side in (left, right)
            )
        else:
            squared_diffs = np.square(left[1:] / left[0] - right[1:] / right[0]).sum(
                axis=0
            )
            gains = squared_diffs * left[0] * right[0] / (left[0] + right[0])
    return np.where(np.minimum(left[0], right[0]) >= rules.least_leaf, gains, 0.0)


def _with_block_ids(
    task: int, blocks: Iterator[Block]
) -> Iterator[tuple[tuple[int, int], Block]]:
    return (((task, i), block) for i, block in enumerate(blocks))


def _find_node_paths(
    crown: Block, node_ids: np.ndarray
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group the given nodes by tree, returning their ancestors in top-down order and their indices in `node_ids`."""
    splits, on_path = np.flatnonzero(crown["gain"] > 0), np.isin(
        np.arange(len(crown["left"])), node_ids
    )
    for node in splits[::-1]:
        on_path[node] = on_path[crown["left"][node]] or on_path[crown["left"][node] + 1]
    splits, trees = splits[on_path[splits]], crown["tree"][node_ids]
    return {
        tree: (splits[crown["tree"][splits] == tree], np.flatnonzero(trees == tree))
        for tree in np.unique(trees)
    }


def _assign_rows_to_nodes(
    rules: TreeParams, crown: Block, node_ids: np.ndarray, blocks: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield (block ID, block, sample weights, row indices keyed by index in `node_ids`) per block and tree."""
    paths = _find_node_paths(crown, node_ids)
    for block_id, block in blocks:
        codes = block["codes"]
        num_rows = len(block["label"])
        for tree, (splits, node_idx) in paths.items():
            rng = np.random.default_rng([rules.seed, 1, tree, *block_id])
            weights = rng.poisson(1, num_rows) if rules.trees > 1 else np.ones(num_rows)
            rows_by_node = {tree: np.flatnonzero(weights > 0)}
            for node in splits:
                rows, child = rows_by_node.pop(node), crown["left"][node]
                left_mask = (
                    codes[crown["feature"][node]].take(rows) <= crown["threshold"][node]
                )
                rows_by_node[child], rows_by_node[child + 1] = rows.compress(
                    left_mask
                ), rows.compress(~left_mask)
            if assignments := {
                i: rows for i in node_idx if len(rows := rows_by_node[node_ids[i]])
            }:
                yield block_id, block, weights, assignments


def _build_node_histograms(
    rules: TreeParams,
    crown: Block,
    large: np.ndarray,
    features: np.ndarray,
    blocks: Iterator[tuple],
) -> Iterable[tuple[int, np.ndarray]]:
    """Build one partition's histograms for the nodes in `large`.

    A tree's nodes are aggregated in one batch, since larger tables have more nodes, each with fewer rows per block.
    """
    totals = {}
    for _, block, weights, assignments in _assign_rows_to_nodes(
        rules, crown, large, blocks
    ):
        node_idx = list(assignments)
        lengths = list(map(len, assignments.values()))
        rows = np.concatenate(list(assignments.values()))
        codes = block["codes"]
        labels = block["label"].take(rows)
        weights = weights.take(rows).astype(float)
        cell_offsets = (np.arange(len(node_idx)) * rules.bins).repeat(lengths)
        sums = []
        targets = _encode_targets(rules, labels, weights)
        for feature_idx in features[node_idx].T:
            cells = cell_offsets + codes.take(
                (feature_idx * codes.shape[1]).repeat(lengths) + rows
            )
            sums.append(
                _sums(rules, cells, len(node_idx) * rules.bins, targets, weights)
            )
        node_histograms = np.moveaxis(
            np.reshape(sums, (len(sums), -1, len(node_idx), rules.bins)), 2, 0
        )
        for node, histogram in zip(large[node_idx].tolist(), node_histograms):
            totals[node] = totals.get(node, 0) + histogram
    return totals.items()


def _find_best_node_split(rules: TreeParams, histograms: np.ndarray) -> Block:
    return _find_best_splits(
        rules,
        1,
        ((np.flatnonzero(sums[0]), sums[:, sums[0] > 0]) for sums in histograms),
    )


def _route_rows_to_subtrees(
    rules: TreeParams,
    crown: Block,
    stems: np.ndarray,
    tasks: np.ndarray,
    task: int,
    blocks: Iterator[Block],
) -> Iterator[tuple[int, tuple]]:
    for block_id, block, weights, assignments in _assign_rows_to_nodes(
        rules, crown, stems, _with_block_ids(task, blocks)
    ):
        for i, rows in assignments.items():
            batch = (
                block["codes"].take(rows, axis=1),
                block["label"].take(rows),
                weights.take(rows).astype(np.uint8),
            )
            yield int(tasks[i]), ((int(stems[i]), *block_id), *batch)


def _merge_duplicate_rows(
    rules: TreeParams,
    node_idx: np.ndarray,
    codes: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple:
    """Merge rows with the same node, bins and class, and return the merged arrays and their encoded targets.

    No split can separate such rows. If their regression labels differ, the merged label is NaN, which compares
    unequal to every label.
    """
    targets = _encode_targets(rules, labels, weights)
    key_cols = [node_idx, *codes, *([labels] if rules.classes else [])]
    radices = [int(key_col.max()) + 1 for key_col in key_cols]
    if math.prod(radices) > _MOST_COMBINATIONS:
        return node_idx, codes, labels, weights, targets
    keys = np.zeros(len(node_idx), np.int64)
    for key_col, radix in zip(key_cols, radices):
        keys *= radix
        keys += key_col
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    unique_rows = np.empty(len(unique_keys), np.intp)
    unique_rows[group_ids] = np.arange(len(group_ids))
    group_labels = labels[unique_rows]
    if rules.classes:
        targets = group_labels
    else:
        targets = np.bincount(group_ids, targets)
        group_labels = np.where(
            np.bincount(group_ids, labels != group_labels[group_ids]) > 0,
            np.nan,
            group_labels,
        )
    return (
        node_idx[unique_rows],
        codes.take(unique_rows, axis=1),
        group_labels,
        np.bincount(group_ids, weights),
        targets,
    )


def _grow_subtrees(
    rules: TreeParams, crown: Block, task: int, pieces: Iterator[tuple]
) -> Iterator[tuple]:
    """Grow all of a task's subtrees level by level, and yield their root IDs in `crown`, nodes and feature gains."""
    batch_keys, codes, labels, weights = zip(*sorted(pieces, key=itemgetter(0)))
    root_ids, node_idx = np.unique([key[0] for key in batch_keys], return_inverse=True)
    node_idx = node_idx.repeat([len(batch) for batch in labels])
    codes, labels, weights = (
        np.hstack(codes),
        np.concatenate(labels),
        np.concatenate(weights).astype(float),
    )
    node_idx, codes, labels, weights, targets = _merge_duplicate_rows(
        rules, node_idx, codes, labels, weights
    )
    nodes = {name: values[root_ids] for name, values in crown.items()} | {
        "left": np.arange(len(root_ids), dtype=np.int32)
    }
    totals = _sums(rules, node_idx, len(root_ids), targets, weights)
    nodes["value"] = (totals[1:] / totals[0]).T
    rng, rows, frontier = (
        np.random.default_rng([rules.seed, 2, task]),
        np.arange(len(node_idx)),
        np.arange(len(root_ids)),
    )

    def build_histograms(
        features: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cell_offsets = node_idx * rules.bins
        compact_idx = np.empty(len(frontier) * rules.bins, np.int32)
        for feature_idx in features.T:
            cells = cell_offsets + codes.take(
                (feature_idx * codes.shape[1]).take(node_idx) + rows
            )
            if len(compact_idx) <= len(rows):
                sums = _sums(rules, cells, len(compact_idx), targets, weights)
                yield np.flatnonzero(sums[0]), sums.compress(sums[0] > 0, axis=1)
                continue
            # Small nodes have sparse histograms, so aggregate only the non-empty bins.
            is_nonempty = np.zeros(len(compact_idx), bool)
            is_nonempty[cells] = True
            nonempty = np.flatnonzero(is_nonempty)
            compact_idx[nonempty] = np.arange(len(nonempty))
            yield nonempty, _sums(
                rules,
                compact_idx.take(cells).astype(np.intp),
                len(nonempty),
                targets,
                weights,
            )

    while True:
        reference_labels = np.empty(len(frontier), labels.dtype)
        reference_labels[node_idx] = labels
        is_splittable = _can_split(rules, nodes, frontier) & (
            np.bincount(node_idx, labels != reference_labels[node_idx], len(frontier))
            > 0
        )
        if not is_splittable.any():
            break
        active = np.flatnonzero(is_splittable[node_idx])
        frontier, node_idx = (
            frontier[is_splittable],
            (is_splittable.cumsum() - 1)[node_idx[active]],
        )
        rows, labels, weights, targets = (
            rows[active],
            labels[active],
            weights[active],
            targets[active],
        )
        features = _sample_candidate_features(rules, len(frontier), rng)
        parents = frontier[node_idx]
        start_id = len(nodes["left"])
        frontier = _split_nodes(
            nodes,
            frontier,
            features,
            _find_best_splits(rules, len(frontier), build_histograms(features)),
        )
        node_idx = nodes["left"][parents] - np.intp(start_id)
        node_idx += (node_idx >= 0) & (
            codes[nodes["feature"][parents], rows] > nodes["threshold"][parents]
        )
        active = node_idx.argsort(kind="stable")[np.count_nonzero(node_idx < 0) :]
        node_idx, rows, labels, weights, targets = (
            node_idx[active],
            rows[active],
            labels[active],
            weights[active],
            targets[active],
        )
    yield root_ids, _compact_nodes(rules, nodes), _gains_by_feature(rules, nodes)


def _compact_nodes(rules: TreeParams, nodes: Block) -> Block:
    return {
        "left": nodes["left"].copy(),
        "feature": nodes["feature"].astype(np.min_scalar_type(rules.width - 1)),
        "threshold": nodes["threshold"].astype(np.min_scalar_type(rules.bins - 1)),
        "value": nodes["value"].astype(np.float32 if rules.classes else float),
    }


def _gains_by_feature(rules: TreeParams, nodes: Block) -> np.ndarray:
    cells = nodes["tree"] * rules.width + nodes["feature"]
    return np.bincount(cells, nodes["gain"], rules.trees * rules.width).reshape(
        rules.trees, -1
    )


def _attach_subtrees(
    crown: Block, subtrees: list[tuple], rules: TreeParams
) -> tuple[Block, np.ndarray]:
    node_blocks = [_compact_nodes(rules, crown)]
    gains = _gains_by_feature(rules, crown)
    offset = len(crown["left"])
    for root_ids, nodes, subtree_gains in subtrees:
        nodes["left"] = nodes["left"] + offset
        for name, values in nodes.items():
            node_blocks[0][name][root_ids] = values[: len(root_ids)]
        node_blocks.append(nodes)
        gains = gains + subtree_gains
        offset = offset + len(nodes["left"])
    nodes = _concat_blocks(node_blocks)
    right = nodes["left"] + (nodes["left"] != np.arange(offset, dtype=np.int32))
    return nodes | {"right": right, "roots": np.arange(rules.trees)}, gains
