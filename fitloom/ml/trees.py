"""Decision trees and random forests.

MLlib aggregates a full histogram for every node and stores each node as several objects on the driver, so it only
suits small datasets with few nodes. Larger datasets use `fitloom.ml.growth`, with the same split criteria and limits.
"""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, greatest, lit, transform

from fitloom.functions.arrays import array_sum
from fitloom.functions.numeric import share
from fitloom.ml.binning import (
    assign_bins,
    binned_blocks,
    compute_bin_edges,
    sample_for_binning,
)
from fitloom.ml.blocks import Block, RowBlocks, kept_blocks, apply_numpy_udf, to_numpy
from fitloom.ml.growth import TreeParams, grow_forest
from fitloom.ml.mllib import MLlibModel, fit_with_mllib
from fitloom.ml.stages import (
    Candidate,
    Classifier,
    Learner,
    Predictor,
    Regressor,
    NamedParam,
)
from fitloom.runtime import parallel_map, scratch_path, create_small_dataframe

BINS = 128

_MLLIB_MAX_DEPTH = 30
_DEEPEST_SENT_TO_TASKS = 10
_MLLIB_MAX_ROWS = 4_000


class _BaseTree(Learner):
    """Base class for tree estimators, which split nodes until they are pure or reach a size or depth limit."""

    max_depth = NamedParam("most splits on the way to a leaf", _MLLIB_MAX_DEPTH)
    min_leaf_rows = NamedParam("fewest training rows in a leaf", 1)
    min_leaf_share = NamedParam(
        "least share of the training rows in a leaf, which bounds the size of a tree",
        1e-5,
    )
    bins = NamedParam("most intervals that a feature is cut into", BINS)

    def _options(self) -> dict:
        params = self.settings
        return {
            "maxDepth": params.max_depth,
            "minInstancesPerNode": params.min_leaf_rows,
            "minWeightFractionPerNode": params.min_leaf_share,
            "maxBins": params.bins,
            # Cache each row's node ID to avoid sending a deep tree to the executors and traversing it on every pass.
            "cacheNodeIds": params.max_depth > _DEEPEST_SENT_TO_TASKS,
            "seed": params.seed,
        }

    def _in_mllib(self) -> Estimator:
        raise NotImplementedError

    def _fit(self, df: DataFrame) -> MLlibModel | ForestModel:
        row_count = df.count()
        if row_count <= _MLLIB_MAX_ROWS:
            return fit_with_mllib(self, self._in_mllib(), df)
        params = self.settings
        examples_df = self._examples(df)
        bin_edges = compute_bin_edges(
            sample_for_binning(examples_df, row_count, params.bins, params.seed),
            params.bins,
        )
        num_features = len(bin_edges)
        max_features = getattr(params, "max_features", "all")
        tree_params = TreeParams(
            trees=getattr(params, "trees", 1),
            max_depth=params.max_depth,
            least_leaf=max(params.min_leaf_rows, params.min_leaf_share * row_count),
            width=num_features,
            tried=min(
                int(
                    {
                        "all": num_features,
                        "sqrt": math.ceil(math.sqrt(num_features)),
                    }.get(max_features, max_features)
                ),
                num_features,
            ),
            bins=max(map(len, bin_edges)) + 1,
            classes=getattr(params, "classes", 0),
            entropy=getattr(params, "criterion", None) == "entropy",
            seed=params.seed,
        )
        with kept_blocks(examples_df, partial(binned_blocks, bin_edges)) as blocks:
            nodes, gains = grow_forest(blocks, row_count, tree_params)
        return ForestModel(
            **self._columns(),
            cuts=bin_edges,
            nodes=nodes,
            gains=gains,
            classes=tree_params.classes,
        )


class ForestModel(Predictor):
    """One or more trees stored as flat arrays. Predicts by averaging leaf means or class probabilities."""

    cuts = NamedParam("per feature, the borders of its bins")
    nodes = NamedParam("the linked nodes of all trees, with bin numbers as thresholds")
    gains = NamedParam("per tree and feature, the impurity that its splits remove")
    classes = NamedParam("number of classes, or 0 for regression")

    def importances(self) -> list[float]:
        """Return each feature's normalised impurity decrease, averaged over the trees with at least one split."""
        gains = self.settings.gains
        split_gains = gains[gains.any(axis=1)]
        return (
            (split_gains / split_gains.sum(axis=1, keepdims=True)).sum(axis=0)
            / max(len(split_gains), 1)
        ).tolist()

    def _transform(self, df: DataFrame) -> DataFrame:
        params = self.settings
        means = apply_numpy_udf(
            partial(_average_leaf_values, params.cuts, params.nodes, params.classes),
            "array<double>",
            params.features,
        )
        return (
            self._with_probabilities(df, means)
            if params.classes
            else df.withColumn(params.output, means[0])
        )


def _average_leaf_values(
    cuts: list[np.ndarray], nodes: Block, classes: int, points: np.ndarray
) -> np.ndarray:
    bin_ids = assign_bins(cuts, points).T
    node_indices = np.tile(nodes["roots"], (len(points), 1))
    means = nodes["value"][
        descend_levels(nodes, bin_ids, node_indices, len(nodes["left"]))
    ].mean(axis=1, dtype=np.float64)
    return means / means.sum(axis=1, keepdims=True) if classes else means


class TreeClassifier(_BaseTree, Classifier):
    """Decision tree classifier that uses the class proportions in each leaf as probabilities."""

    criterion = NamedParam("'gini' or 'entropy'", "gini")

    def _in_mllib(self) -> Estimator:
        return DecisionTreeClassifier(
            impurity=self.settings.criterion, **self._options()
        )


class TreeRegressor(_BaseTree, Regressor):
    """Decision tree regressor."""

    def _in_mllib(self) -> Estimator:
        return DecisionTreeRegressor(**self._options())


class _BaseForest(_BaseTree):
    trees = NamedParam("number of trees", 10)
    max_features = NamedParam(
        "features tried per split: a count, 'sqrt' or 'all'", "sqrt"
    )

    def _options(self) -> dict:
        params = self.settings
        return super()._options() | {
            "numTrees": params.trees,
            "featureSubsetStrategy": str(params.max_features),
        }

    def losses(
        self,
        train_df: DataFrame,
        validation_df: DataFrame,
        candidates: Sequence[Candidate],
    ) -> list[float]:
        """Return validation losses, fitting one forest for candidates that differ only in `trees` and `max_depth`.

        Trees are independent and built top-down, so a smaller forest is equivalent to the first trees of a
        larger one, truncated to the smaller depth.
        """
        groups: dict[tuple, dict[int, tuple[int, int]]] = {}
        for index, candidate in enumerate(candidates):
            settings = vars(self.settings) | dict(candidate)
            size = settings.pop("trees"), settings.pop("max_depth")
            groups.setdefault(tuple(sorted(settings.items())), {})[index] = size
        validation_blocks = RowBlocks(self._examples(validation_df))

        def evaluate_group(shared_settings: tuple) -> dict[int, float]:
            sizes = groups[shared_settings]
            max_trees, max_depth = map(max, zip(*sizes.values()))
            forest = self.with_settings(
                **dict(shared_settings), trees=max_trees, max_depth=max_depth
            ).fit(train_df)
            if isinstance(forest, ForestModel):
                bin_edges = forest.settings.cuts
                nodes = forest.settings.nodes
            else:
                bin_edges = None
                nodes = extract_tree_nodes(train_df.sparkSession, forest)
            depths = sorted({depth for _, depth in sizes.values()})
            row_count, losses = validation_blocks.sum(
                _compute_losses_by_forest_size, bin_edges, nodes, max_trees, depths
            )
            return {
                index: float(losses[depth, num_trees - 1] / row_count)
                for index, (num_trees, depth) in sizes.items()
            }

        loss_by_index = ChainMap(
            *parallel_map(train_df.sparkSession, evaluate_group, groups)
        )
        return [loss_by_index[index] for index in range(len(candidates))]


class ForestClassifier(_BaseForest, Classifier):
    """Random forest classifier that averages the probabilities of trees fitted on bootstrap samples."""

    criterion = NamedParam("'gini' or 'entropy'", "gini")

    def _in_mllib(self) -> Estimator:
        return RandomForestClassifier(
            impurity=self.settings.criterion, **self._options()
        )


class ForestRegressor(_BaseForest, Regressor):
    """Random forest regressor that averages the predictions of trees fitted on bootstrap samples."""

    max_features = NamedParam(
        "features tried per split: a count, 'sqrt' or 'all'", "all"
    )

    def _in_mllib(self) -> Estimator:
        return RandomForestRegressor(**self._options())


def extract_tree_nodes(spark: SparkSession, fitted_model: MLlibModel) -> Block:
    """Return the nodes of an MLlib tree or forest in `build_node_arrays` format.

    The model is saved and read back, as that is MLlib's only complete export.
    `value` holds a node's class proportions, or its mean as a single column.
    """
    model = fitted_model.settings.model
    path = scratch_path(spark, "trees")
    model.save(path)
    saved_df = spark.read.parquet(f"{path}/data")
    is_forest = "treeID" in saved_df.columns
    is_classifier = model.hasParam("probabilityCol")
    flat_df = (
        saved_df.select("treeID", "nodeData.*")
        if is_forest
        else saved_df.withColumn("treeID", lit(0))
    )
    class_probs = transform(
        "impurityStats",
        lambda class_count: share(class_count, array_sum("impurityStats")),
    )
    nodes_df = flat_df.select(
        col("treeID").alias("tree"),
        "id",
        col("leftChild").alias("left"),
        col("rightChild").alias("right"),
        col("rawCount").alias("row_count"),
        greatest("split.featureIndex", lit(0)).alias("feature"),
        coalesce(get("split.leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "threshold"
        ),
        (class_probs if is_classifier else F.array("prediction")).alias("value"),
    )
    return build_node_arrays(nodes_df.toArrow())


def build_node_arrays(table: pa.Table) -> Block:
    """Convert one row per `tree` and node `id` to flat arrays where `roots`, `left` and `right` hold array indices.

    Leaves, which have negative child IDs in the table, point to themselves.
    """
    table = table.sort_by([("tree", "ascending"), ("id", "ascending")]).drop_columns(
        "tree"
    )
    nodes = {name: to_numpy(table[name]) for name in table.schema.names}
    node_indices = np.arange(table.num_rows)
    local_ids = nodes.pop("id")
    for side in ("left", "right"):
        nodes[side] = np.where(
            nodes[side] < 0, node_indices, node_indices - local_ids + nodes[side]
        )
    return nodes | {"roots": np.flatnonzero(local_ids == 0)}


def descend_one_level(
    nodes: Block, points: np.ndarray, node_indices: np.ndarray
) -> np.ndarray:
    """Move every point (row) one level down in every tree (column)."""
    goes_left = (
        np.take_along_axis(points, nodes["feature"][node_indices], axis=1)
        <= nodes["threshold"][node_indices]
    )
    return np.where(
        goes_left, nodes["left"][node_indices], nodes["right"][node_indices]
    )


def descend_levels(
    nodes: Block, points: np.ndarray, node_indices: np.ndarray, num_levels: int
) -> np.ndarray:
    """Like `descend_one_level`, repeated `num_levels` times. Works in tree order and drops points that reach a leaf."""
    result = node_indices.T.flatten()
    flat_points = points.ravel()
    active, current_nodes = np.arange(len(result)), result
    row_offsets = np.tile(
        np.arange(len(points)) * points.shape[1], node_indices.shape[1]
    )
    for _ in range(num_levels):
        left = nodes["left"].take(current_nodes)
        if 4 * np.count_nonzero(left == current_nodes) >= len(current_nodes):
            result[active], non_leaf = current_nodes, np.flatnonzero(
                left != current_nodes
            )
            active, current_nodes, row_offsets, left = (
                array.take(non_leaf)
                for array in (active, current_nodes, row_offsets, left)
            )
            if not len(current_nodes):
                break
        goes_left = flat_points.take(
            row_offsets + nodes["feature"].take(current_nodes)
        ) <= nodes["threshold"].take(current_nodes)
        right = nodes["right"].take(current_nodes)
        current_nodes = (right + goes_left * (left - right)).astype(np.intp, copy=False)
    result[active] = current_nodes
    return np.ascontiguousarray(result.reshape(node_indices.shape[::-1]).T)


def _compute_losses_by_forest_size(
    cuts: list | None, nodes: Block, trees: int, depths: list[int], block: Block
) -> tuple:
    """Return the row count and the total loss of the first n trees, indexed by [depth, n - 1]. `depths` must ascend."""
    points = (
        block["features"] if cuts is None else assign_bins(cuts, block["features"]).T
    )
    labels = block["label"][:, None]
    node_indices = np.tile(nodes["roots"], (len(points), 1))
    losses = np.zeros((depths[-1] + 1, trees))
    for previous_depth, depth in zip([0, *depths], depths):
        node_indices = descend_levels(
            nodes, points, node_indices, depth - previous_depth
        )
        votes = nodes["value"][node_indices].cumsum(axis=1)
        if votes.shape[2] == 1:
            losses[depth] = np.square(
                votes[:, :, 0] / np.arange(1, trees + 1) - labels
            ).sum(axis=0)
        else:
            losses[depth] = (votes.argmax(axis=2) != labels).sum(axis=0)
    return len(points), losses


def fit_binary_tree_rules(
    df: DataFrame, columns: Sequence[str], label: str, max_depth: int
) -> DataFrame:
    """Fit a Gini tree on a 0/1 label and return one row per node. Node i has children 2i (<= threshold) and 2i + 1.

    The Gini impurity of a binary label is twice its variance, so a regression tree makes the same splits. Unlike
    MLlib's classifier, it keeps splits whose children have the same majority class but different probabilities.
    """
    estimator = TreeRegressor(label=label, max_depth=max_depth, bins=256)
    # An interpretable tree has few nodes, so MLlib can handle it at any dataset size.
    tree = fit_with_mllib(
        estimator, estimator._in_mllib(), df.withColumn("features", F.array(*columns))
    )
    nodes = extract_tree_nodes(df.sparkSession, tree)
    records, queue = [], [(1, 0)]
    while queue:
        node_id, index = queue.pop(0)
        rule = (None, None)
        if nodes["left"][index] != index:
            rule = (columns[nodes["feature"][index]], nodes["threshold"][index])
            queue += [
                (2 * node_id, nodes["left"][index]),
                (2 * node_id + 1, nodes["right"][index]),
            ]
        p_positive = nodes["value"][index, 0]
        records.append(
            (
                node_id,
                *rule,
                nodes["row_count"][index],
                p_positive,
                2 * p_positive * (1 - p_positive),
            )
        )
    schema = "node int, feature string, threshold double, row_count bigint, p_positive double, gini double"
    return create_small_dataframe(df.sparkSession, records, schema)
