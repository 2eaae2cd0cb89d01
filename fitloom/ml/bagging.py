"""Bagging and pasting: tree ensembles in which each tree is trained on a small random sample with all features.

MLlib would pass every row through every tree, although each tree uses only a few rows. Here Spark draws the samples
and groups them by tree, and each task trains its trees on those rows alone.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from fitloom.ml.blocks import Block, apply_numpy_udf, to_numpy
from fitloom.ml.stages import Classifier, Predictor, NamedParam
from fitloom.ml.trees import build_node_arrays, descend_one_level
from fitloom.operators.splits import sample_rows
from fitloom.runtime import get_shuffle_partitions, create_small_dataframe

_NODE_SCHEMA = "tree bigint, id bigint, left bigint, right bigint, feature bigint, threshold double, value array<double>"
_TREES_PER_BATCH = 32


class BaggedTrees(Classifier):
    """An ensemble of fully grown trees whose class probabilities are averaged."""

    key = NamedParam("columns that tell rows apart")
    trees = NamedParam("number of trees", 500)
    rows_per_tree = NamedParam(
        "size of a tree's sample; all rows if there are fewer", 100
    )
    with_replacement = NamedParam("true for bagging, false for pasting", True)

    def input_columns(self) -> list[str]:
        return [*self.settings.key, *super().input_columns()]

    def _fit(self, df: DataFrame) -> BaggedTreesModel:
        settings = self.settings
        spark, row_count = df.sparkSession, df.count()
        # A uniform sample of a uniformly sampled pool is a uniform sample of all rows.
        pool_size = min(row_count, settings.trees * settings.rows_per_tree)
        pool_df = sample_rows(df, settings.key, pool_size, settings.seed, row_count)
        rng = np.random.default_rng(settings.seed)
        samples = (
            rng.choice(
                pool_size,
                min(row_count, settings.rows_per_tree),
                settings.with_replacement,
            )
            for _ in range(settings.trees)
        )
        indices_df = create_small_dataframe(
            spark, enumerate(samples), "tree bigint, sample array<bigint>"
        )
        sampled_df = pool_df.join(
            indices_df.select("tree", explode("sample").alias("draw_no")), "draw_no"
        )
        train_df = sampled_df.select(
            "tree", settings.features, col(settings.label).cast("int")
        ).toDF("tree", "features", "label")
        by_tree = train_df.repartition(get_shuffle_partitions(spark), "tree").groupBy(
            "tree"
        )
        num_classes = settings.classes
        nodes_df = by_tree.applyInArrow(
            lambda sample: _grow_tree(sample, num_classes), _NODE_SCHEMA
        )
        return BaggedTreesModel(
            **self._columns(), nodes=build_node_arrays(nodes_df.toArrow())
        )


def _grow_tree(sample: pa.Table, num_classes: int) -> pa.Table:
    """Grow a tree using Gini impurity, splitting until each leaf is pure or its rows have identical features."""
    points = to_numpy(sample["features"])
    one_hot_labels = np.eye(num_classes)[to_numpy(sample["label"])]
    indices_by_node = [np.arange(len(points))]
    nodes = []
    for node_id, indices in enumerate(indices_by_node):
        class_probs = one_hot_labels[indices].mean(axis=0)
        split = {"left": -1, "right": -1, "feature": 0, "threshold": 0.0}
        if class_probs.max() < 1 and np.ptp(points[indices], axis=0).any():
            feature, threshold = _find_best_split(
                points[indices], one_hot_labels[indices]
            )
            split = {
                "left": len(indices_by_node),
                "right": len(indices_by_node) + 1,
                "feature": feature,
                "threshold": threshold,
            }
            left_mask = points[indices, feature] <= threshold
            indices_by_node += [indices[left_mask], indices[~left_mask]]
        nodes.append(
            {
                "tree": sample["tree"][0].as_py(),
                "id": node_id,
                **split,
                "value": class_probs,
            }
        )
    return pa.Table.from_pylist(nodes)


def _find_best_split(
    points: np.ndarray, one_hot_labels: np.ndarray
) -> tuple[int, float]:
    order = points.argsort(axis=0)
    sorted_values = np.take_along_axis(points, order, axis=0)
    left_counts = one_hot_labels[order].cumsum(axis=0)[:-1]
    purity = sum(
        np.square(counts).sum(axis=2) / counts.sum(axis=2)
        for counts in (left_counts, one_hot_labels.sum(axis=0) - left_counts)
    )
    split_index, feature = np.unravel_index(
        np.where(sorted_values[:-1] < sorted_values[1:], purity, 0).argmax(),
        purity.shape,
    )
    low, high = sorted_values[split_index : split_index + 2, feature]
    midpoint = low / 2 + high / 2
    return int(feature), float(midpoint if midpoint < high else low)


class BaggedTreesModel(Predictor):
    nodes = NamedParam("the nodes of all trees, as arrays")

    def _transform(self, df: DataFrame) -> DataFrame:
        settings = self.settings
        return self._with_probabilities(
            df,
            apply_numpy_udf(
                partial(_mean_class_probabilities, settings.nodes),
                "array<double>",
                settings.features,
            ),
        )


def _mean_class_probabilities(nodes: Block, points: np.ndarray) -> np.ndarray:
    total = 0.0
    for start in range(0, len(nodes["roots"]), _TREES_PER_BATCH):
        node_ids = np.tile(
            nodes["roots"][start : start + _TREES_PER_BATCH], (len(points), 1)
        )
        while np.any(nodes["left"][node_ids] != node_ids):
            node_ids = descend_one_level(nodes, points, node_ids)
        total += nodes["value"][node_ids].sum(axis=1)
    return total / len(nodes["roots"])
