"""Mean Euclidean silhouette scores, computed in time linear in the row count.

Every row is scored. Its mean distance to a cluster is estimated from a weighted sample of that cluster, which
favours outlying members (Altieri et al., 2021). The result is exact for clusters no larger than the sample size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.functions.hashing import SEED, hash_uniform
from fitloom.ml.blocks import Block, RowBlocks, squared_distances
from fitloom.ml.kmeans import nearest_centre

_MEMBER_BATCH_SIZE = 512


def compute_silhouette_scores(
    df: DataFrame,
    features_col: str,
    key_cols: Sequence[str],
    centre_sets: Sequence[np.ndarray],
    sample_size: int | Sequence[int] = 2000,
    seed: int = SEED,
) -> list[float]:
    """Return one silhouette score per set of centres. Rows are assigned to the nearest centre, and singletons score 0.

    `sample_size` is per cluster, given as a single value or one per set. The samples overlap heavily across sets, and
    the distance to each sampled row is computed only once.
    """
    sample_sizes = np.broadcast_to(sample_size, len(centre_sets))
    input_df = df.select(
        col(features_col).alias("features"),
        hash_uniform(key_cols, seed, "silhouette").alias("chance"),
    )
    with RowBlocks.kept(input_df) as blocks:
        cluster_stats = blocks.sum(_compute_cluster_stats, centre_sets)
        block_samples = blocks.sum(
            _sample_cluster_members, centre_sets, cluster_stats, sample_sizes
        )
        sample = tuple(map(np.concatenate, zip(*block_samples)))
        count, totals = blocks.sum(
            _sum_silhouette_scores,
            centre_sets,
            [sizes for sizes, _ in cluster_stats],
            sample,
        )
    return (totals / count).tolist()


def _compute_cluster_stats(centre_sets: Sequence[np.ndarray], block: Block) -> tuple:
    """For each clustering, return the cluster sizes and the summed distances from members to their centre."""
    stats = []
    for centres in centre_sets:
        cluster, distance = nearest_centre(centres, block["features"]).values()
        stats.append(
            (
                np.bincount(cluster, minlength=len(centres)),
                np.bincount(cluster, distance, len(centres)),
            )
        )
    return tuple(stats)


def _sample_cluster_members(
    centre_sets: Sequence[np.ndarray],
    masses: tuple,
    sample_sizes: np.ndarray,
    block: Block,
) -> list:
    """Return the rows sampled for any clustering, with their cluster and weight in each (weight 0 if not sampled).

    A cluster's inclusion probabilities sum to at most twice the sample size.
    """
    clusters, weights = [], []
    for centres, (sizes, distance_sums), sample_size in zip(
        centre_sets, masses, sample_sizes
    ):
        cluster, distance = nearest_centre(centres, block["features"]).values()
        importance = np.maximum(
            1 / sizes[cluster],
            distance / np.maximum(distance_sums[cluster], np.finfo(float).tiny),
        )
        probabilities = np.minimum(sample_size * importance, 1)
        clusters.append(cluster)
        weights.append((block["chance"] < probabilities) / probabilities)
    is_sampled = np.any(weights, axis=0)
    return [
        (
            block["features"][is_sampled],
            np.transpose(clusters)[is_sampled],
            np.transpose(weights)[is_sampled],
        )
    ]


def _compute_mean_distances(
    points: np.ndarray, sample: tuple, num_clusters: Sequence[int]
) -> list[np.ndarray]:
    """For each clustering, estimate the mean distance from every point (row) to every cluster (column)."""
    members, clusters, weights = sample
    offsets = np.cumsum([0, *num_clusters])
    columns = clusters + offsets[:-1]
    totals = np.zeros((len(points), offsets[-1]))
    for start in range(0, len(members), _MEMBER_BATCH_SIZE):
        batch = slice(start, start + _MEMBER_BATCH_SIZE)
        sq_distances = squared_distances(points, members[batch])
        membership = np.zeros(
            (sq_distances.shape[1], offsets[-1]),
            np.result_type(sq_distances, np.float32),
        )
        np.put_along_axis(membership, columns[batch], weights[batch], axis=1)
        totals += np.sqrt(sq_distances) @ membership
    weight_sums = np.bincount(columns.ravel(), weights.ravel(), offsets[-1])
    return np.split(totals / np.maximum(weight_sums, 1), offsets[1:-1], axis=1)


def _sum_silhouette_scores(
    centre_sets: Sequence[np.ndarray],
    all_sizes: Sequence[np.ndarray],
    sample: tuple,
    block: Block,
) -> tuple[int, np.ndarray]:
    points = block["features"]
    row_indices = np.arange(len(points))
    all_means = _compute_mean_distances(
        points, sample, [len(centres) for centres in centre_sets]
    )
    totals = []
    for centres, sizes, means in zip(centre_sets, all_sizes, all_means):
        cluster = nearest_centre(centres, points)["cluster"]
        intra_dist = (
            means[row_indices, cluster]
            * sizes[cluster]
            / np.maximum(sizes[cluster] - 1, 1)
        )
        means[row_indices, cluster] = means[:, sizes == 0] = np.inf
        inter_dist = means.min(axis=1)
        is_valid = (sizes[cluster] > 1) & np.isfinite(inter_dist) & (inter_dist > 0)
        totals.append(
            np.sum(
                (inter_dist - intra_dist)[is_valid]
                / np.maximum(inter_dist, intra_dist)[is_valid]
            )
        )
    return len(points), np.array(totals)
