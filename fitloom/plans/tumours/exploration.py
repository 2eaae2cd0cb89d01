"""Exploratory analysis of the mean features: pairwise densities, clustering and RBF features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.arrays import array_literal
from fitloom.functions.hashing import SEED
from fitloom.functions.numeric import is_finite
from fitloom.ml.blocks import training_rows
from fitloom.ml.features import Standardiser, build_tabular_pipeline
from fitloom.ml.kernels import gaussian_similarities
from fitloom.ml.kmeans import best_clusterings
from fitloom.ml.outcomes import return_empty_if_no_rows
from fitloom.ml.silhouette import compute_silhouette_scores
from fitloom.operators.profile import compute_pairwise_histograms
from fitloom.operators.splits import sample_distinct
from fitloom.plans.tumours.samples import KEY, MEAN_COLUMNS, read_diagnosed
from fitloom.runtime import create_small_dataframe
from fitloom.sources.tables import read_table


def tumour_pair_density(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute scatter matrix data: a 2D histogram for each pair of mean features, grouped by diagnosis."""
    return compute_pairwise_histograms(
        read_diagnosed(spark, data_dir), MEAN_COLUMNS, bins, by=["diagnosis"]
    )


@return_empty_if_no_rows(
    "k int, row_count bigint, centres array<array<double>>, inertia double, silhouette double"
)
def tumour_cluster_sweep(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = range(2, 9),
    starts: int = 5,
    silhouette_sample: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Compute k-means inertia and silhouette score for each k in `counts`, ignoring the diagnosis."""
    with training_rows(
        read_table(spark, data_dir, "tumours").select(*KEY, *MEAN_COLUMNS), KEY
    ) as samples:
        points = build_tabular_pipeline(MEAN_COLUMNS).fit(samples).transform(samples)
        clusterings = best_clusterings(points, "features", counts, starts, seed)
        scores = compute_silhouette_scores(
            points,
            "features",
            KEY,
            [result.centres for result in clusterings],
            silhouette_sample,
            seed,
        )
    records = [
        (k, result.sizes.sum(), result.centres.tolist(), result.inertia, score)
        for k, result, score in zip(counts, clusterings, scores)
    ]
    schema = "k int, row_count bigint, centres array<array<double>>, inertia double, silhouette double"
    return create_small_dataframe(spark, records, schema)


def rbf_features(
    spark: SparkSession,
    data_dir: str,
    landmarks: int = 50,
    gamma: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Compute Gaussian RBF similarities to sampled landmarks, so linear models can fit non-linear relationships."""
    samples = read_table(spark, data_dir, "tumours").filter(is_finite(*MEAN_COLUMNS))
    scaled = (
        Standardiser(columns=MEAN_COLUMNS, output="scaled")
        .fit(samples)
        .transform(samples)
        .select(*KEY, "scaled")
    )
    landmark_ids = sorted(
        row.sample_id
        for row in sample_distinct(samples.select(*KEY), landmarks, seed).collect()
    )
    landmark_rows = sorted(scaled.filter(col("sample_id").isin(landmark_ids)).collect())
    return scaled.withColumns(
        {
            "landmark_ids": array_literal(landmark_ids, "array<bigint>"),
            "similarities": gaussian_similarities(
                "scaled", np.array([row.scaled for row in landmark_rows]), gamma
            ),
        }
    )
