"""Exploratory analysis and feature preprocessing for census districts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number, when

from fitloom.functions.hashing import md5_last_byte
from fitloom.ml.features import (
    OneHotEncoderModel,
    MedianImputerModel,
    RatioFeatures,
    ScalerModel,
    feature_names,
    find_stage,
    build_tabular_pipeline,
)
from fitloom.operators.profile import compute_correlations, compute_pairwise_histograms
from fitloom.operators.splits import TRAIN, in_split, split_by_hash
from fitloom.runtime import cached, create_small_dataframe, run_concurrently
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import DISTRICT_INPUTS, read_table

TARGET = "median_house_value"
RATIOS = {
    "rooms_per_household": ("total_rooms", "households"),
    "population_per_household": ("population", "households"),
    "bedrooms_per_room": ("total_bedrooms", "total_rooms"),
}


def build_preprocessing_pipeline(excluded_ratios: Sequence[str] = ()) -> Pipeline:
    """Build a pipeline for median imputation, ratio features, scaling and one-hot encoding."""
    return build_tabular_pipeline(
        DISTRICT_INPUTS,
        ["ocean_proximity"],
        RatioFeatures(ratios=RATIOS, without=list(excluded_ratios)),
    )


def hash_split(
    spark: SparkSession, data_dir: str, test_fraction: float = 0.2
) -> DataFrame:
    """Split districts by id hash and, separately, by location hash, so assignments stay stable as the table grows."""
    location_key = col("longitude") * 1000 + col("latitude")
    place_id = when(
        (location_key >= -(2.0**63)) & (location_key < 2.0**63),
        location_key.try_cast("bigint"),
    )
    return (
        read_table(spark, data_dir, "districts")
        .withColumn("place_id", place_id)
        .select(
            "district_id",
            md5_last_byte("district_id").alias("hash_byte"),
            split_by_hash("district_id", test_fraction).alias("split"),
            "place_id",
            split_by_hash("place_id", test_fraction).alias("place_split"),
        )
    )


def housing_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw and ratio features of districts by their correlation with house value."""
    districts = RatioFeatures(ratios=RATIOS).transform(
        read_table(spark, data_dir, "districts")
    )
    correlations = compute_correlations(
        districts, [(name, TARGET) for name in (*DISTRICT_INPUTS, *RATIOS)]
    )
    window = Window.partitionBy("measure_b").orderBy(
        desc_nulls_last("correlation"), "measure_a"
    )
    return correlations.select(
        col("measure_a").alias("feature"),
        "pair_count",
        "correlation",
        row_number().over(window).alias("place"),
    )


def housing_value_map(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Compute the district count and mean house value per latitude/longitude grid cell, for a price heatmap."""
    cells = compute_pairwise_histograms(
        read_table(spark, data_dir, "districts"),
        ["latitude", "longitude"],
        bins,
        mean_of=TARGET,
    )
    return cells.select("bin_a", "bin_b", "sample_count", "mean_value").toDF(
        "latitude_bin", "longitude_bin", "district_count", "mean_value"
    )


def housing_prepared_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bedrooms_per_room: bool = True,
) -> DataFrame:
    """Fit the preprocessing pipeline on the training split, then save it, reload it and apply it to all districts.

    Saves `preparation`, and writes `feature_statistics` and `unseen_categories`.
    """
    out = OutputFolder(spark, output_dir)
    districts = read_table(spark, data_dir, "districts").withColumn(
        "split", split_by_hash("district_id")
    )
    with cached(districts.filter(in_split(TRAIN))) as train:
        model = build_preprocessing_pipeline(
            [] if bedrooms_per_room else ["bedrooms_per_room"]
        ).fit(train)
    medians = find_stage(model, MedianImputerModel).settings.medians
    scaler = find_stage(model, ScalerModel).settings
    means = dict(zip(scaler.columns, scaler.centres))
    stddevs = dict(zip(scaler.columns, scaler.spreads))
    statistics = create_small_dataframe(
        spark,
        [
            (position, name, medians.get(name), means.get(name), stddevs.get(name))
            for position, name in enumerate(feature_names(model))
        ],
        "pos int, feature string, median_value double, mean_value double, std_value double",
    )
    unseen_categories = find_stage(model, OneHotEncoderModel).unseen(districts)
    reloaded_model, _ = run_concurrently(
        spark,
        lambda: PipelineModel.load(out.save_model("preparation", model)),
        lambda: out.write_tables(
            feature_statistics=statistics, unseen_categories=unseen_categories
        ),
    )
    return reloaded_model.transform(districts).select(
        "district_id", "split", "numbers", "indicators"
    )
