"""Sampling, train/test splits and cross-validation folds for meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.clock import hours_since
from fitloom.functions.hashing import SEED
from fitloom.operators.splits import TimeFolds, sample_fraction, stratified_split
from fitloom.plans.energy.conventions import EPOCH
from fitloom.sources.tables import read_table


def split_readings_by_building(
    spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Hold out an exact fraction of the readings as a test set, stratified by building."""
    readings = read_table(spark, data_dir, "meter_readings").select(
        "reading_id", "building_id"
    )
    return stratified_split(
        readings, ["reading_id"], "building_id", test_fraction, seed
    )


def sample_readings(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Randomly sample an exact fraction of the readings without replacement."""
    readings = read_table(spark, data_dir, "meter_readings")
    return sample_fraction(readings, ["reading_id"], fraction, seed).select(
        "draw_no", *readings.columns
    )


def blocked_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build six blocked time-series cross-validation folds, with a gap between training and validation data."""
    readings = read_table(spark, data_dir, "meter_readings")
    fold_assignments = TimeFolds().assign(
        readings, [hours_since("ts", EPOCH), "reading_id"]
    )
    return fold_assignments.select(
        "reading_id", "block", "validate_fold", "train_folds"
    )
