"""Reader and per-task row filters for the prediction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.arrays import is_finite_vector
from fitloom.functions.numeric import ColumnLike, is_finite
from fitloom.functions.scores import is_class
from fitloom.sources.tables import read_table

NUM_CLASSES = 10
BY_MODEL = ["model"]


def has_margin() -> Column:
    return (col("task") == "binary") & is_finite("score")


def has_class_scores() -> Column:
    return (col("task") == "multiclass") & is_finite_vector("class_scores", NUM_CLASSES)


def is_labelled_binary() -> Column:
    return has_margin() & col("actual").isin(0, 1)


def is_labelled_multiclass() -> Column:
    return has_class_scores() & is_class("actual", NUM_CLASSES)


def is_labelled_regression() -> Column:
    return (col("task") == "regression") & is_finite("actual", "score")


def read_predictions(
    spark: SparkSession, data_dir: str, condition: Column, *columns: ColumnLike
) -> DataFrame:
    """Read `prediction_id` and `columns` for the predictions matching `condition`, dropping duplicate rows."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return log_df.filter(condition).select("prediction_id", *columns).distinct()
