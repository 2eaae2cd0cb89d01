"""Precision-recall curves, ROC curves and probability calibration for binary classifier margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.ml.calibration import calibrated, fit_sigmoids
from fitloom.operators import curves
from fitloom.operators.joins import lookup_join
from fitloom.plans.predictions.log import BY_MODEL, is_labelled_binary, read_predictions
from fitloom.runtime import checkpoint
from fitloom.sources.outputs import OutputFolder


def _read_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    is_positive = (col("actual") == 1).alias("is_positive")
    return read_predictions(
        spark, data_dir, is_labelled_binary(), "model", is_positive, "score"
    )


def _compute_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(
        _read_margins(spark, data_dir), "is_positive", "score", BY_MODEL
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, target_precision: float = 0.9
) -> DataFrame:
    """Compute precision, recall and F-score at every threshold, and flag the one that reaches `target_precision`."""
    return curves.precision_recall_curve(
        _compute_threshold_counts(spark, data_dir), BY_MODEL, target_precision
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary classifier's true and false positive rates at every threshold."""
    return curves.roc_curve(_compute_threshold_counts(spark, data_dir), BY_MODEL)


def roc_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact area under the ROC curve for each binary classifier.

    Writes `roc_curves`.
    """
    counts_df = _compute_threshold_counts(spark, data_dir)
    OutputFolder(spark, output_dir).write_table(
        "roc_curves", curves.roc_curve(counts_df, BY_MODEL)
    )
    return curves.area_under_roc(counts_df, BY_MODEL)


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a sigmoid that maps each binary classifier's margins to calibrated probabilities (Platt scaling).

    Writes `calibrated_predictions`.
    """
    margins_df = checkpoint(_read_margins(spark, data_dir))
    sigmoids_df = fit_sigmoids(margins_df, "is_positive", "score", BY_MODEL)
    probability = calibrated("score", col("slope"), col("intercept")).alias(
        "probability"
    )
    predictions_df = lookup_join(margins_df, sigmoids_df, BY_MODEL).select(
        *margins_df.columns, probability
    )
    OutputFolder(spark, output_dir).write_table(
        "calibrated_predictions", predictions_df
    )
    return sigmoids_df
