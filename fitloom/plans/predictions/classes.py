"""Classifier evaluation: metrics, confusion matrices, class probabilities and ensemble voting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, transform, when

from fitloom.functions.arrays import argmax
from fitloom.functions.numeric import zero_below
from fitloom.functions.scores import cross_entropy, softmax
from fitloom.operators import metrics
from fitloom.operators.voting import aggregate_votes
from fitloom.plans.predictions.log import (
    BY_MODEL,
    NUM_CLASSES,
    has_class_scores,
    has_margin,
    is_labelled_binary,
    is_labelled_multiclass,
    read_predictions,
)
from fitloom.runtime import checkpoint

_MIN_PROBABILITY = 1e-12
_MIN_LOSS = 1e-8


def _read_class_predictions(
    spark: SparkSession,
    data_dir: str,
    condition: Column,
    predicted: Column,
    *columns: str,
) -> DataFrame:
    class_columns = col("actual").cast("int").alias("actual_class"), predicted.cast(
        "int"
    ).alias("predicted_class")
    return read_predictions(
        spark, data_dir, condition, "model", *class_columns, *columns
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each multiclass model's full confusion matrix, with row-normalised rates and an errors-only view."""
    predictions_df = _read_class_predictions(
        spark, data_dir, is_labelled_multiclass(), argmax("class_scores")
    )
    return metrics.confusion_matrix(
        predictions_df, "actual_class", "predicted_class", NUM_CLASSES, BY_MODEL
    )


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F-score per classifier, plus the baseline accuracy of always predicting 0."""
    binary_df = _read_class_predictions(
        spark, data_dir, is_labelled_binary(), col("score") > 0, "task"
    )
    multiclass_df = _read_class_predictions(
        spark, data_dir, is_labelled_multiclass(), argmax("class_scores"), "task"
    )
    columns = ("actual_class", "predicted_class", ["task", "model"])
    binary_scores_df = metrics.classification_scores(
        binary_df, *columns, positive_class=1
    )
    return binary_scores_df.unionByName(
        metrics.classification_scores(multiclass_df, *columns)
    )


def error_examples(
    spark: SparkSession, data_dir: str, classes: Sequence[int] = (3, 5), count: int = 25
) -> DataFrame:
    """Select correctly classified and misclassified examples of easily confused classes for error analysis."""
    predictions_df = _read_class_predictions(
        spark, data_dir, is_labelled_multiclass(), argmax("class_scores"), "example_id"
    )
    examples_df = metrics.error_examples(
        predictions_df, classes, ["example_id", "prediction_id"], count, BY_MODEL
    )
    return examples_df.select(
        "model",
        "actual_class",
        "predicted_class",
        "place",
        "example_id",
        "prediction_id",
    )


def score_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw classifier scores to probabilities and cross-entropy losses. Numerically stable for large scores."""
    scores = when(col("task") == "binary", array(lit(0.0), "score")).otherwise(
        col("class_scores")
    )
    has_valid_scores = has_margin() | has_class_scores()
    probabilities_df = read_predictions(
        spark,
        data_dir,
        has_valid_scores,
        "task",
        "model",
        "actual",
        scores.alias("scores"),
    ).select(
        "prediction_id",
        "task",
        "model",
        transform(
            softmax("scores"), lambda value: zero_below(value, _MIN_PROBABILITY)
        ).alias("probs"),
        cross_entropy("scores", "actual").alias("loss"),
    )
    thresholded_df = checkpoint(
        probabilities_df.withColumn("loss", zero_below("loss", _MIN_LOSS))
    )
    return metrics.with_group_aggregate(
        thresholded_df, "mean_loss", avg("loss"), ["task", "model"]
    )


def ensemble_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the multiclass models' predictions for each example by hard and soft voting."""
    predictions_df = read_predictions(
        spark, data_dir, has_class_scores(), "example_id", "class_scores"
    )
    return aggregate_votes(predictions_df, "class_scores", NUM_CLASSES, ["example_id"])
