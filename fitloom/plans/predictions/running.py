"""Batch and streaming metrics aggregated over the prediction log.

The streaming jobs do not deduplicate their input, so their state is limited to a few running totals per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.operators import metrics
from fitloom.plans.predictions.log import (
    BY_MODEL,
    is_labelled_binary,
    is_labelled_regression,
    read_predictions,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import stream_table
from fitloom.streaming.batches import publish_running_aggregate
from fitloom.streaming.metrics import running_huber, running_precision


def regression_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regression models by squared, logarithmic and Huber error."""
    predictions_df = read_predictions(
        spark, data_dir, is_labelled_regression(), "model", "actual", "score"
    )
    return metrics.regression_errors(predictions_df, "actual", "score", BY_MODEL)


def stream_running_precision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute each binary classifier's running precision over a stream of predictions.

    Publishes `running_precision` after every micro-batch.
    """
    stream_df = stream_table(spark, data_dir, "prediction_log", files_per_batch).filter(
        is_labelled_binary()
    )
    totals_df = running_precision(
        stream_df, col("actual") == 1, col("score") > 0, BY_MODEL
    )
    return publish_running_aggregate(
        totals_df, OutputFolder(spark, output_dir), "running_precision"
    )


def stream_running_huber(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = 1.0,
) -> DataFrame:
    """Compute each regression model's running mean Huber loss over a stream of predictions.

    Publishes `running_huber` after every micro-batch.
    """
    stream_df = stream_table(spark, data_dir, "prediction_log", files_per_batch).filter(
        is_labelled_regression()
    )
    totals_df = running_huber(
        stream_df, col("score") - col("actual"), BY_MODEL, threshold
    )
    return publish_running_aggregate(
        totals_df, OutputFolder(spark, output_dir), "running_huber"
    )
