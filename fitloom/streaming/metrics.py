"""Streaming metrics built from cumulative counts and sums, so results do not depend on micro-batch boundaries.

State is limited to a few numbers per group. The functions also work on static DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fitloom.functions.numeric import huber_loss, share


def running_precision(
    df: DataFrame, is_positive: Column, is_predicted_positive: Column, by: Sequence[str]
) -> DataFrame:
    """Compute cumulative `row_count`, true positives (`tp`), false positives (`fp`) and `precision_value` per group."""
    counts = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        count_if(is_predicted_positive & is_positive).alias("tp"),
        count_if(is_predicted_positive & ~is_positive).alias("fp"),
    )
    return counts.withColumn("precision_value", share(col("tp"), col("tp") + col("fp")))


def running_huber(
    df: DataFrame, error: Column, by: Sequence[str], threshold: float = 1.0
) -> DataFrame:
    """Compute cumulative Huber loss per group, returning `row_count`, `total_loss` and `mean_loss`."""
    loss = huber_loss(error, threshold)
    sums = df.groupBy(*by).agg(
        count("*").alias("row_count"), F.sum(loss).alias("total_loss")
    )
    return sums.withColumn("mean_loss", col("total_loss") / col("row_count"))
