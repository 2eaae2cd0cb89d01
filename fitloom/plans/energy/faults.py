"""Distinguish meter faults from plausible zero readings."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, when

from fitloom.functions.clock import hours_since
from fitloom.functions.numeric import all_of, is_positive
from fitloom.operators.joins import anti_join, lookup_join
from fitloom.operators.ordering import with_running_totals
from fitloom.operators.timeseries import apply_in_order, compute_run_lengths
from fitloom.plans.energy.conventions import (
    CHILLED_WATER,
    ELECTRICITY,
    EPOCH,
    HOT_WATER,
    SERIES_KEY,
    STEAM,
)
from fitloom.plans.energy.tables import energy_training_table
from fitloom.runtime import checkpoint, run_concurrently
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

KEPT = "kept"
BAD_ZERO = "bad_zero"
UNKNOWN_METER = "unknown_meter"
READING_ORDER = ["ts", "reading_id"]


@dataclass(frozen=True)
class ZeroReadingRules:
    """Rules for flagging zeros as faults. Zero electricity is always a fault; other meters are flagged for long runs.

    A heating shutdown is valid if the whole run lies in `summer`. A winter cooling shutdown is valid only if the
    series is zero at both ends of the year: one run contains both `january` hours and one both `december` hours.
    """

    long_run: int = 48
    summer: tuple[int, int] = (3000, 7500)
    january: tuple[int, int] = (0, 500)
    december: tuple[int, int] = (8283, 8783)


def is_zero() -> Column:
    return col("meter_reading").eqNullSafe(0.0)


def classify_readings(
    readings: DataFrame, rules: ZeroReadingRules = ZeroReadingRules()
) -> DataFrame:
    """Add `hour` and the `verdict` 'kept', 'bad_zero' or 'unknown_meter' to every reading."""
    with_hour = readings.withColumn("hour", hours_since("ts", EPOCH))
    is_seasonal = col("meter").isin(CHILLED_WATER, STEAM, HOT_WATER)
    # Gaps and islands: the running count of nonzero readings identifies each run of consecutive zeros.
    with_run_ids = with_running_totals(
        with_hour.where(is_seasonal),
        READING_ORDER,
        {"run": (~is_zero()).cast("int")},
        SERIES_KEY,
    )
    zeros = checkpoint(with_run_ids.where(is_zero()).drop("run_total"))
    classified_zeros = lookup_join(
        zeros, checkpoint(_find_faulty_runs(zeros, rules)), [*SERIES_KEY, "run"]
    ).fillna({"verdict": KEPT})

    row_level_verdict = (
        when(~is_seasonal & (col("meter") != ELECTRICITY), UNKNOWN_METER)
        .when(is_zero(), BAD_ZERO)
        .otherwise(KEPT)
    )
    return (
        with_hour.where(~(is_seasonal & is_zero()))
        .withColumn("verdict", row_level_verdict)
        .unionByName(classified_zeros.drop("run"))
    )


def _find_faulty_runs(zeros: DataFrame, rules: ZeroReadingRules) -> DataFrame:
    def contains_hours(hours: tuple[int, int]) -> Column:
        return all_of(bool_or(col("hour") == hour) for hour in hours)

    runs = zeros.groupBy(*SERIES_KEY, "run").agg(
        (count("*") >= rules.long_run).alias("is_long"),
        bool_and(col("hour").between(*rules.summer)).alias("in_summer"),
        contains_hours(rules.january).alias("in_january"),
        contains_hours(rules.december).alias("in_december"),
    )
    # A series has at most two winter runs. They share a window partition; every other run gets its own.
    in_winter = col("in_january") | col("in_december")
    winter_window = Window.partitionBy(*SERIES_KEY, when(~in_winter, col("run")))
    is_winter_shutdown = bool_or("in_january").over(winter_window) & bool_or(
        "in_december"
    ).over(winter_window)
    is_seasonal_shutdown = when(
        col("meter") == CHILLED_WATER, is_winter_shutdown
    ).otherwise(col("in_summer"))
    return (
        runs.where(col("is_long") | in_winter)
        .withColumn("may_rest", is_seasonal_shutdown)
        .where(col("is_long") & ~col("may_rest"))
        .select(*SERIES_KEY, "run", lit(BAD_ZERO).alias("verdict"))
    )


def energy_zero_cleanup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ZeroReadingRules = ZeroReadingRules(),
) -> DataFrame:
    """Find the zero readings that are meter faults, while keeping seasonal shutdowns.

    Writes `kept_readings`, `bad_zero_ids`, and for unknown meter codes `quarantined_readings` and `meter_errors`.
    """
    readings = read_table(spark, data_dir, "meter_readings")
    classified = classify_readings(readings, rules)
    quarantined = classified.where(col("verdict") == UNKNOWN_METER)
    OutputFolder(spark, output_dir).write_tables(
        kept_readings=classified.where(col("verdict") == KEPT).select(
            *readings.columns
        ),
        bad_zero_ids=classified.where(col("verdict") == BAD_ZERO).select("reading_id"),
        quarantined_readings=quarantined.select(*readings.columns),
        meter_errors=quarantined.groupBy("meter").agg(count("*").alias("row_count")),
    )
    return classified.select("reading_id", *SERIES_KEY, "hour", "verdict")


def zero_run_lengths(
    spark: SparkSession, data_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Split every meter series into alternating runs of zero and nonzero readings, and compute their lengths.

    `predicate` overrides the zero check. A predicate that depends on earlier rows can be precomputed with
    `fitloom.operators.timeseries.apply_in_order`.
    """
    readings = read_table(spark, data_dir, "meter_readings").withColumn(
        "is_zero", is_zero() if predicate is None else predicate
    )
    return compute_run_lengths(readings, SERIES_KEY, READING_ORDER, "is_zero")


def energy_clean_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: ZeroReadingRules = ZeroReadingRules(),
) -> DataFrame:
    """Return the training table without faulty zeros and unknown meters, for models that need both excluded.

    Writes `training_table` and `clean_training_table`.
    """
    out = OutputFolder(spark, output_dir)
    training_table, classified = run_concurrently(
        spark,
        lambda: energy_training_table(spark, data_dir, out.root),
        lambda: classify_readings(read_table(spark, data_dir, "meter_readings"), rules),
    )
    # Only zeros and unknown meters can be rejected, so the other wide rows skip the join to avoid a shuffle.
    is_known_valid = (
        ~is_zero() & col("meter").isin(ELECTRICITY, CHILLED_WATER, STEAM, HOT_WATER)
    ).eqNullSafe(True)
    validated = anti_join(
        training_table.where(~is_known_valid),
        classified.where(col("verdict") != KEPT),
        ["reading_id"],
    )
    return out.write_table(
        "clean_training_table",
        training_table.where(is_known_valid).unionByName(validated),
    )


def meter_reading_spikes(
    spark: SparkSession, data_dir: str, window_size: int = 24, factor: float = 100.0
) -> DataFrame:
    """Find readings above `factor` times the median of the previous `window_size` readings, suggesting a unit error.

    Only positive readings are considered, so the end of a shutdown is not flagged as a spike.
    """

    def compute_trailing_median(series: pd.DataFrame) -> pd.Series:
        return series["meter_reading"].rolling(window_size).median().shift()

    readings = read_table(spark, data_dir, "meter_readings").where(
        is_positive("meter_reading")
    )
    with_baseline = apply_in_order(
        readings,
        SERIES_KEY,
        READING_ORDER,
        compute_trailing_median,
        "usual_reading double",
        look_back=window_size,
    )
    return with_baseline.where(col("meter_reading") > factor * col("usual_reading"))
