"""Streaming upserts, gap filling, model fitting and scoring for individual meter series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, floor, log1p, unix_date, when

from fitloom.functions.clock import hours_since
from fitloom.functions.numeric import is_positive, invert_log_target
from fitloom.ml.linear import fit_lines_by_group
from fitloom.operators.cleaning import (
    fill_missing,
    replace_non_finite_with_null,
    find_all_null_columns,
)
from fitloom.operators.joins import lookup_join
from fitloom.operators.quantiles import compute_column_medians
from fitloom.operators.timeseries import interpolate_gaps
from fitloom.plans.energy.conventions import (
    EPOCH,
    SCORING_HOURS,
    SERIES_KEY,
    TRAINING_HOURS,
    UNKNOWN,
)
from fitloom.plans.energy.tables import Surroundings
from fitloom.runtime import cached, run_concurrently
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.batches import BatchLog, process_available_batches
from fitloom.streaming.upsert import UpsertTable

_TEMPERATURE_COLUMNS = ["air_temperature"]
_MIN_TEMPERATURE_SPAN = 0.001


def meter_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter series to hourly, fill gaps by linear interpolation and flag the observed hours.

    An all-null series is filled with the median of all readings.
    """
    readings = read_table(spark, data_dir, "meter_readings").withColumnRenamed(
        "meter_reading", "reading"
    )
    with_hour = replace_non_finite_with_null(readings).withColumn(
        "hour", hours_since("ts", EPOCH)
    )
    train_readings = with_hour.filter(
        col("hour").between(TRAINING_HOURS[0], TRAINING_HOURS[-1])
    )
    hourly = train_readings.groupBy(*SERIES_KEY, "hour").agg(
        avg("reading").alias("reading")
    )
    filled = interpolate_gaps(hourly, SERIES_KEY, "hour", ["reading"])
    if find_all_null_columns(train_readings, ["reading"], SERIES_KEY):
        filled = fill_missing(filled, compute_column_medians(readings, ["reading"]))
    return filled.withColumn("had_reading", col("had_reading") == 1)


def per_series_temperature_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression of log consumption on air temperature for each meter series.

    Writes `series_models`.
    """
    readings = read_table(spark, data_dir, "meter_readings").filter(
        is_positive("meter_reading")
    )
    enriched = Surroundings(spark, data_dir, measures=_TEMPERATURE_COLUMNS).attach(
        readings
    )
    train = enriched.filter(col("had_air_temperature") != UNKNOWN)
    models = fit_lines_by_group(
        train,
        "air_temperature",
        log1p("meter_reading"),
        SERIES_KEY,
        _MIN_TEMPERATURE_SPAN,
    )
    return OutputFolder(spark, output_dir).write_table("series_models", models)


def score_by_series(
    requests: DataFrame, surroundings: Surroundings, models: DataFrame
) -> DataFrame:
    """Score each request with the linear model for its series. `status` gives the reason for a missing prediction."""
    joined = lookup_join(
        surroundings.attach(requests),
        models.select(*SERIES_KEY, "slope", "intercept"),
        SERIES_KEY,
    )
    status = (
        when(col("intercept").isNull(), "no_model")
        .when(col("had_air_temperature") == UNKNOWN, "no_weather")
        .otherwise("scored")
    )
    log_prediction = when(
        status == "scored", col("intercept") + col("slope") * col("air_temperature")
    )
    return joined.select(
        "row_id",
        status.alias("status"),
        invert_log_target(log_prediction).alias("meter_reading"),
    )


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score a stream of meter requests with the saved series models, fitting the models first if they are missing.

    Appends to `predictions` and `unscored_arrivals`, and returns all predictions so far.
    """
    out = OutputFolder(spark, output_dir)

    def load_or_fit_models() -> DataFrame:
        if not out.has("series_models"):
            per_series_temperature_model(spark, data_dir, out.root)
        return out.read_table("series_models")

    models, surroundings = run_concurrently(
        spark,
        load_or_fit_models,
        lambda: Surroundings(spark, data_dir, SCORING_HOURS, _TEMPERATURE_COLUMNS),
    )
    predictions = BatchLog(
        out, "predictions", "row_id bigint, status string, meter_reading double"
    )
    unscored = BatchLog(out, "unscored_arrivals", "row_id bigint, status string")

    def score_batch(requests: DataFrame, batch_id: int) -> None:
        with cached(score_by_series(requests, surroundings, models)) as scored:
            predictions.append(scored, batch_id)
            unscored.append(
                scored.filter(col("status") != "scored").drop("meter_reading"), batch_id
            )

    process_available_batches(
        stream_table(spark, data_dir, "meter_requests", files_per_batch),
        out,
        "predictions",
        score_batch,
    )
    return predictions.read()


def stream_reading_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    days_per_partition: int = 14,
) -> DataFrame:
    """Upsert a stream of new, late and corrected readings into `current_readings`.

    Readings are deduplicated by meter series and timestamp, keeping the highest `reading_id`.
    """
    out = OutputFolder(spark, output_dir)
    stream = replace_non_finite_with_null(
        stream_table(spark, data_dir, "meter_readings", files_per_batch)
    )
    readings = stream.select(*SERIES_KEY, "ts", "reading_id", "meter_reading")
    partition_expr = floor(unix_date(col("ts").cast("date")) / days_per_partition)
    table = UpsertTable(
        out,
        "current_readings",
        readings.schema,
        [*SERIES_KEY, "ts"],
        "reading_id",
        partition_expr,
    )
    process_available_batches(
        readings, out, "current_readings", lambda batch, _: table.upsert(batch)
    )
    return table.read()
