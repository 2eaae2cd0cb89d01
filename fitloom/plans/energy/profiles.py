"""Exploratory profiling of meter readings, buildings and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log1p, when

from fitloom.functions.clock import hour_of_day
from fitloom.functions.numeric import finite_or_null, is_finite, zero_below
from fitloom.operators.joins import anti_join, semi_join, lookup_join, union_by_name
from fitloom.operators.ordering import top_k
from fitloom.operators.profile import (
    flag_iqr_outliers,
    compute_correlation_matrix,
    estimate_kernel_densities,
)
from fitloom.operators.quantiles import approximate_percentiles
from fitloom.plans.energy.conventions import SERIES_KEY, UNKNOWN
from fitloom.plans.energy.faults import KEPT, classify_readings
from fitloom.plans.energy.weather import repair_weather
from fitloom.runtime import checkpoint, run_concurrently
from fitloom.sources.tables import WEATHER_MEASURES, read_table

_MIN_DENSITY = 1e-12


def energy_site_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log reading and temperature per site and hour of day, excluding faulty zero readings."""
    classified, weather = run_concurrently(
        spark,
        lambda: classify_readings(read_table(spark, data_dir, "meter_readings")),
        lambda: repair_weather(
            read_table(spark, data_dir, "weather"),
            measures=["air_temperature"],
            flags=False,
        ),
    )
    valid = classified.filter(
        (col("verdict") == KEPT)
        & is_finite("meter_reading")
        & (col("meter_reading") >= 0)
    )
    sites = read_table(spark, data_dir, "buildings").select("building_id", "site_id")
    # Pre-aggregate so that the weather join processes one row per site and hour instead of every reading.
    hourly = (
        lookup_join(valid, sites, ["building_id"])
        .groupBy("site_id", "hour")
        .agg(
            F.count("*").alias("readings"),
            F.sum(log1p("meter_reading")).alias("log_sum"),
        )
        .join(weather.fillna(UNKNOWN), ["site_id", "hour"], "left")
    )
    reading_count = col("readings")
    temperature = col("air_temperature")
    count_with_temperature = when(temperature.isNotNull(), reading_count)
    return (
        hourly.fillna({"site_id": UNKNOWN})
        .groupBy("site_id", hour_of_day("hour").alias("hour_of_day"))
        .agg(
            F.sum(reading_count).alias("reading_count"),
            (F.sum("log_sum") / F.sum(reading_count)).alias("mean_log_reading"),
            (F.sum(reading_count * temperature) / F.sum(count_with_temperature)).alias(
                "mean_temperature"
            ),
        )
    )


def meter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buildings with each meter type and average their mean readings."""
    readings = read_table(spark, data_dir, "meter_readings")
    means = readings.groupBy(*SERIES_KEY).agg(
        avg(finite_or_null("meter_reading")).alias("mean")
    )
    return means.groupBy("meter").agg(
        F.count("*").alias("building_count"),
        F.count("mean").alias("buildings_with_values"),
        avg("mean").alias("mean_of_means"),
    )


def building_register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each building as 'metered', 'silent' (registered, no readings) or 'unregistered' (readings only)."""
    registered = read_table(spark, data_dir, "buildings").select("building_id")
    reporting = checkpoint(
        read_table(spark, data_dir, "meter_readings").select("building_id").distinct()
    )
    by_status = {
        "metered": semi_join(registered, reporting, ["building_id"]),
        "silent": anti_join(registered, reporting, ["building_id"]),
        "unregistered": anti_join(reporting, registered, ["building_id"]),
    }
    return union_by_name(
        buildings.withColumn("status", lit(status))
        for status, buildings in by_status.items()
    )


def top_readings(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the `count` highest readings of each meter series, for inspecting peaks and faults."""
    readings = read_table(spark, data_dir, "meter_readings").filter(
        is_finite("meter_reading")
    )
    ranked = top_k(readings, [-col("meter_reading"), "reading_id"], count, SERIES_KEY)
    return ranked.select(*SERIES_KEY, "place", "reading_id", "ts", "meter_reading")


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and the 1st and 99th percentiles of readings per meter type in a single pass."""
    readings = read_table(spark, data_dir, "meter_readings")
    return approximate_percentiles(
        readings, "meter_reading", [1, 25, 50, 75, 99], by=["meter"]
    )


def building_size_outliers(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = 5.0
) -> DataFrame:
    """Compute box-plot statistics of floor area per primary use, and flag IQR outliers."""
    buildings = (
        read_table(spark, data_dir, "buildings")
        .select("building_id", "primary_use", "square_feet")
        .dropna()
    )
    return flag_iqr_outliers(buildings, "square_feet", ["primary_use"], iqr_multiplier)


def weather_site_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each weather measure at each site."""
    values = read_table(spark, data_dir, "weather").unpivot(
        "site_id", list(WEATHER_MEASURES), "measure", "value"
    )
    densities = estimate_kernel_densities(values, "value", ["site_id", "measure"])
    return densities.withColumn("density", zero_below("density", _MIN_DENSITY))


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the weather measures using pairwise-complete observations."""
    return compute_correlation_matrix(
        read_table(spark, data_dir, "weather"), WEATHER_MEASURES
    )
