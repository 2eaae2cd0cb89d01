"""Input table schemas and readers that validate against them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fitloom.sources.folders import get_path_fingerprint

WEATHER_MEASURES = (
    "air_temperature",
    "dew_temperature",
    "cloud_coverage",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
    "precip_depth_1_hr",
)
DISTRICT_INPUTS = (
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
)
LIFTS = ("best3_squat_kg", "best3_bench_kg", "best3_deadlift_kg")
TUMOUR_STEMS = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
TUMOUR_MEASURES = tuple(
    f"{stem}_{statistic}"
    for statistic in ("mean", "se", "worst")
    for stem in TUMOUR_STEMS
)


def double_fields_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares `names` as double columns."""
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "meter_readings": "reading_id bigint, building_id bigint, meter tinyint, ts timestamp_ntz, meter_reading double",
    "meter_requests": "row_id bigint, building_id bigint, meter tinyint, ts timestamp_ntz",
    "buildings": (
        "building_id bigint, site_id bigint, primary_use string, square_feet int, year_built double, floor_count double"
    ),
    "weather": f"site_id bigint, ts timestamp_ntz, {double_fields_ddl(WEATHER_MEASURES)}",
    "districts": f"district_id bigint, {double_fields_ddl(DISTRICT_INPUTS)}, median_house_value double, ocean_proximity string",
    "lift_results": (
        f"result_id bigint, sex string, equipment string, tested string, {double_fields_ddl(['age', 'bodyweight_kg', *LIFTS])}"
    ),
    "tumours": f"sample_id bigint, diagnosis string, {double_fields_ddl(TUMOUR_MEASURES)}",
    "digit_images": "image_id bigint, pixels array<float>, label string",
    "episode_steps": (
        "episode_id bigint, step int, env string, state array<double>, state_id bigint, action int, reward double, "
        "next_state array<double>, next_state_id bigint, done boolean, logged_at timestamp_ntz"
    ),
    "transitions": "state_id bigint, action int, next_state_id bigint, prob double, reward double",
    "prediction_log": (
        "prediction_id bigint, example_id bigint, task string, model string, logged_at timestamp_ntz, "
        "actual double, score double, class_scores array<double>"
    ),
    "raw_files": "file_id bigint, folder string, file_name string, content binary",
}

# For each declared type, the narrower types that a stored table may use instead.
_NARROWER_TYPES = {
    "smallint": {"tinyint"},
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


class SchemaError(ValueError):
    """Raised when a table lacks the columns, types or unique key that a job requires."""


def enforce_schema(df: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Select the columns in `schema` and upcast narrower numeric types. Raise SchemaError on any other mismatch."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) not in {dtype, *_NARROWER_TYPES.get(dtype, ())}
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *[
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in expected_types.items()
        ]
    )


def require_unique_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise SchemaError on duplicate keys, which would multiply rows in a join."""
    duplicate_key = (
        df.groupBy(*key).count().filter(col("count") > 1).select(*key).first()
    )
    if duplicate_key is not None:
        raise SchemaError(
            f"{table_name}: {duplicate_key.asDict()} occurs more than once"
        )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def compute_source_fingerprint(
    spark: SparkSession, data_dir: str, names: Sequence[str], **settings: object
) -> str:
    """Hash the source tables' file metadata and the job settings into a fingerprint for detecting stale outputs."""
    payload = [
        get_path_fingerprint(spark, table_path(data_dir, name)) for name in names
    ], sorted(settings.items())
    return hashlib.sha256(repr(payload).encode()).hexdigest()[:16]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or directory, and validate it against its declared schema."""
    return enforce_schema(
        spark.read.parquet(table_path(data_dir, name)), SCHEMAS[name], name
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
