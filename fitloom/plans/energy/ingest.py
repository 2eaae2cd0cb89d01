"""Ingest the raw CSV exports into compact, typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.narrowing import downcast_by_range
from fitloom.runtime import cached, parallel_map, create_small_dataframe
from fitloom.sources.csv_files import read_csv
from fitloom.sources.folders import size_in_bytes
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import SCHEMAS

EXPORT_TABLES = ("meter_readings", "meter_requests", "buildings", "weather")


def compact_energy_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each `<data_dir>/<table>.csv` to Parquet, downcasting numeric columns to the smallest type that fits.

    Writes the four tables and `sizes`, and returns the type chosen for each numeric column.
    """
    out = OutputFolder(spark, output_dir)

    def compact_table(table_name: str) -> tuple[list[tuple], tuple]:
        csv_path = f"{data_dir}/{table_name}.csv"
        # Only string columns can contain line breaks. The large exports have none, so their files stay splittable.
        with cached(
            read_csv(
                spark,
                csv_path,
                SCHEMAS[table_name],
                multiLine="string" in SCHEMAS[table_name],
            )
        ) as df:
            downcast = downcast_by_range(df)
            parquet_path = out.publish(table_name, downcast.rows.write.parquet)
        sizes = (
            table_name,
            size_in_bytes(spark, csv_path),
            size_in_bytes(spark, parquet_path),
        )
        return [(table_name, *choice) for choice in downcast.choices], sizes

    type_choices, sizes = zip(*parallel_map(spark, compact_table, EXPORT_TABLES))
    out.write_table(
        "sizes",
        create_small_dataframe(
            spark, sizes, "table_name string, bytes_before bigint, bytes_after bigint"
        ),
    )
    return create_small_dataframe(
        spark,
        [choice for table_choices in type_choices for choice in table_choices],
        "table_name string, column_name string, row_count bigint, missing_count bigint, "
        "min_value double, max_value double, stored_type string",
    )
