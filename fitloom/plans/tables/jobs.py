"""Jobs that apply the same operation to multiple tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.functions.hashing import SEED
from fitloom.operators.cleaning import get_float_columns, count_missing
from fitloom.operators.joins import union_by_name
from fitloom.operators.narrowing import downcast_by_content
from fitloom.operators.profile import describe, value_counts
from fitloom.runtime import parallel_map, create_small_dataframe
from fitloom.sources.generated import make_noisy_polynomial, make_two_moons
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table


def _for_each_table(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    report_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    def build_table_report(name: str) -> DataFrame:
        return report_fn(name, read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )

    return union_by_name(parallel_map(spark, build_table_report, tables))


def describe_columns(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("districts", "lift_results", "meter_readings"),
) -> DataFrame:
    """Profile every floating-point column: missing values, mean, standard deviation, range and exact quartiles."""
    return _for_each_table(
        spark, data_dir, tables, lambda _, df: describe(df, get_float_columns(df))
    )


def category_counts(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("lift_results", "districts", "buildings"),
) -> DataFrame:
    """List the distinct values of every string column with their counts and relative frequencies."""

    def count_string_values(_: str, df: DataFrame) -> DataFrame:
        return value_counts(
            df, [name for name, dtype in df.dtypes if dtype == "string"]
        )

    return _for_each_table(spark, data_dir, tables, count_string_values)


def missing_value_report(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("meter_readings", "buildings", "weather", "tumours"),
) -> DataFrame:
    """Count the missing values in every column to identify what needs cleaning before modelling."""
    return _for_each_table(spark, data_dir, tables, lambda _, df: count_missing(df))


def narrow_tables_by_content(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = ("buildings", "lift_results", "meter_readings"),
) -> DataFrame:
    """Downcast columns based on their values and report the type chosen for each column.

    Writes each table under its own name, and `<table>_<column>_dictionary` for every string column.
    """
    out = OutputFolder(spark, output_dir)

    def downcast_table(name: str, df: DataFrame) -> DataFrame:
        downcast_result = downcast_by_content(df)
        dictionaries = {
            f"{name}_{column}_dictionary": dictionary_df
            for column, dictionary_df in downcast_result.dictionaries.items()
        }
        out.write_tables(**{name: downcast_result.rows}, **dictionaries)
        schema = "column_name string, kind string, stored_type string, min_value double, max_value double"
        return create_small_dataframe(spark, downcast_result.choices, schema)

    return _for_each_table(spark, data_dir, tables, downcast_table)


def generated_training_sets(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate noisy linear, quadratic and two-moons datasets for testing models, each the size of the districts table."""
    row_count = read_table(spark, data_dir, "districts").count()
    datasets = {
        "line": make_noisy_polynomial(spark, row_count, [4, 3], span=(0, 2), seed=seed),
        "parabola": make_noisy_polynomial(
            spark, row_count, [2, 1, 0.5], span=(-3, 3), seed=seed
        ),
        "moons": make_two_moons(spark, row_count, seed=seed),
    }
    combined_df = union_by_name(
        df.withColumn("shape", lit(shape)) for shape, df in datasets.items()
    )
    return combined_df.select("shape", "row_no", "x1", "x2", "y")
