"""Detect, flag, drop and fill missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nullif

from fitloom.functions.numeric import finite_or_null


def get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null. Spark would otherwise treat NaN as the largest number."""
    return df.withColumns(
        {name: finite_or_null(name) for name in get_float_columns(df)}
    )


def replace_sentinels_with_null(
    df: DataFrame, sentinels: Mapping[str, object]
) -> DataFrame:
    """Replace each given column's missing-value sentinel with null."""
    return df.withColumns(
        {name: nullif(col(name), lit(sentinel)) for name, sentinel in sentinels.items()}
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace non-finite values with null in all float columns, then drop rows with a null in any of `columns`."""
    return replace_non_finite_with_null(df).dropna(subset=list(columns))


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with the given value for each column. A value of None leaves the column unchanged."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def count_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count missing values in a single pass, returning (column_name, row_count, missing_count) rows."""
    columns = list(columns or df.columns)
    counts_df = replace_non_finite_with_null(df).agg(
        count("*").alias("_rows"),
        *[count_if(col(name).isNull()).alias(name) for name in columns],
    )
    return counts_df.unpivot("_rows", columns, "column_name", "missing_count").select(
        "column_name", col("_rows").alias("row_count"), "missing_count"
    )


def with_presence_flags(
    df: DataFrame, columns: Sequence[str], only_if_missing: bool = False
) -> DataFrame:
    """Add `had_<column>` flags (1 if non-null, otherwise 0) to record which values were missing before imputation."""
    if only_if_missing:
        columns = [
            row.column_name
            for row in count_missing(df, columns).collect()
            if row.missing_count
        ]
    return df.withColumns(
        {f"had_{name}": col(name).isNotNull().cast("tinyint") for name in columns}
    )


def find_all_null_columns(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> list[str]:
    """Return the columns that are entirely null in at least one group."""
    counts_df = df.groupBy(*group_by).agg(
        *[count(name).alias(name) for name in columns]
    )
    return [
        name
        for name, min_count in zip(columns, counts_df.agg(*map(F.min, columns)).first())
        if min_count == 0
    ]
