"""Reversible dictionary encoding of strings as integers. Dictionaries are DataFrames, so cardinality is unlimited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_position
from fitloom.runtime import checkpoint

MISSING_CODE = -1


def build_dictionary(
    df: DataFrame, column: str, first_seen_by: str | None = None
) -> DataFrame:
    """Return (code, text) rows numbering distinct non-null values from 0, by code point order or first appearance."""
    grouped = df.filter(col(column).isNotNull()).groupBy(col(column).alias("text"))
    distinct_df = checkpoint(
        grouped.agg(F.min(first_seen_by or lit(0)).alias("first_seen"))
    )
    return with_position(distinct_df, ["first_seen", "text"], position="code").select(
        "code", "text"
    )


def encode(
    df: DataFrame, column: str, dictionary_df: DataFrame, output: str | None = None
) -> DataFrame:
    """Encode `column` into `output`, replacing `column` by default. Null and unknown values map to -1."""
    joined_df = lookup_join(
        df,
        dictionary_df.select(col("text").alias(column), col("code").alias("_code")),
        [column],
    )
    return joined_df.withColumn(
        output or column, coalesce("_code", lit(MISSING_CODE))
    ).drop("_code")


def decode(
    df: DataFrame, column: str, dictionary_df: DataFrame, output: str | None = None
) -> DataFrame:
    """Map integer codes back to strings. This is the inverse of `encode`."""
    joined_df = lookup_join(
        df,
        dictionary_df.select(col("code").alias(column), col("text").alias("_text")),
        [column],
    )
    return joined_df.withColumn(output or column, col("_text")).drop("_text")
