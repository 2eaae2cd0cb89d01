"""Corpus table schemas and helpers for adding result columns to documents with arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fitloom.operators.joins import lookup_join
from fitloom.sources.tables import enforce_schema, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id string, text string",
    "labels": "doc_id bigint, toxic bigint",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` and enforce its declared schema. Item ids of any type are cast to string."""
    df = spark.read.parquet(table_path(data_dir, name))
    if "item_id" in df.columns:
        df = df.withColumn("item_id", col("item_id").cast("string"))
    return enforce_schema(df, SCHEMAS[name], name)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column. Spark evaluates the struct only once."""
    return docs.withColumns(
        {
            name: struct_col[name]
            for name in docs.select(struct_col).schema[0].dataType.names
        }
    )


def join_lookup(
    docs: DataFrame, join_key: Column, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a lookup table that is unique on `key`. Its other columns overwrite document columns of the same name."""
    packed_df = docs.select(join_key.alias("key"), struct("*").alias("doc"))
    return unpack_doc_struct(
        lookup_join(packed_df, lookup_df, ["key"], how).drop("key")
    )


def unpack_doc_struct(packed_df: DataFrame) -> DataFrame:
    """Flatten the `doc` struct that wraps rows to avoid column name collisions. Top-level columns take precedence."""
    added_cols = [name for name in packed_df.columns if name != "doc"]
    doc_cols = [
        name
        for name in packed_df.schema["doc"].dataType.names
        if name.lower() not in added_cols
    ]
    return packed_df.select(
        *[col("doc")[name].alias(name) for name in doc_cols], *added_cols
    )
