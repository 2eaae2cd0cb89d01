"""Prepare training sequences by ordering, mapping, repeating and batching rows.

A sequence is a DataFrame with a contiguous, zero-based index column `pos`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from fitloom.functions.numeric import integer_divide
from fitloom.operators.ordering import with_position


def build_sequence(
    df: DataFrame,
    order: Sequence[str],
    values: Mapping[str, Column],
    keep: Column | None = None,
    epochs: int = 1,
) -> DataFrame:
    """Filter rows by `keep`, index them by `order`, select `values` and repeat the full sequence `epochs` times.

    `values` and `keep` are caller-supplied expressions and may be pandas UDFs.
    """
    filtered_df = df if keep is None else df.where(keep)
    indexed_df = with_position(filtered_df, order, position="_pos", size="_size")
    mapped_df = indexed_df.select(
        "_pos", "_size", *[value.alias(name) for name, value in values.items()]
    )
    repeated_df = mapped_df.select(
        "*", posexplode(array_repeat(lit(0), epochs)).alias("_epoch", "_unused")
    )
    return repeated_df.select(
        (col("_epoch") * col("_size") + col("_pos")).alias("pos"), *values
    )


def pack_batches(sequence_df: DataFrame, batch_size: int) -> DataFrame:
    """Pack every `batch_size` consecutive rows into `batch_no` and an array per column. Keeps a partial last batch."""
    value_columns = [name for name in sequence_df.columns if name != "pos"]
    return (
        sequence_df.groupBy(integer_divide("pos", batch_size).alias("batch_no"))
        .agg(sort_array(collect_list(struct("pos", *value_columns))).alias("_rows"))
        .select("batch_no", *[col("_rows")[name].alias(name) for name in value_columns])
    )


def unpack_batches(batches_df: DataFrame, batch_size: int) -> DataFrame:
    """Explode batches back into a sequence. This is the inverse of `pack_batches`."""
    value_columns = [name for name in batches_df.columns if name != "batch_no"]
    exploded_df = batches_df.select(
        "batch_no", posexplode(arrays_zip(*value_columns)).alias("_slot", "_row")
    )
    return exploded_df.select(
        (col("batch_no") * batch_size + col("_slot")).alias("pos"), "_row.*"
    )
