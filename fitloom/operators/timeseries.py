"""Time-series operators: gap filling, run-length encoding and applying custom functions in time order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from fitloom.functions.numeric import integer_divide
from fitloom.operators.cleaning import with_presence_flags
from fitloom.operators.ordering import (
    BUCKET_COLUMN,
    cross_bucket_window,
    join_bucket_carryover,
    with_position,
    with_range_buckets,
)
from fitloom.runtime import checkpoint, get_shuffle_partitions


def insert_missing_time_steps(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    grid: range | None = None,
) -> DataFrame:
    """Add a row with null `measures` for every missing integer time step. Other columns are copied from a neighbour.

    A series spans its first row to its last, or all of `grid`. The input must have one row per series and time
    step, inside the grid. Series length is then bounded by the time span, regardless of the raw row count.
    """
    series_window = Window.partitionBy(*keys).orderBy(time_col)
    row_time = col(time_col)
    start, end = (row_time, row_time) if grid is None else (lit(grid[0]), lit(grid[-1]))
    fill_bounds = {
        "_from": when(lag(time_col).over(series_window).isNull(), start).otherwise(
            row_time
        ),
        "_to": coalesce(lead(time_col).over(series_window) - 1, end),
    }
    expanded = rows.withColumns(fill_bounds).withColumn(
        "_time", explode(sequence("_from", "_to"))
    )
    observed = {name: when(col("_time") == row_time, col(name)) for name in measures}
    return expanded.withColumns({time_col: col("_time"), **observed}).select(
        *rows.columns
    )


def interpolate_gaps(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    grid: range | None = None,
) -> DataFrame:
    """Apply `insert_missing_time_steps`, then interpolate the measures linearly, using the nearest value at both ends.

    `had_<measure>` is 1 where a value was observed. A series without any value keeps its nulls.
    """
    # Find the neighbouring observations before exploding the rows. The look-ahead uses a backward frame in
    # descending order, because Spark rescans a forward frame for every row.
    series_window = Window.partitionBy(*keys)
    frames = {
        "after": series_window.orderBy(desc(time_col)).rowsBetween(
            Window.unboundedPreceding, -1
        ),
        "before": series_window.orderBy(time_col).rowsBetween(
            Window.unboundedPreceding, 0
        ),
    }
    neighbour_columns, filled_columns = {}, {}
    for name in measures:
        observed_time = when(isnotnull(name), col(time_col))
        for side, frame in frames.items():
            neighbour_columns[f"_{name}_{side}"] = last(name, ignorenulls=True).over(
                frame
            )
            neighbour_columns[f"_{name}_{side}_time"] = last(
                observed_time, ignorenulls=True
            ).over(frame)
        prev_value = col(f"_{name}_before")
        next_value = col(f"_{name}_after")
        start = col(f"_{name}_before_time")
        end = col(f"_{name}_after_time")
        interpolated = when(
            col(time_col) > start,
            prev_value
            + (next_value - prev_value) * (col(time_col) - start) / (end - start),
        )
        filled_columns[name] = coalesce(interpolated, prev_value, next_value)
    # An explicit partition count stops Spark from coalescing partitions that are small only until the gaps are filled.
    with_neighbours = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *keys
    ).withColumns(neighbour_columns)
    expanded = with_presence_flags(
        insert_missing_time_steps(with_neighbours, keys, time_col, measures, grid),
        measures,
    )
    return expanded.withColumns(filled_columns).drop(*neighbour_columns)


def compute_run_lengths(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same `value_col`, which may be any column.

    Outputs `run_no` (from 1 within the series), `row_count`, and the first and last value of the leading order
    column. Runs are computed within range buckets and then merged across bucket boundaries.
    """
    time_col = order[0]
    bucket_window = Window.partitionBy(*keys, BUCKET_COLUMN).orderBy(*order)
    is_run_start = (row_number().over(bucket_window) == 1) | ~col(value_col).eqNullSafe(
        lag(value_col).over(bucket_window)
    )
    partial_runs = checkpoint(
        with_range_buckets(rows.select(*keys, *order, value_col), [*keys, *order])
        .withColumn("_starts", is_run_start.cast("int"))
        .withColumn(
            "_piece",
            F.sum("_starts").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, BUCKET_COLUMN, "_piece", value_col)
        .agg(
            count("*").alias("_rows"),
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
        )
    )
    run_no = col("_piece") + coalesce("_runs_before", lit(0))
    return (
        join_bucket_carryover(
            partial_runs, _runs_before(partial_runs, keys, value_col), keys
        )
        .groupBy(*keys, run_no.alias("run_no"), value_col)
        .agg(
            F.sum("_rows").alias("row_count"),
            F.min("_first").alias(f"first_{time_col}"),
            F.max("_last").alias(f"last_{time_col}"),
        )
    )


def _runs_before(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the runs that ended before each bucket, omitting the first bucket of each series."""
    bucket_summaries = partial_runs.groupBy(*keys, BUCKET_COLUMN).agg(
        F.max("_piece").alias("_pieces"),
        min_by(value_col, "_piece").alias("_opens"),
        max_by(value_col, "_piece").alias("_closes"),
    )
    series_window = cross_bucket_window(keys)
    has_prev_bucket = row_number().over(series_window) > 1
    continues_run = has_prev_bucket & col("_opens").eqNullSafe(
        lag("_closes").over(series_window)
    )
    flagged = bucket_summaries.withColumns(
        {
            "_is_later": has_prev_bucket,
            "_new_runs": col("_pieces") - continues_run.cast("int"),
        }
    )
    cumulative_runs = F.sum("_new_runs").over(
        series_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    run_offsets = flagged.withColumn("_runs_before", cumulative_runs - col("_pieces"))
    return run_offsets.where("_is_later").select(*keys, BUCKET_COLUMN, "_runs_before")


def overlapping_chunks(position: Column, chunk_rows: int, look_back: int) -> Column:
    """Return a row's chunk index, plus the next index if the row is among its chunk's last `look_back` rows."""
    if not 0 <= look_back <= chunk_rows:
        raise ValueError(
            "a chunk must be at least as long as the rows it looks back on"
        )
    return sequence(
        get_chunk_index(position, chunk_rows),
        get_chunk_index(position + look_back, chunk_rows),
    )


def get_chunk_index(position: Column, chunk_rows: int) -> Column:
    return integer_divide(position - pmod(position, lit(chunk_rows)), chunk_rows)


def apply_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pd.DataFrame], pd.Series],
    output_ddl: str,
    look_back: int = 0,
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Apply a pandas function to each series to add the column declared by `output_ddl`, such as 'is_stuck boolean'.

    `func` receives consecutive rows of one series in order and returns one value per row. A long series is
    processed in chunks, each prefixed with the previous `look_back` rows as context.
    """
    output_field = StructType.fromDDL(output_ddl)[0]
    columns = rows.columns

    def process_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.sort_values("_pos", ignore_index=True)
        belongs_to_chunk = chunk["_pos"] // chunk_rows == chunk["_chunk"]
        return chunk[columns].assign(**{output_field.name: func(chunk[columns])})[
            belongs_to_chunk
        ]

    return (
        with_position(rows, order, keys, position="_pos")
        .withColumn(
            "_chunk", explode(overlapping_chunks(col("_pos"), chunk_rows, look_back))
        )
        .groupBy(*keys, "_chunk")
        .applyInPandas(process_chunk, StructType([*rows.schema, output_field]))
    )
