"""Row positions and running totals over a whole table or over groups of any size.

A standard window processes each group in a single task. These functions first split the rows into range
buckets of roughly equal size, so a large group is distributed across many tasks. Windows run within each
bucket, and the results are offset by the totals of the preceding buckets.

These functions scan their input several times. Checkpoint any input that is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from fitloom.functions.numeric import ColumnLike, all_of, as_column, integer_divide
from fitloom.operators.joins import lookup_join
from fitloom.runtime import checkpoint, get_shuffle_partitions

BUCKET_COLUMN = "_slice"

ROWS_PER_SLICE = 1_000_000
_MIN_ROWS_PER_BUCKET = 1_000
_BUCKETS_PER_TASK = 8
_MIN_BUCKETS = 2**5
_MAX_BUCKETS = 2**17
_SAMPLES_PER_BUCKET = 16


def with_range_buckets(
    rows: DataFrame, order: Sequence[ColumnLike], count: int | None = None
) -> DataFrame:
    """Add each row's range bucket ID, based on an ascending sort by `order`.

    Bucket boundaries are sampled once and embedded in the plan as literals, so assignment is deterministic across
    task retries. Passing an estimated row `count` skips the counting pass. An unrepresentative sample or an
    inaccurate count can skew bucket sizes, but never affects correctness.
    """
    keyed_df = rows.withColumn(
        "_key", struct(*[as_column(key).alias(f"k{i}") for i, key in enumerate(order)])
    )
    count = rows.count() if count is None else count
    # Buckets are hash-partitioned, so each task needs several to balance the load.
    buckets_for_balance = min(
        _BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession),
        count / _MIN_ROWS_PER_BUCKET,
    )
    depth = math.ceil(
        math.log2(
            min(
                max(count / ROWS_PER_SLICE, buckets_for_balance, _MIN_BUCKETS),
                _MAX_BUCKETS,
            )
        )
    )
    boundaries = _sample_bucket_boundaries(keyed_df.select("_key"), count, 2**depth)
    boundaries_type = ArrayType(keyed_df.schema["_key"].dataType)
    bucketed_df = keyed_df.withColumn(BUCKET_COLUMN, lit(0))
    # Binary search: each step splits every bucket in two. Plain projections keep the steps in whole-stage codegen.
    for stride in (2**level for level in reversed(range(depth))):
        midpoints = from_json(
            lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"), boundaries_type
        )
        in_upper_half = when(
            col("_key") >= get(midpoints, col(BUCKET_COLUMN)), 1
        ).otherwise(0)
        bucketed_df = bucketed_df.withColumn(
            BUCKET_COLUMN, 2 * col(BUCKET_COLUMN) + in_upper_half
        )
    return bucketed_df.drop("_key")


def _sample_bucket_boundaries(
    keys_df: DataFrame, count: int, num_buckets: int
) -> list[str]:
    """Return the ascending, JSON-encoded keys that split a sample into `num_buckets` equal parts."""
    sample_df = keys_df.sample(
        min(1.0, _SAMPLES_PER_BUCKET * num_buckets / max(count, 1)), seed=0
    )
    sorted_keys_df = sample_df.agg(sort_array(collect_list("_key")).alias("keys"))
    boundary_indices = sequence(lit(1), lit(num_buckets - 1))
    boundaries = transform(
        boundary_indices,
        lambda i: to_json(get("keys", (i / num_buckets * F.size("keys")).cast("int"))),
    )
    return sorted_keys_df.select(array_compact(boundaries)).first()[0]


def cross_bucket_window(by: Sequence[str]) -> WindowSpec:
    """Return a window for a table with one row per group and bucket. The bucket count bounds its partition size."""
    # The always-true key suppresses Spark's unpartitioned window warning when `by` is empty; this window is small.
    return Window.partitionBy(*by or [col(BUCKET_COLUMN) >= 0]).orderBy(BUCKET_COLUMN)


def join_bucket_carryover(
    bucketed_df: DataFrame, carryover_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join per-bucket carryover values for groups that span multiple buckets. Other rows get nulls.

    Only a bucket's first and last groups can cross its boundaries, so `carryover_df` has at most two rows per bucket.
    """
    key_aliases = {name: f"_carried_{name}" for name in (*by, BUCKET_COLUMN)}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return bucketed_df.join(
        broadcast(carryover_df.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())


def with_running_totals(
    rows: DataFrame,
    order: Sequence[ColumnLike],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame:
    """For each amount, add its inclusive running total as `<name>` and its group total as `<name>_total`.

    `order` is ascending and must be unique within each group. Negate a numeric key to sort descending.
    Pass an estimated row `count` to skip the counting pass.
    """
    amounts = {name: coalesce(amount, lit(0)) for name, amount in amounts.items()}
    bucketed_df = with_range_buckets(rows, [*by, *order], count)
    bucket_sums_df = bucketed_df.groupBy(*by, BUCKET_COLUMN).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    preceding_window = cross_bucket_window(by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_window = cross_bucket_window(by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover_df = bucket_sums_df.select(
        *by,
        BUCKET_COLUMN,
        F.count("*").over(group_window).alias("_slices"),
        *[
            F.sum(name).over(preceding_window).alias(f"_{name}_earlier")
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"_{name}_group") for name in amounts],
    ).filter(col("_slices") > 1)

    # Project sort expressions to columns first so that all sums share one window and one sort.
    sort_exprs = {
        f"_order_{i}": key for i, key in enumerate(order) if not isinstance(key, str)
    }
    sort_keys = [
        key if isinstance(key, str) else f"_order_{i}" for i, key in enumerate(order)
    ]
    bucket_window = Window.partitionBy(*by, BUCKET_COLUMN).orderBy(*sort_keys)
    running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_exprs, group_exprs = {}, {}
    for name, amount in amounts.items():
        bucket_exprs |= {
            f"_{name}_so_far": F.sum(amount).over(running_window),
            f"_{name}_whole": F.sum(amount).over(full_window),
        }
        group_exprs[name] = col(f"_{name}_so_far") + coalesce(
            f"_{name}_earlier", lit(0)
        )
        group_exprs[f"{name}_total"] = coalesce(f"_{name}_group", f"_{name}_whole")
    partial_sums_df = bucketed_df.withColumns(sort_exprs).withColumns(bucket_exprs)
    return (
        join_bucket_carryover(partial_sums_df, carryover_df, by)
        .withColumns(group_exprs)
        .select(*rows.columns, *group_exprs)
    )


def with_position(
    rows: DataFrame,
    order: Sequence[ColumnLike],
    by: Sequence[str] = (),
    position: str = "pos",
    size: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and optionally the group's row count as `size`."""
    numbered_df = with_running_totals(rows, order, {"_rows": lit(1)}, by, count)
    output_cols = {position: col("_rows") - 1} | (
        {size: col("_rows_total")} if size else {}
    )
    return numbered_df.withColumns(output_cols).drop("_rows", "_rows_total")


def with_table_and_group_positions(
    rows: DataFrame, order: Sequence[ColumnLike], by: Sequence[str]
) -> DataFrame:
    """Add `pos` and `size` for the whole table, and `group_pos` and `group_size` for the row's group.

    Both positions use the same `order`, so they share a single shuffle. Null keys form their own group.
    """
    bucketed_df = with_range_buckets(rows, order).withColumn("_group", struct(*by))
    counts_df = checkpoint(bucketed_df.groupBy("_group", BUCKET_COLUMN).count())

    def compute_offsets(keys: Sequence[str], offset_col: str, size: str) -> DataFrame:
        window = cross_bucket_window(keys)
        running_count = F.sum("count").over(window)
        total_count = F.sum("count").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        bucket_counts_df = counts_df.groupBy(*keys, BUCKET_COLUMN).agg(
            F.sum("count").alias("count")
        )
        return bucket_counts_df.select(
            *keys,
            BUCKET_COLUMN,
            (running_count - col("count")).alias(offset_col),
            total_count.alias(size),
        )

    def position_in_bucket(*keys: str) -> Column:
        return (
            row_number().over(Window.partitionBy(BUCKET_COLUMN, *keys).orderBy(*order))
            - 1
        )

    offsets_df = join_bucket_carryover(
        compute_offsets(["_group"], "_group_start", "group_size"),
        compute_offsets([], "_start", "size"),
        [],
    )
    numbered_df = bucketed_df.repartition(BUCKET_COLUMN).withColumns(
        {"pos": position_in_bucket(), "group_pos": position_in_bucket("_group")}
    )
    joined_df = lookup_join(
        numbered_df, checkpoint(offsets_df), ["_group", BUCKET_COLUMN]
    )
    positions = {
        "pos": col("pos") + col("_start"),
        "group_pos": col("group_pos") + col("_group_start"),
    }
    return joined_df.withColumns(positions).select(
        *rows.columns, "pos", "size", "group_pos", "group_size"
    )


def block_number(position: ColumnLike, size: ColumnLike, num_blocks: int) -> Column:
    """Return the zero-based block index of `position` when `size` rows form near-equal blocks, larger ones first."""
    position = as_column(position)
    size = as_column(size)
    base_size = integer_divide(size, num_blocks)
    num_larger_blocks = size % num_blocks
    return (
        when(
            position < num_larger_blocks * (base_size + 1),
            integer_divide(position, base_size + 1),
        )
        .otherwise(
            integer_divide(position - num_larger_blocks, greatest(base_size, lit(1)))
        )
        .cast("int")
    )


def slice_rows(
    rows: DataFrame,
    order: Sequence[ColumnLike],
    start: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Return the rows at positions [`start`, `stop`), with their `pos`. Negative bounds count from the end."""

    def resolve_bound(index: int) -> Column:
        return col("_size") + index if index < 0 else lit(index)

    numbered_df = with_position(rows, order, size="_size").filter(
        col("pos") >= resolve_bound(start)
    )
    return (
        numbered_df
        if stop is None
        else numbered_df.filter(col("pos") < resolve_bound(stop))
    ).drop("_size")


def top_k(
    rows: DataFrame, order: Sequence[ColumnLike], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group in ascending `order`, with their one-based rank as `place`."""
    if k >= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_position(rows, order, by, position="place").filter(
            col("place") < k
        )
        return ranked_df.withColumn("place", (col("place") + 1).cast("int"))
    # Below the threshold, Spark limits each group to k rows before the shuffle, so skewed groups are not a problem.
    if not by:
        top_df = rows.orderBy(*order).limit(k)
        return top_df.withColumn("place", row_number().over(Window.orderBy(*order)))
    return rows.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(col("place") <= k)
