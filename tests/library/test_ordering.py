import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, timestamp_micros, when

from fitloom.operators import ordering
from fitloom.operators.ordering import (
    BUCKET_COLUMN,
    block_number,
    slice_rows,
    top_k,
    with_position,
    with_running_totals,
    with_range_buckets,
    with_table_and_group_positions,
)
from tests.comparison import assert_same_rows, values


@pytest.fixture
def skewed(table):
    """Return a DataFrame with about half its rows in one group and many tied or special sort values."""
    rng = np.random.default_rng(0)
    groups = rng.choice(np.array(["hot"] * 4 + ["a", "", "𝒳", None]), 3000)
    levels = rng.choice(
        np.array([0.0, -0.0, 1.5, math.nan, math.inf, -math.inf, None]), 3000
    )
    return table(
        "id bigint, group string, level double", zip(range(3000), groups, levels)
    )


@pytest.mark.parametrize("by", [[], ["group"], ["id"]])
def test_running_totals_match_window_function(skewed, by):
    amount = when(col("id") % 5 > 0, col("id"))
    window = Window.partitionBy(*by)
    amount_or_zero = coalesce(amount, lit(0))
    expected_df = skewed.withColumns(
        {
            "sum": F.sum(amount_or_zero).over(window.orderBy("level", "id")),
            "sum_total": F.sum(amount_or_zero).over(window),
        }
    )
    assert_same_rows(
        with_running_totals(skewed, ["level", "id"], {"sum": amount}, by).toArrow(),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize("count", [1, 10**7])
def test_incorrect_row_count_does_not_change_positions(skewed, count):
    assert with_position(skewed, ["id"], count=count).filter("pos = id").count() == 3000


def test_table_and_group_positions_match_window_functions_with_one_shuffle(skewed):
    expected_df = skewed
    for prefix, window in [
        ("", Window.partitionBy()),
        ("group_", Window.partitionBy("group")),
    ]:
        position = row_number().over(window.orderBy("level", "id")).cast("bigint") - 1
        expected_df = expected_df.withColumns(
            {f"{prefix}pos": position, f"{prefix}size": F.count("*").over(window)}
        )
    indexed_df = with_table_and_group_positions(skewed, ["level", "id"], ["group"])
    assert (
        indexed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == 1
    )
    assert_same_rows(indexed_df.toArrow(), expected_df.toArrow())


def test_skewed_group_with_ties_is_distributed_across_buckets(skewed):
    sizes = values(
        with_range_buckets(skewed, ["group", "level", "id"])
        .groupBy(BUCKET_COLUMN)
        .count(),
        "count",
    )
    assert len(sizes) == 32 and max(sizes) < 3 * 3000 / 32


def test_positions_with_thousands_of_buckets_and_microsecond_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 10)
    df = spark.range(40_000).withColumn("time", timestamp_micros(col("id")))
    indexed_df = with_position(df, ["time", -col("id")])
    assert indexed_df.filter("pos = id").count() == 40_000


@pytest.mark.parametrize("count", [0, 1, 3])
def test_positions_in_empty_and_small_tables(spark, count):
    indexed_df = with_position(spark.range(count), [-col("id")], size="size")
    assert sorted(map(tuple, indexed_df.collect())) == [
        (row_id, count - 1 - row_id, count) for row_id in range(count)
    ]


def test_block_sizes_differ_by_at_most_one_with_largest_first(table):
    sizes = [1, 5, 12, 26]
    df = table(
        "size bigint, pos bigint",
        [(size, pos) for size in sizes for pos in range(size)],
    )
    expected = [
        block
        for size in sizes
        for block, positions in enumerate(np.array_split(range(size), 12))
        for _ in positions
    ]
    assert [
        row[0] for row in df.select(block_number("pos", "size", 12)).collect()
    ] == expected


@pytest.mark.parametrize(("start", "stop"), [(2, 5), (-3, None), (0, -8)])
def test_slice_rows_matches_list_slicing(spark, start, stop):
    assert (
        values(slice_rows(spark.range(10), ["id"], start, stop), "id")
        == list(range(10))[start:stop]
    )


@pytest.mark.parametrize(("k", "by"), [(3, ["group"]), (3, []), (1200, ["group"])])
def test_top_k_matches_window_function(skewed, k, by):
    rank = row_number().over(Window.partitionBy(*by).orderBy("level", "id"))
    expected_df = skewed.withColumn("place", rank).filter(col("place") <= k)
    assert_same_rows(
        top_k(skewed, ["level", "id"], k, by).toArrow(), expected_df.toArrow()
    )


def test_small_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = (
        top_k(skewed, ["id"], 3, ["group"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "3, Partial" in plan
