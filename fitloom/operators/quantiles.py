"""Exact and approximate quantiles. Unlike `F.percentile`, the exact versions never collect a column into one task.

Exact quantiles ignore non-finite values and interpolate linearly at position p * (n - 1).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    when,
)

from fitloom.functions.arrays import array_literal
from fitloom.functions.numeric import is_finite
from fitloom.operators.ordering import with_running_totals
from fitloom.runtime import checkpoint

SORT_LIMIT = 100_000
_ACCURACY = 2_000
_GRID_STEPS = 1_000
# With more groups than this, Spark would fall back to sort-based aggregation instead of keeping one sketch per group.
_SKETCHES_PER_PASS = 120


class _ValueRange(NamedTuple):
    """A column's values in the open interval (`low`, `high`)."""

    column: int
    low: float = -math.inf
    high: float = math.inf


class _RankQuery(NamedTuple):
    stretch: _ValueRange
    rank: int


class _Bracket(NamedTuple):
    """A value range with two of its values, `first` and `last`, that bound a target rank.

    `sortable` is true if the values between them are few enough to collect and sort on the driver.
    """

    column: int
    low: float
    high: float
    first: float
    last: float
    sortable: bool


def compute_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    sort_limit: int = SORT_LIMIT,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles per column without a full shuffle. Quantiles are None if a column has no finite values.

    A sketch brackets each target rank to within about 0.5% of the rows. A second pass counts the values below
    the bracket and collects those inside it. Brackets that may exceed `sort_limit` values are narrowed further first.
    """
    values_df = df.select(array(*columns).cast("array<double>").alias("values"))
    sketches = _compute_sketches(
        values_df, [_ValueRange(column_index) for column_index in range(len(columns))]
    )
    positions_by_range = {
        value_range: [p * (sketch.size - 1) for p in probabilities]
        for value_range, sketch in sketches.items()
    }
    query_sketches = {
        _RankQuery(value_range, rank): sketches[value_range]
        for value_range, positions in positions_by_range.items()
        for pos in positions
        for rank in (math.floor(pos), math.ceil(pos))
    }
    resolved = _resolve_rank_queries(values_df, query_sketches, sort_limit)

    def interpolate(value_range: _ValueRange, pos: float) -> float:
        low = resolved[_RankQuery(value_range, math.floor(pos))]
        high = resolved[_RankQuery(value_range, math.ceil(pos))]
        return low + (high - low) * (pos % 1)

    quantiles = {
        columns[value_range.column]: [
            interpolate(value_range, pos) for pos in positions
        ]
        for value_range, positions in positions_by_range.items()
    }
    return {name: quantiles.get(name, [None] * len(probabilities)) for name in columns}


def compute_column_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    return {
        name: median
        for name, (median,) in compute_column_quantiles(df, columns, [0.5]).items()
    }


def _resolve_rank_queries(
    values_df: DataFrame, sketches: Mapping[_RankQuery, Row], sort_limit: int
) -> dict[_RankQuery, float]:
    brackets = {
        query: _bracket_rank(query, sketch, sort_limit)
        for query, sketch in sketches.items()
    }
    bracket_counts = _count_bracket_values(
        values_df, list(dict.fromkeys(brackets.values()))
    )
    resolved, subqueries = {}, {}
    for query, bracket in brackets.items():
        values, counts = bracket_counts[bracket]
        index = np.searchsorted(counts.cumsum(), query.rank, side="right")
        if bracket.sortable or values[index] in (bracket.first, bracket.last):
            resolved[query] = float(values[index])
        else:
            value_range = _ValueRange(bracket.column, bracket.first, bracket.last)
            subqueries[query] = _RankQuery(
                value_range, query.rank - int(counts[:index].sum())
            )
    if subqueries:
        range_sketches = _compute_sketches(
            values_df, list({query.stretch for query in subqueries.values()})
        )
        subquery_results = _resolve_rank_queries(
            values_df,
            {query: range_sketches[query.stretch] for query in subqueries.values()},
            sort_limit,
        )
        resolved |= {
            query: subquery_results[subquery] for query, subquery in subqueries.items()
        }
    return resolved


def _bracket_rank(query: _RankQuery, sketch: Row, sort_limit: int) -> _Bracket:
    margin = 2 * sketch.size / _ACCURACY + 2
    first_index = max(math.floor((query.rank - margin) / sketch.size * _GRID_STEPS), 0)
    last_index = min(
        math.ceil((query.rank + margin) / sketch.size * _GRID_STEPS), _GRID_STEPS
    )
    max_bracket_size = 4 * margin + 2 * sketch.size / _GRID_STEPS
    return _Bracket(
        *query.stretch,
        sketch.grid[first_index],
        sketch.grid[last_index],
        max_bracket_size <= sort_limit,
    )


def _compute_sketches(
    values_df: DataFrame, value_ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, Row]:
    """Return the value count (`size`) and a fine `grid` of approximate quantiles for each non-empty range."""
    probabilities = array_literal(
        [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]
    )
    agg_exprs = count("*").alias("size"), percentile_approx(
        "value", probabilities, _ACCURACY
    ).alias("grid")
    sketches = {}
    for start in range(0, len(value_ranges), _SKETCHES_PER_PASS):
        batch = value_ranges[start : start + _SKETCHES_PER_PASS]
        sketches_df = (
            _filter_to_ranges(values_df, batch).groupBy("number").agg(*agg_exprs)
        )
        sketches |= {batch[row.number]: row for row in sketches_df.collect()}
    return sketches


def _count_bracket_values(
    values_df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, tuple[np.ndarray, np.ndarray]]:
    """Return the sorted distinct values and their counts per bracket, clipping values to the bracket's endpoints.

    If a bracket is not sortable, all values strictly inside it are counted under their minimum.
    """
    clipped_value = least(greatest("value", "first"), "last")
    is_counted_separately = (
        col("sortable")
        | (clipped_value == col("first"))
        | (clipped_value == col("last"))
    )
    grouped = _filter_to_ranges(values_df, brackets).groupBy(
        "number", when(is_counted_separately, clipped_value)
    )
    arrow_table = (
        grouped.agg(F.min(clipped_value).alias("level"), count("*").alias("rows"))
        .toArrow()
        .sort_by("level")
    )
    bracket_ids, values, counts = (
        arrow_table[name].to_numpy() for name in ("number", "level", "rows")
    )
    return {
        bracket: (values[bracket_ids == i], counts[bracket_ids == i])
        for i, bracket in enumerate(brackets)
    }


def _filter_to_ranges(
    values_df: DataFrame, value_ranges: Sequence[_ValueRange | _Bracket]
) -> DataFrame:
    """Return one row per range and `value` within it, with the range's fields and its index as `number`."""
    range_schema = "number int, column int, low double, high double, first double, last double, sortable boolean"
    range_records = [
        {"number": i, **value_range._asdict()}
        for i, value_range in enumerate(value_ranges)
    ]
    exploded_df = values_df.select(
        "values", inline(array_literal(range_records, f"array<struct<{range_schema}>>"))
    )
    return exploded_df.withColumn("value", expr("values[column]")).filter(
        "value > low AND value < high"
    )


def compute_group_quantiles(
    df: DataFrame, value_col: str, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute exact quantiles for any number of groups of any size: one row per group, one column per probability."""
    counts_df = checkpoint(
        df.filter(is_finite(value_col)).groupBy(*by, value_col).count()
    )
    cumulative_df = with_running_totals(
        counts_df, [value_col], {"seen": col("count")}, by
    )

    def quantile(probability: float) -> Column:
        pos = probability * (col("seen_total") - 1)
        low, high = (
            F.min(when(col("seen") > rank, col(value_col).cast("double")))
            for rank in (floor(pos), ceil(pos))
        )
        return low + (high - low) * F.max(pos % 1)

    return cumulative_df.groupBy(*by).agg(
        *[
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ]
    )


def approximate_percentiles(
    df: DataFrame,
    value_col: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return (pct, value_count, estimate) rows per group in a single pass. Rank error is at most n / `accuracy`."""
    estimates_df = (
        df.filter(is_finite(value_col))
        .groupBy(*by)
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                value_col, [percent / 100 for percent in percents], accuracy
            ).alias("estimate"),
        )
    )
    pairs = inline(arrays_zip(lit(list(percents)).alias("pct"), "estimate"))
    return estimates_df.select(*by, "value_count", pairs).select(
        *by, "pct", "value_count", "estimate"
    )
