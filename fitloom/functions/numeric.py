"""Scalar arithmetic that treats NaN, infinity and division by zero as missing values."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    expm1,
    expr,
    floor,
    least,
    lit,
    try_divide,
    when,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    if isinstance(value, str):
        # Use one JVM call instead of five; the overhead adds up over dozens of columns and folds.
        return expr(
            f"CASE WHEN abs({quoted(value)}) < double('inf') THEN {quoted(value)} END"
        )
    return when(F.abs(value) < math.inf, value)


def is_finite(*values: ColumnLike) -> Column:
    """Check that all values are non-null and finite. Never returns null, and supports predicate pushdown."""
    return _all_between(values, -math.inf)


def is_positive(*values: ColumnLike) -> Column:
    """Check that all values are finite and greater than zero. A plain `> 0` would accept NaN."""
    return _all_between(values, 0.0)


def _all_between(values: Iterable[ColumnLike], low: float) -> Column:
    return all_of(
        value.isNotNull() & (value > low) & (value < math.inf)
        for value in map(as_column, values)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient, or null if either operand is missing or the denominator is zero."""
    return finite_or_null(
        try_divide(finite_or_null(numerator), finite_or_null(denominator))
    )


def share(count: Column, total: Column) -> Column:
    """Return the ratio of `count` to `total`, or 0 if the total is zero."""
    return coalesce(try_divide(count, total), lit(0.0))


def clip_at_zero(value: ColumnLike) -> Column:
    """Clip negative values to zero. Unlike `greatest`, this preserves nulls."""
    return zero_below(value, 0.0)


def zero_below(value: ColumnLike, threshold: Column | float) -> Column:
    """Replace values below `threshold` with 0, for cases where tiny values are only numerical noise."""
    value = as_column(value)
    return when(value < threshold, 0.0).otherwise(value)


def invert_log_target(value: ColumnLike) -> Column:
    """Convert a prediction of ln(1 + y) back to a non-negative y."""
    return clip_at_zero(expm1(value))


def capped_bucket(value: ColumnLike, cap: int = 5) -> Column:
    """Round the value up to a bucket number of at most `cap`. Missing values are assigned to the top bucket."""
    return ceil(least(finite_or_null(value), lit(float(cap))))


def bin_index(value: ColumnLike, low: float, high: float, bins: int) -> Column:
    """Return the value's zero-based bin index among `bins` equal-width bins over [low, high].

    The last bin includes its upper bound. Missing values yield null.
    """
    value = finite_or_null(value)
    index = (
        least(floor(bins * (value - low) / (high - low)), lit(bins - 1))
        if high > low
        else lit(0)
    )
    return when(value.isNotNull(), index.cast("int"))


def integer_divide(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond 2**53."""
    return call_function("div", as_column(dividend), lit(divisor))


def huber_loss(error: Column, threshold: float = 1.0) -> Column:
    """Compute the Huber loss: half the squared error below the threshold, and linear above it."""
    abs_err = F.abs(error)
    return when(abs_err < threshold, abs_err * abs_err / 2).otherwise(
        threshold * abs_err - threshold * threshold / 2
    )
