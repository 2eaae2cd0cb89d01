"""Expressions over array columns: feature vectors, images and class scores."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    ceil,
    coalesce,
    concat,
    from_json,
    lit,
    map_from_arrays,
    size,
    transform,
)

from fitloom.functions.numeric import ColumnLike, as_column


def array_literal(values: ArrayLike, data_type: str = "array<double>") -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls of `F.lit`."""
    return from_json(lit(json.dumps(values, default=np.ndarray.tolist)), data_type)


def map_literal(entries: Mapping, key_type: str, value_type: str) -> Column:
    keys = list(entries)
    values = list(entries.values())
    return map_from_arrays(
        array_literal(keys, f"array<{key_type}>"),
        array_literal(values, f"array<{value_type}>"),
    )


def is_finite_vector(values: ColumnLike, length: int) -> Column:
    """Check that the array has exactly `length` elements, all non-null and finite. Never returns null."""
    # array_contains returns true if the array has a NaN, and otherwise null if any element is null.
    is_complete = ~array_contains(values, lit(math.nan).cast("float"))
    is_bounded = (array_max(values) < math.inf) & (array_min(values) > -math.inf)
    return coalesce((size(values) == length) & is_complete & is_bounded, lit(False))


def argmax(values: ColumnLike) -> Column:
    """Return the zero-based index of the largest element. Ties resolve to the first occurrence."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def divide_elements(
    values: ColumnLike, divisor: float, element_type: str = "double"
) -> Column:
    return transform(values, lambda value: (value / divisor).cast(element_type))


def prepend_bias(values: ColumnLike, element_type: str = "double") -> Column:
    """Prepend a 1 to the array so that a linear model's first weight is its intercept."""
    return concat(array(lit(1).cast(element_type)), values)


def reshape(values: ColumnLike, width: int) -> Column:
    """Reshape a flat array into rows of `width` elements. `F.flatten` is the inverse."""
    placeholders = array_repeat(lit(0), ceil(size(values) / width).cast("int"))
    return transform(
        placeholders, lambda _, row_idx: F.slice(values, row_idx * width + 1, width)
    )


def one_hot(index: ColumnLike, length: int) -> Column:
    """One-hot encode `index` as an array of `length` elements. A null or out-of-range index yields all zeros."""
    return array(*[as_column(index).eqNullSafe(i).cast("int") for i in range(length)])


def array_sum(values: ColumnLike) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
