"""Downcast columns to the smallest data type that can hold their values."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, struct, when
from pyspark.sql.types import BooleanType, IntegralType, NumericType, StringType

from fitloom.functions.numeric import finite_or_null
from fitloom.operators.encoding import build_dictionary, encode
from fitloom.runtime import checkpoint, parallel_map

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
_FLOAT_MAX = float(np.finfo(np.float32).max)


class RangeDowncast(NamedTuple):
    column_name: str
    row_count: int
    missing_count: int
    min_value: float | None
    max_value: float | None
    stored_type: str


class ContentDowncast(NamedTuple):
    column_name: str
    kind: str
    stored_type: str
    min_value: float | None
    max_value: float | None


class DowncastResult(NamedTuple):
    rows: DataFrame
    choices: list[RangeDowncast] | list[ContentDowncast]
    dictionaries: dict[str, DataFrame]


def downcast_by_range(df: DataFrame) -> DowncastResult:
    """Cast each numeric column to the smallest type whose range strictly contains its values.

    Integer columns stay integral. All other numeric columns become float or double.
    """
    numeric_cols = _get_columns_by_type(df, NumericType)
    integer_cols = _get_columns_by_type(df, IntegralType)
    downcasts = []
    for name, stats in _collect_column_stats(
        df, {name: when(~isnan(name), col(name)) for name in numeric_cols}
    ).items():
        if name in integer_cols:
            target_type = (
                _smallest_integer_type(stats.low - 1, stats.high + 1)
                if stats.present
                else "bigint"
            )
        else:
            target_type = (
                "float"
                if stats.present and -_FLOAT_MAX < stats.low and stats.high < _FLOAT_MAX
                else "double"
            )
        downcasts.append(
            RangeDowncast(
                name,
                stats.size,
                stats.size - stats.present,
                *_get_min_max(stats),
                target_type,
            )
        )
    return DowncastResult(_apply_downcasts(df, downcasts), downcasts, {})


def downcast_by_content(df: DataFrame) -> DowncastResult:
    """Cast string, boolean and numeric columns to the smallest numeric type that fits their values.

    Strings are dictionary-encoded in sorted order. Booleans and columns of only whole numbers become integers.
    """
    string_cols = _get_columns_by_type(df, StringType)
    dictionary_dfs = parallel_map(
        df.sparkSession,
        lambda name: checkpoint(build_dictionary(df, name)),
        string_cols,
    )
    dictionaries = dict(zip(string_cols, dictionary_dfs))
    encoded_df = df.withColumns(
        {
            name: col(name).cast("tinyint")
            for name in _get_columns_by_type(df, BooleanType)
        }
    )
    for name, dictionary_df in dictionaries.items():
        encoded_df = encode(encoded_df, name, dictionary_df)

    integer_cols = _get_columns_by_type(encoded_df, IntegralType)
    value_exprs = {
        name: col(name) if name in integer_cols else finite_or_null(name)
        for name in _get_columns_by_type(encoded_df, NumericType)
    }
    downcasts = []
    for name, stats in _collect_column_stats(encoded_df, value_exprs).items():
        low, high = stats.low or 0, stats.high or 0
        if name in integer_cols or (
            stats.whole == stats.size and -(2**63) <= low and high < 2**63
        ):
            kind = "coded" if name in string_cols else "integer"
            target_type = _smallest_integer_type(low, high)
        else:
            kind = "fraction"
            target_type = "float" if max(-low, high) <= _FLOAT_MAX else "double"
        downcasts.append(ContentDowncast(name, kind, target_type, *_get_min_max(stats)))
    return DowncastResult(
        _apply_downcasts(encoded_df, downcasts), downcasts, dictionaries
    )


def _get_columns_by_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def _collect_column_stats(
    df: DataFrame, value_exprs: dict[str, Column]
) -> dict[str, Row]:
    agg_exprs = [
        struct(
            count("*").alias("size"),
            count(value).alias("present"),
            count_if(value % 1 == 0).alias("whole"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        ).alias(name)
        for name, value in value_exprs.items()
    ]
    return df.agg(*agg_exprs).first().asDict() if agg_exprs else {}


def _smallest_integer_type(low: float, high: float) -> str:
    candidates = (
        name
        for name, bits in _INTEGER_BITS.items()
        if -(2 ** (bits - 1)) <= low and high < 2 ** (bits - 1)
    )
    return next(candidates, "bigint")


def _get_min_max(stats: Row) -> tuple[float | None, float | None]:
    return (float(stats.low), float(stats.high)) if stats.present else (None, None)


def _apply_downcasts(
    df: DataFrame, downcasts: list[RangeDowncast] | list[ContentDowncast]
) -> DataFrame:
    return df.withColumns(
        {c.column_name: col(c.column_name).cast(c.stored_type) for c in downcasts}
    )
