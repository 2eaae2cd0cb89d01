"""Helpers for comparing results against DuckDB and NumPy reference implementations."""

from __future__ import annotations

import hashlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    flat_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            flat_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_nested(actual.type):
        np.testing.assert_array_equal(
            pc.list_value_length(actual), pc.list_value_length(expected), err_msg=name
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected.cast(actual.type), rtol=1e-8, atol=1e-10, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected.cast(actual.type), err_msg=name)


def values(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect `column` into a list, sorted by `order_by` if given and by its own values otherwise."""
    return [
        row[0]
        for row in sorted(
            df.select(column, order_by or column).collect(), key=lambda row: row[1]
        )
    ]


def matrix(arrays: pd.Series) -> np.ndarray:
    return np.array(arrays.tolist(), dtype=np.float64)


def accuracy_score(predicted, actual) -> float:
    return float(np.mean(np.asarray(predicted) == np.asarray(actual)))


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def standardise(points: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    reference = points if like is None else like
    return (points - reference.mean(axis=0)) / reference.std(axis=0)


def add_intercept(points: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(points)), points])


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.array(
        [np.sqrt(np.square(other_points - point).sum(axis=1)) for point in points]
    )


def exact_silhouette(points: np.ndarray, clusters: np.ndarray) -> float:
    membership = clusters[:, None] == np.unique(clusters)
    dist_sums = pairwise_distances(points, points) @ membership
    cluster_sizes = membership.sum(axis=0)
    own_cluster_size = membership @ cluster_sizes
    intra_dist = dist_sums[membership] / np.maximum(own_cluster_size - 1, 1)
    inter_dist = np.where(membership, np.inf, dist_sums / cluster_sizes).min(axis=1)
    return float(
        np.mean(
            (own_cluster_size > 1)
            * (inter_dist - intra_dist)
            / np.maximum(inter_dist, intra_dist)
        )
    )


def is_hashed_to_test(identifier: int) -> bool:
    return (
        hashlib.md5(identifier.to_bytes(8, "little", signed=True)).digest()[-1]
        < 256 * 0.2
    )
