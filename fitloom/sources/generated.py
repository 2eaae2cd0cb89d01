"""Synthetic datasets of any size: uniform grids and training sets with known ground truth."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, sin, when

from fitloom.functions.hashing import SEED, normal, hash_uniform
from fitloom.functions.numeric import sum_columns, integer_divide


def make_uniform_grid(
    spark: SparkSession, axes: Mapping[str, tuple[float, float]], num_points: int
) -> DataFrame:
    """Generate the Cartesian product of `num_points` evenly spaced values per axis, including the endpoints.

    Each axis has a value column and a zero-based index, `<axis>_step`. Both are derived from the digits of the
    row number in base `num_points`.
    """
    columns = []
    for axis_index, (name, (low, high)) in enumerate(axes.items()):
        step = (
            integer_divide("id", num_points ** (len(axes) - 1 - axis_index))
            % num_points
        ).cast("int")
        columns += [
            step.alias(f"{name}_step"),
            (low + float(high - low) * step / max(num_points - 1, 1)).alias(name),
        ]
    return spark.range(num_points ** len(axes)).select(*columns)


def make_noisy_polynomial(
    spark: SparkSession,
    num_rows: int,
    coefficients: Sequence[float],
    span: tuple[float, float],
    noise: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Generate (row_no, x1, y) rows, where x1 is uniform on `span` and y is a polynomial in x1 plus Gaussian noise.

    `coefficients` are in order of increasing degree, starting with the constant term.
    """
    low, high = span
    salt = f"polynomial {list(coefficients)}"
    df = (
        spark.range(num_rows)
        .toDF("row_no")
        .withColumn("x1", low + (high - low) * hash_uniform(["row_no"], seed, salt))
    )
    polynomial = sum_columns(
        coefficient * F.pow("x1", power)
        for power, coefficient in enumerate(coefficients)
    )
    return df.withColumn("y", polynomial + noise * normal(["row_no"], seed, salt))


def make_two_moons(
    spark: SparkSession, num_rows: int, noise: float = 0.15, seed: int = SEED
) -> DataFrame:
    """Generate (row_no, x1, x2, y) rows on two interleaved half circles that are not linearly separable."""
    is_upper = col("id") % 2 == 0
    num_steps = when(is_upper, max((num_rows + 1) // 2 - 1, 1)).otherwise(
        max(num_rows // 2 - 1, 1)
    )
    angle = math.pi * integer_divide("id", 2) / num_steps
    x1 = when(is_upper, cos(angle)).otherwise(1 - cos(angle))
    x2 = when(is_upper, sin(angle)).otherwise(0.5 - sin(angle))
    return spark.range(num_rows).select(
        col("id").alias("row_no"),
        (x1 + noise * normal(["id"], seed, "moons x1")).alias("x1"),
        (x2 + noise * normal(["id"], seed, "moons x2")).alias("x2"),
        (~is_upper).cast("double").alias("y"),
    )
