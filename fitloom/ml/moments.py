"""Means and covariances: the sufficient statistics for least squares, gradient descent and PCA."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, covar_pop, lit

from fitloom.functions.numeric import ColumnLike, as_column
from fitloom.ml.blocks import Block, RowBlocks
from fitloom.ml.outcomes import EmptyTrainingSetError
from fitloom.runtime import collect_at_most

_MAX_GROUPS = 100_000
# A standard deviation this small relative to the mean is round-off error in a constant column.
_ROUNDOFF_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """The row count, column means and population covariance of a dataset. `+` merges the moments of two datasets."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        w_self = self.count / count
        w_other = other.count / count
        delta = other.mean - self.mean
        covariance = (
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta)
        )
        return Moments(count, self.mean + w_other * delta, covariance)

    @property
    def inverse_deviation(self) -> np.ndarray:
        """The reciprocal of each column's standard deviation, or 0 for constant columns."""
        std = np.sqrt(np.maximum(np.diag(self.covariance), 0))
        return np.divide(
            1,
            std,
            out=np.zeros_like(std),
            where=std > _ROUNDOFF_TOLERANCE * np.abs(self.mean),
        )

    def select(self, indices: Sequence[int]) -> Moments:
        return Moments(
            self.count,
            self.mean[list(indices)],
            self.covariance[np.ix_(indices, indices)],
        )

    def rescaled(self, centres: Sequence[float], factors: Sequence[float]) -> Moments:
        """Return the moments after scaling the leading columns to (x - centre) * factor. The rest are unchanged."""
        padding = (0, len(self.mean) - len(centres))
        centres = np.pad(centres, padding)
        factors = np.pad(factors, padding, constant_values=1)
        return Moments(
            self.count,
            (self.mean - centres) * factors,
            self.covariance * np.outer(factors, factors),
        )

    def inputs_standardised(self, reference: Moments | None = None) -> Moments:
        """Standardise all columns except the last (the target), using the statistics of `reference` if given."""
        stats = reference or self
        return self.rescaled(stats.mean[:-1], stats.inverse_deviation[:-1])


def compute_group_moments(
    df: DataFrame, columns: Sequence[ColumnLike], group: ColumnLike
) -> dict[object, Moments]:
    """Compute the moments of a few finite-valued columns for each value of `group` in a single aggregation."""
    names = [f"value_{i}" for i in range(len(columns))]
    values_df = df.select(
        as_column(group), *[as_column(col).cast("double") for col in columns]
    ).toDF("group", *names)
    upper_indices = np.triu_indices(len(names))
    stats_df = values_df.groupBy("group").agg(
        F.count("*"),
        array(*map(avg, names)),
        array(*[covar_pop(names[i], names[j]) for i, j in zip(*upper_indices)]),
    )
    moments = {}
    for group_key, count, means, covariances in collect_at_most(
        stats_df, _MAX_GROUPS, "groups to fit"
    ):
        covariance = np.empty((len(names), len(names)))
        covariance[upper_indices] = covariance.T[upper_indices] = covariances
        moments[group_key] = Moments(count, np.array(means), covariance)
    return moments


def compute_column_moments(
    df: DataFrame, columns: Sequence[ColumnLike]
) -> Moments | None:
    """Compute the moments of a few finite-valued columns, or return None if `df` is empty."""
    return compute_group_moments(df, columns, lit("all")).get("all")


def compute_vector_moments(df: DataFrame, vector_col: ColumnLike) -> Moments:
    """Compute the moments of an array column, which may have hundreds of elements."""
    vectors_df = df.select(as_column(vector_col).alias("vector"))
    first_row = vectors_df.first()
    if first_row is None:
        raise EmptyTrainingSetError
    # Shift by the first row for numerical stability when values are large relative to their spread.
    anchor = np.array(first_row.vector, dtype=np.float64)
    count, offset_sums, product_sums = RowBlocks(vectors_df).sum(
        _compute_shifted_sums, anchor
    )
    mean_offset = offset_sums / count
    return Moments(
        count,
        anchor + mean_offset,
        product_sums / count - np.outer(mean_offset, mean_offset),
    )


def _compute_shifted_sums(
    anchor: np.ndarray, block: Block
) -> tuple[int, np.ndarray, np.ndarray]:
    offsets = block["vector"] - anchor
    return len(offsets), offsets.sum(axis=0), offsets.T @ offsets
