"""Feature binning. Trees only need bin indices, which take one byte per value instead of eight."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from fitloom.ml.blocks import BLOCK_ROWS, Block, to_numpy

_MIN_BINNING_SAMPLE_ROWS = 10_000
_ROWS_PER_BINNED_BLOCK = 65_536


def sample_for_binning(
    df: DataFrame, row_count: int, num_bins: int, seed: int
) -> np.ndarray:
    """Collect a random sample of `features` to estimate the edges of `num_bins` bins, using MLlib's sample size."""
    sampled_df = df.sample(
        min(max(num_bins**2, _MIN_BINNING_SAMPLE_ROWS) / row_count, 1.0), seed
    )
    return to_numpy(sampled_df.select("features").toArrow()[0])


def compute_bin_edges(points: np.ndarray, num_bins: int) -> list[np.ndarray]:
    """Return the edges of up to `num_bins` approximate quantile bins per column. Edges lie midway between values."""
    cuts = []
    for column in points.T:
        values, counts = np.unique(column.astype(np.float64), return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > num_bins:
            edge_indices = np.searchsorted(
                (counts.cumsum() - counts / 2)[1:-1],
                np.arange(1, num_bins) * len(column) / num_bins,
            )
            # A frequent value can produce duplicate edges, so shift those to the following values.
            edge_indices = np.maximum.accumulate(
                edge_indices - np.arange(num_bins - 1)
            ) + np.arange(num_bins - 1)
            midpoints = midpoints[edge_indices[edge_indices < len(midpoints)]]
        cuts.append(midpoints)
    return cuts


def assign_bins(cuts: list[np.ndarray], points: np.ndarray) -> np.ndarray:
    """Return bin indices with shape (features, points). A value on an edge belongs to the lower bin."""
    codes = np.empty(points.shape[::-1], np.min_scalar_type(max(map(len, cuts))))
    for feature, edges in enumerate(cuts):
        codes[feature] = edges.searchsorted(points[:, feature])
    return codes


def binned_blocks(cuts: list[np.ndarray], blocks: Iterator[Block]) -> Iterator[Block]:
    """Bin blocks of `features` and `label`, and merge them into larger blocks of `codes` and `label`."""
    binned = (
        (assign_bins(cuts, block["features"]), block["label"].copy())
        for block in blocks
    )
    while parts := list(itertools.islice(binned, _ROWS_PER_BINNED_BLOCK // BLOCK_ROWS)):
        codes, labels = zip(*parts)
        yield {"codes": np.hstack(codes), "label": np.concatenate(labels)}
