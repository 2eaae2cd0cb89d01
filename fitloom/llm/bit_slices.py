"""Hamming distance search using bit-sliced comparison.

Fingerprints are transposed into bit planes: word b of plane p holds bit p of the 64 fingerprints in block b. One XOR
then compares a query bit against a whole block, and carry-save adders track 64 distances in a few words. A block is
pruned as soon as all of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LANES = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 2**14


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int, equal_bits: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs (i, j) with i < j < `stops[i]` and Hamming distance at most `radius`, in bounded batches.

    Bits in the `equal_bits` mask are expected to match, so they are compared last.
    """
    planes = bit_planes(fingerprints)
    order = sorted(range(64), key=lambda bit: equal_bits >> bit & 1)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    batch_size = max(1, _BLOCKS_PER_BATCH // block_counts.max(initial=1))
    for batch_start in range(0, len(fingerprints), batch_size):
        counts = block_counts[batch_start : batch_start + batch_size]
        queries = np.repeat(np.arange(batch_start, batch_start + len(counts)), counts)
        blocks = (
            starts[queries] // LANES
            + np.arange(len(queries))
            - np.repeat(np.cumsum(counts) - counts, counts)
        )
        active = _lane_mask_from(starts[queries] - blocks * LANES) & ~_lane_mask_from(
            stops[queries] - blocks * LANES
        )
        match_idx, lane_masks = _filter_within_radius(
            planes, order, fingerprints[queries], blocks, active, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield queries[match_idx[rows]], blocks[match_idx[rows]] * LANES + lanes


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    return _ALL_LANES_MASK << np.clip(start_lane, 0, LANES).astype(np.uint64)


def _filter_within_radius(
    planes: np.ndarray,
    order: list[int],
    queries: np.ndarray,
    blocks: np.ndarray,
    active: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block and return the indices and lane masks of comparisons within the radius."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES_MASK if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    indices = np.arange(len(queries))
    for end in range(2, 65, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (queries >> bit & 1) * _ALL_LANES_MASK
            for bit in order[end - 2 : end]
        )
        partial_sum = counters[0] ^ diff_a
        counters[0], carry = (
            partial_sum ^ diff_b,
            counters[0] & diff_a | partial_sum & diff_b,
        )
        for digit in range(1, width):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        active = active & ~carry
        if end % _PLANES_BETWEEN_CHECKS == 0:
            active_idx = np.flatnonzero(active)
            indices, queries, blocks, active, *counters = (
                values[active_idx]
                for values in (indices, queries, blocks, active, *counters)
            )
            if not len(active_idx):
                break
    return indices, active
