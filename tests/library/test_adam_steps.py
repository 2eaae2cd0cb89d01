"""Tests that network weight updates match the Adam formulas bit for bit and do not copy the weights."""

import tracemalloc

import numpy as np

from fitloom.ml.network import EpochConfig, Layers, _train_partition


def test_adam_updates_are_exact_and_in_place():
    initial = Layers.random([4000, 2000, 3], 0)
    gradient = np.random.default_rng(1).standard_normal(len(initial.values), np.float32)
    temp_bytes = []

    def objective(layers, batch):
        current, peak = tracemalloc.get_traced_memory()
        temp_bytes.append(peak - current)
        tracemalloc.reset_peak()
        return 0.0, gradient

    tracemalloc.start()
    try:
        *_, delta = _train_partition(
            initial,
            EpochConfig(0, 1, 1, 0.002, (0, 0)),
            objective,
            iter([{"label": np.zeros(4)}]),
        )
    finally:
        tracemalloc.stop()
    weights = initial.values.copy()
    first_moment = np.zeros_like(gradient)
    second_moment = np.zeros_like(gradient)
    for step in range(1, 5):
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient * gradient - second_moment)
        weights -= (
            0.002
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-7)
        )
    assert np.array_equal(delta, (weights - initial.values) * 4)
    assert min(temp_bytes[1:]) < weights.nbytes / 10
