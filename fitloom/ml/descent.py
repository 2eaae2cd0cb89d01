"""Gradient descent for linear models, exposing the coefficients after each step.

The squared error gradient depends on the data only through its moments. One Spark aggregation
therefore supports any number of steps, with the same results as rescanning the data at each step.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from fitloom.ml.linear import LinearCoefficients, descent_step, mean_squared_error
from fitloom.ml.moments import Moments


def gradient_descent(
    batches: Iterable[Moments], learning_rates: Iterable[float], l2: float = 0.0
) -> Iterator[LinearCoefficients]:
    """Yield the coefficients after each (batch, learning rate) step, starting from zero. `l2` is the ridge penalty."""
    coefficients = None
    for batch, rate in zip(batches, learning_rates):
        coefficients = descent_step(
            batch,
            coefficients or LinearCoefficients(0.0, np.zeros(len(batch.mean) - 1)),
            rate,
            l2,
        )
        yield coefficients


def full_batch_descent(
    moments: Moments, rate: float, num_steps: int
) -> Iterator[LinearCoefficients]:
    return gradient_descent(
        itertools.repeat(moments, num_steps), itertools.repeat(rate)
    )


def decaying_learning_rates(scale: float, offset: float) -> Iterator[float]:
    """Yield the learning rate scale / (t + offset) for t = 0, 1, 2 and so on."""
    return (scale / (step + offset) for step in itertools.count())


class Epoch(NamedTuple):
    number: int
    line: LinearCoefficients
    train_mse: float
    validate_mse: float | None


def descend_with_early_stopping(
    train: Moments,
    validation: Moments | None,
    rate: float,
    most_epochs: int,
    patience: int,
    least_gain: float,
) -> tuple[list[Epoch], Epoch]:
    """Run gradient descent, stopping `patience` epochs after validation MSE last improved by more than `least_gain`.

    Returns the training history and the best epoch.
    """
    history, best_epoch = [], None
    for epoch, coefficients in enumerate(
        full_batch_descent(train, rate, most_epochs), start=1
    ):
        validation_mse = (
            mean_squared_error(validation, coefficients) if validation else None
        )
        history.append(
            Epoch(
                epoch,
                coefficients,
                mean_squared_error(train, coefficients),
                validation_mse,
            )
        )
        if best_epoch is None or (
            validation and validation_mse < best_epoch.validate_mse - least_gain
        ):
            best_epoch = history[-1]
        if epoch - best_epoch.number >= patience:
            break
    return history, best_epoch
