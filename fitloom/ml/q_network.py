"""Q-values for continuous states, learned from logged transitions by fitted Q-iteration.

In each epoch, tasks train against targets from the network as it was at the start of the epoch, and their weights
are then averaged. Training is fully offline.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat

from fitloom.functions.hashing import SEED
from fitloom.ml.blocks import Block, RowBlocks, apply_numpy_udf
from fitloom.ml.moments import compute_vector_moments
from fitloom.ml.network import EpochConfig, Layers, mixed, run_epoch
from fitloom.ml.outcomes import bounded_iterations
from fitloom.ml.stages import NamedParam, Stage

_LEARNING_RATE_HALVING_EPOCHS = 15


class QNetwork(Stage, Estimator):
    """Fits a Q-network to transitions: arrays `state` and `next_state`, zero-based `action`, `reward` and `done`."""

    actions = NamedParam("number of actions")
    hidden = NamedParam("units in each hidden layer")
    discount = NamedParam("weight of the next state's value, below 1", 0.95)
    batch_size = NamedParam("rows per update", 64)
    sweeps = NamedParam("passes of a task over its rows per epoch", 3)
    learning_rate = NamedParam("Adam's first step size", 0.01)
    tolerance = NamedParam(
        "share of the range of possible values within which the mean value counts as settled",
        0.01,
    )
    patience = NamedParam("epochs for which it must stay there", 10)
    epochs = NamedParam("guard on the number of epochs", 1000)
    seed = NamedParam("seed of all random choices", SEED)

    def _fit(self, rows: DataFrame) -> QNetworkModel:
        s = self.settings
        transitions_df = rows.select("state", "next_state", "action", "reward", "done")
        outcomes = array("reward", (~col("done")).cast("double"))
        moments = compute_vector_moments(transitions_df, concat("state", outcomes))
        *centre, mean_reward, nonterminal_fraction = moments.mean
        centre = np.array(centre)
        factors = moments.inverse_deviation[:-2]
        # These bounds hold for the return of any policy. Clipping to them keeps bootstrapping errors from compounding.
        min_reward, max_reward = transitions_df.agg(
            F.min("reward"), F.max("reward")
        ).first()
        limits = min(min_reward, 0) / (1 - s.discount), max(max_reward, 0) / (
            1 - s.discount
        )
        layers = Layers.random([len(centre), *s.hidden, s.actions], s.seed)
        layers.matrices()[-1][-1] = mean_reward / (
            1 - s.discount * nonterminal_fraction
        )
        mean_q_history = []
        with RowBlocks.kept(mixed(transitions_df, s.seed)) as blocks:
            for epoch in bounded_iterations(s.epochs, "the Q-network"):
                learning_rate = s.learning_rate / (
                    1 + epoch / _LEARNING_RATE_HALVING_EPOCHS
                )
                with_targets = partial(
                    _with_targets, layers, centre, factors, s.discount, limits
                )
                config = EpochConfig(
                    0, s.sweeps, s.batch_size, learning_rate, (s.seed, epoch)
                )
                layers, mean_q = run_epoch(
                    blocks, layers, config, _compute_q_values_and_gradient, with_targets
                )
                mean_q_history = [*mean_q_history[-s.patience :], mean_q]
                if len(mean_q_history) > s.patience and np.ptp(
                    mean_q_history
                ) <= s.tolerance * np.ptp(limits):
                    break
        return QNetworkModel(
            widths=list(layers.widths),
            values=layers.values,
            centre=centre,
            factors=factors,
        )


def _with_targets(
    frozen: Layers,
    centre: np.ndarray,
    factors: np.ndarray,
    discount: float,
    limits: tuple[float, float],
    block: Block,
) -> Block:
    """Return the standardised states, their actions, and Bellman targets from the `frozen` target network."""
    states, next_states = (
        np.float32((block[name] - centre) * factors) for name in ("state", "next_state")
    )
    next_values = np.clip(frozen.scores(next_states)[1].max(axis=1), *limits)
    targets = block["reward"] + discount * next_values * ~block["done"]
    return {"state": states, "action": block["action"], "target": targets}


def _compute_q_values_and_gradient(
    layers: Layers, batch: Block
) -> tuple[float, np.ndarray]:
    """Return the summed Q-values of the logged actions and the gradient of half their mean squared error."""
    inputs, q_values = layers.scores(batch["state"])
    action_indices = np.arange(len(q_values)), batch["action"]
    errors = np.zeros(q_values.shape, q_values.dtype)
    action_q_values = q_values[action_indices]
    errors[action_indices] = (action_q_values - batch["target"]) / len(q_values)
    return float(action_q_values.sum()), layers.gradient(inputs, errors)


class QNetworkModel(Stage, Model):
    """Adds `q_values`, one per action, for the array column `state`."""

    widths = NamedParam("units per layer, inputs first")
    values = NamedParam("all weights in one vector")
    centre = NamedParam("what is subtracted from a state")
    factors = NamedParam("what the state is then multiplied by")

    def action_values(self, state: str) -> Column:
        s = self.settings
        layers = Layers(s.widths, s.values)

        def predict_q_values(states: np.ndarray) -> np.ndarray:
            # Matmul summation order can vary with row position. Round so that identical states get identical values.
            return layers.scores((states - s.centre) * s.factors)[1].round(9)

        return apply_numpy_udf(predict_q_values, "array<double>", state)

    def _transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("q_values", self.action_values("state"))
