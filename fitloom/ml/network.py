"""Dense neural network classifiers, trained in parallel across partitions.

In each epoch, every task runs mini-batch Adam on its partition, and the resulting weights are averaged (local SGD).
MLlib's multilayer perceptron lacks the epochs, validation, frozen layers and dropout that the jobs need.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rand, xxhash64

from fitloom.functions.hashing import SEED, draw
from fitloom.ml.blocks import Block, RowBlocks, apply_numpy_udf
from fitloom.ml.outcomes import bounded_iterations
from fitloom.ml.stages import Classifier, Predictor, NamedParam
from fitloom.runtime import get_num_partitions, create_small_dataframe

_ADAM_CHUNK_SIZE = 16_384


class Layers(NamedTuple):
    """Layer widths, starting with the input layer, and a flat vector of all weights. Hidden layers use ELU."""

    widths: Sequence[int]
    values: np.ndarray

    @classmethod
    def random(cls, widths: Sequence[int], seed: int) -> Layers:
        layers = cls(widths, np.zeros(_count_weights(widths), np.float32))
        rng = np.random.default_rng(seed)
        for matrix in layers.matrices():
            matrix[:-1] = rng.normal(0, np.sqrt(2 / len(matrix)), matrix[:-1].shape)
        return layers

    def matrices(self) -> list[np.ndarray]:
        """Return views of the weights, one matrix per layer, with the biases in the last row."""
        views, end = [], 0
        for fan_in, fan_out in itertools.pairwise(self.widths):
            start, end = end, end + (fan_in + 1) * fan_out
            views.append(self.values[start:end].reshape(-1, fan_out))
        return views

    def scores(
        self, points: np.ndarray, dropout: Callable = np.asarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each layer's input after applying `dropout`, and the raw outputs of the last layer."""
        inputs = [dropout(points)]
        *hidden_layers, output_layer = self.matrices()
        for matrix in hidden_layers:
            pre_activations = inputs[-1] @ matrix[:-1] + matrix[-1]
            inputs.append(
                dropout(
                    np.maximum(pre_activations, 0)
                    + np.expm1(np.minimum(pre_activations, 0))
                )
            )
        return inputs, inputs[-1] @ output_layer[:-1] + output_layer[-1]

    def forward(
        self, points: np.ndarray, dropout: Callable = np.asarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Like `scores`, but apply log-softmax to the outputs."""
        inputs, logits = self.scores(points, dropout)
        return inputs, logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        return np.exp(self.forward(points.astype(np.float64))[1])

    def loss_and_gradient(
        self, points: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the summed cross-entropy and the gradient of the mean cross-entropy."""
        inputs, log_probabilities = self.forward(points)
        errors = np.exp(log_probabilities)
        errors[np.arange(len(labels)), labels] -= 1
        errors /= len(labels)
        return -float(
            log_probabilities[np.arange(len(labels)), labels].sum()
        ), self.gradient(inputs, errors)

    def gradient(self, inputs: list[np.ndarray], errors: np.ndarray) -> np.ndarray:
        """Backpropagate `errors`, the loss gradient with respect to the raw outputs, and return the weight gradient."""
        gradient = Layers(self.widths, np.empty_like(self.values))
        for matrix, layer_grad, layer_input in reversed(
            list(zip(self.matrices(), gradient.matrices(), inputs))
        ):
            np.matmul(layer_input.T, errors, out=layer_grad[:-1])
            layer_grad[-1] = errors.sum(axis=0)
            if layer_input is not inputs[0]:
                errors = (errors @ matrix[:-1].T) * np.minimum(layer_input + 1, 1)
        return gradient.values


def _count_weights(widths: Sequence[int]) -> int:
    return sum((fan_in + 1) * fan_out for fan_in, fan_out in itertools.pairwise(widths))


# Returns a summed metric for reporting and the loss gradient for a mini-batch.
Objective = Callable[[Layers, Block], tuple[float, np.ndarray]]


class EpochConfig(NamedTuple):
    frozen_weights: int
    sweeps: int
    batch_size: int
    rate: float
    seed: tuple[int, int]


class DenseNetwork(Classifier):
    """A fully connected network trained with cross-entropy loss. Set `base` for transfer learning."""

    hidden = NamedParam("units in each hidden layer")
    epochs = NamedParam(
        "guard on the times that the tasks' weights are averaged; reaching it is reported",
        1000,
    )
    sweeps = NamedParam("passes of a task over its rows per epoch", 1)
    batch_size = NamedParam("rows per update", 32)
    learning_rate = NamedParam("Adam's step size", 0.002)
    patience = NamedParam("epochs without a better loss after which training ends", 10)
    least_gain = NamedParam(
        "without validation rows, the fall in training loss that counts as better",
        0.005,
    )
    base = NamedParam("a fitted network whose layers to start from", None)
    reused_layers = NamedParam(
        "how many leading layers come from the base; by default all", None
    )
    frozen_layers = NamedParam("how many leading layers stay unchanged", 0)

    def _fit(self, df: DataFrame) -> NetworkModel:
        return self.train(df)

    def train(
        self,
        df: DataFrame,
        val_df: DataFrame | None = None,
        on_best: Callable[[NetworkModel], object] | None = None,
        resume: NetworkModel | None = None,
    ) -> NetworkModel:
        """Train with early stopping. With `val_df`, monitor the validation loss and keep the best epoch's weights.

        `on_best` is called with the model after each improvement, or after every epoch without validation data.
        Pass such a checkpoint as `resume` to continue training from it.
        """
        s = self.settings
        layers = (
            resume.layers()
            if resume
            else self._first_layers(len(df.select(s.features).first()[0]))
        )
        history = list(resume.settings.history) if resume else []
        with ExitStack() as stack:
            train_blocks = stack.enter_context(
                RowBlocks.kept(mixed(self._examples(df), s.seed))
            )
            val_blocks = (
                None
                if val_df is None
                else stack.enter_context(RowBlocks.kept(self._examples(val_df)))
            )
            best_layers, best_epoch = layers, len(history)
            best_loss = _compute_mean_loss(val_blocks, layers) if resume else None
            for _ in bounded_iterations(s.epochs - len(history), "a network"):
                layers, train_loss = self._epoch(train_blocks, layers, len(history))
                val_loss = _compute_mean_loss(val_blocks, layers)
                history.append([train_loss, val_loss])
                monitored_loss, min_delta = (
                    (train_loss, s.least_gain) if val_loss is None else (val_loss, 0.0)
                )
                if (
                    improved := best_loss is None
                    or monitored_loss < best_loss - min_delta
                ):
                    best_epoch, best_loss = len(history), monitored_loss
                if improved or val_loss is None:
                    best_layers = layers
                    if on_best:
                        on_best(self._model(best_layers, history))
                if len(history) >= best_epoch + s.patience:
                    break
        return self._model(best_layers, history)

    def _examples(self, df: DataFrame) -> DataFrame:
        return (
            super()
            ._examples(df)
            .withColumn("features", col("features").cast("array<float>"))
        )

    def _first_layers(self, num_features: int) -> Layers:
        s = self.settings
        layers = Layers.random([num_features, *s.hidden, s.classes], s.seed)
        if s.base:
            for matrix, pretrained in zip(
                layers.matrices()[: s.reused_layers], s.base.layers().matrices()
            ):
                matrix[:] = pretrained
        return layers

    def _epoch(
        self, train_blocks: RowBlocks, layers: Layers, epoch: int
    ) -> tuple[Layers, float]:
        s = self.settings
        num_frozen = _count_weights(layers.widths[: s.frozen_layers + 1])
        config = EpochConfig(
            num_frozen, s.sweeps, s.batch_size, s.learning_rate, (s.seed, epoch)
        )
        return run_epoch(train_blocks, layers, config, _cross_entropy)

    def _model(self, layers: Layers, history: list) -> NetworkModel:
        return NetworkModel(
            **self._columns(),
            widths=list(layers.widths),
            values=layers.values,
            history=list(history),
        )


def mixed(df: DataFrame, seed: int) -> DataFrame:
    """Repartition and randomly order the rows. Weight averaging needs a similar distribution in every partition."""
    # Sort by row hash first so a recomputed partition assigns the same random number to each row.
    repartitioned_df = df.repartition(get_num_partitions(df)).sortWithinPartitions(
        xxhash64(*df.columns)
    )
    return (
        repartitioned_df.withColumn("_order", rand(seed))
        .sortWithinPartitions("_order")
        .drop("_order")
    )


def run_epoch(
    blocks: RowBlocks,
    layers: Layers,
    config: EpochConfig,
    objective: Objective,
    prepare: Callable[[Block], Block] = dict,
) -> tuple[Layers, float]:
    """Run one epoch and return the averaged weights and the per-row mean of the metric from `objective`.

    `prepare` runs once per block to precompute values that are constant throughout the epoch.
    """
    count, total, delta = blocks.sum_by_task(
        lambda part: _train_partition(layers, config, objective, map(prepare, part))
    )
    return (
        Layers(layers.widths, (layers.values + delta / count).astype(np.float32)),
        total / count,
    )


def _cross_entropy(layers: Layers, batch: Block) -> tuple[float, np.ndarray]:
    return layers.loss_and_gradient(batch["features"], batch["label"])


def _train_partition(
    initial_layers: Layers,
    config: EpochConfig,
    objective: Objective,
    blocks: Iterator[Block],
) -> tuple[int, float, np.ndarray]:
    """Train on one partition for an epoch. Return the processed row count, summed metric and weight delta * count."""
    layers = Layers(initial_layers.widths, initial_layers.values.copy())
    trainable = layers.values[config.frozen_weights :]
    moment1 = np.zeros_like(trainable)
    moment2 = np.zeros_like(trainable)
    rng = np.random.default_rng(config.seed)
    count, total, step = 0, 0.0, 0
    for block in blocks if config.sweeps == 1 else list(blocks) * config.sweeps:
        indices = rng.permutation(len(next(iter(block.values()))))
        for batch in np.array_split(
            indices, math.ceil(len(indices) / config.batch_size)
        ):
            loss, grad = objective(
                layers, {name: values[batch] for name, values in block.items()}
            )
            count = count + len(batch)
            total = total + loss
            step = step + 1
            grad = grad[config.frozen_weights :]
            _adam_step(
                trainable,
                moment1,
                moment2,
                grad,
                config.rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step),
            )
    return count, total, (layers.values - initial_layers.values) * count


def _adam_step(
    params: np.ndarray,
    moment1: np.ndarray,
    moment2: np.ndarray,
    gradient: np.ndarray,
    rate: float,
) -> None:
    """Update the weights and both moment estimates in place, in chunks small enough to fit in the CPU cache."""
    for start in range(0, len(params), _ADAM_CHUNK_SIZE):
        chunk = slice(start, start + _ADAM_CHUNK_SIZE)
        weights = params[chunk]
        exp_avg = moment1[chunk]
        exp_avg_sq = moment2[chunk]
        grad = gradient[chunk]
        buffer1, buffer2 = grad - exp_avg, np.square(grad)
        exp_avg += np.multiply(buffer1, 0.1, out=buffer1)
        buffer2 -= exp_avg_sq
        exp_avg_sq += np.multiply(buffer2, 0.001, out=buffer2)
        np.sqrt(exp_avg_sq, out=buffer2)
        buffer2 += 1e-7
        weights -= np.divide(
            np.multiply(exp_avg, rate, out=buffer1), buffer2, out=buffer1
        )


def _compute_mean_loss(val_blocks: RowBlocks | None, layers: Layers) -> float | None:
    sums = val_blocks and val_blocks.sum(_compute_block_loss, layers)
    return sums[1] / sums[0] if sums else None


def _compute_block_loss(layers: Layers, block: Block) -> tuple[int, float]:
    labels = block["label"]
    return len(labels), -float(
        layers.forward(block["features"])[1][np.arange(len(labels)), labels].sum()
    )


class NetworkModel(Predictor):
    widths = NamedParam("units per layer, inputs first")
    values = NamedParam("all weights in one vector")
    history = NamedParam("train and validation loss of every epoch")

    def layers(self) -> Layers:
        return Layers(self.settings.widths, self.settings.values)

    def loss_table(self, spark: SparkSession) -> DataFrame:
        records = [
            (epoch, *losses)
            for epoch, losses in enumerate(self.settings.history, start=1)
        ]
        return create_small_dataframe(
            spark, records, "epoch int, train_loss double, validate_loss double"
        )

    def with_dropout_spread(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        rate: float,
        passes: int,
        seed: int = SEED,
    ) -> DataFrame:
        """Add `mean_probs` and `std_probs` from `passes` Monte Carlo dropout predictions at the given `rate`.

        A row's dropout masks depend only on its key and the seed.
        """
        compute_stats = partial(_compute_mc_dropout_stats, self.layers(), rate, passes)
        schema = "mean_probs array<double>, std_probs array<double>"
        stats_col = apply_numpy_udf(
            compute_stats,
            schema,
            self.settings.features,
            draw(key_cols, seed, "dropout"),
        )
        return df.withColumn("_found", stats_col).select(*df.columns, "_found.*")

    def _transform(self, df: DataFrame) -> DataFrame:
        probabilities = apply_numpy_udf(
            self.layers().probabilities, "array<double>", self.settings.features
        )
        return self._with_probabilities(df, probabilities)


def _compute_mc_dropout_stats(
    layers: Layers, rate: float, passes: int, points: np.ndarray, seeds: np.ndarray
) -> Block:
    means, stds = np.empty((2, len(points), layers.widths[-1]))
    for i, (point, seed) in enumerate(
        zip(points.astype(np.float32), seeds.view(np.uint64))
    ):
        dropout = partial(_apply_dropout, np.random.default_rng(seed), rate)
        probabilities = np.exp(
            layers.forward(np.tile(point, (passes, 1)), dropout)[1], dtype=np.float64
        )
        probabilities /= probabilities.sum(axis=1, keepdims=True)
        means[i], stds[i] = probabilities.mean(axis=0), probabilities.std(axis=0)
    return {"mean_probs": means, "std_probs": stds}


def _apply_dropout(
    source: np.random.Generator, rate: float, units: np.ndarray
) -> np.ndarray:
    return units * (source.random(units.shape, np.float32) >= rate) / (1 - rate)
