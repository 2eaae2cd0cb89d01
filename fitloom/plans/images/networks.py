"""Dense networks for digit classification: early stopping, transfer learning and uncertainty estimation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from fitloom.functions.arrays import argmax
from fitloom.functions.hashing import SEED
from fitloom.functions.labels import class_index
from fitloom.functions.scores import binary_cross_entropy
from fitloom.ml.blocks import BLOCK_ROWS, training_rows
from fitloom.ml.features import VectorStandardiser
from fitloom.ml.line_ups import positive_probabilities
from fitloom.ml.network import DenseNetwork, NetworkModel
from fitloom.ml.outcomes import return_empty_if_no_rows
from fitloom.operators.metrics import (
    accuracy,
    accuracy_by_model,
    unpivot_predictions,
    classification_scores,
)
from fitloom.operators.ordering import slice_rows, top_k
from fitloom.operators.splits import TEST, TRAIN, in_split
from fitloom.plans.images.digits import NUM_DIGITS, KEY, NUM_PIXELS, DigitsDataset
from fitloom.runtime import checkpoint, run_concurrently
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import compute_source_fingerprint

_HIDDEN_WIDTHS = [300, 100]
_TRANSFER_HIDDEN_WIDTHS = [300, 100, 50, 50, 50]
_TRANSFER_DIGITS = (5, 6)


@return_empty_if_no_rows(
    "image_id bigint, label int, probs array<double>, predicted int, macro_precision double"
)
def digit_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    most_epochs: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Train a dense network with early stopping on validation loss, and score the test images.

    Saves `network` whenever it improves, and resumes training if the output folder already contains a model
    trained on the same images. Writes `losses`.
    """
    out = OutputFolder(spark, output_dir)
    digits = DigitsDataset(spark, data_dir)
    fingerprint = compute_source_fingerprint(spark, data_dir, ["digit_images"])
    train_index = digits.index.filter(in_split(TRAIN))
    val_size = train_index.count() // 12
    validation, train = (
        digits.vectors(checkpoint(slice_rows(train_index, KEY, *bounds)))
        for bounds in ((0, val_size), (val_size, None))
    )
    network = DenseNetwork(
        classes=NUM_DIGITS,
        hidden=_HIDDEN_WIDTHS,
        epochs=most_epochs,
        output="predicted",
        seed=seed,
    )
    with training_rows(train, KEY, NUM_PIXELS) as train_rows:
        model = network.train(
            train_rows,
            validation,
            on_best=lambda best_model: out.save_model(
                "network", best_model, fingerprint
            ),
            resume=(
                out.load_model("network", NetworkModel)
                if out.has("network", fingerprint)
                else None
            ),
        )
    out.write_table("losses", model.loss_table(spark))
    scored = model.transform(digits.vectors(digits.index.filter(in_split(TEST))))
    predictions = checkpoint(
        scored.select(*KEY, "label", col("predicted_probs").alias("probs"), "predicted")
    )
    macro_precision = (
        classification_scores(predictions, "label", "predicted").first().precision_value
    )
    return predictions.withColumn("macro_precision", lit(macro_precision))


@return_empty_if_no_rows(
    "image_id bigint, is_six boolean, p_scratch double, p_frozen double, p_tuned double"
)
def image_transfer_learning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labelled_images: int = 200,
    seed: int = SEED,
) -> DataFrame:
    """Classify sixes versus fives from few labelled images, using a network pretrained on the other eight digits.

    Compares training from scratch, training a new output layer on the frozen base, and then fine-tuning all
    layers. Saves `base_network` and writes `test_scores`.
    """
    out = OutputFolder(spark, output_dir)
    digits = DigitsDataset(spark, data_dir)
    in_target_task = col("label").isin(*_TRANSFER_DIGITS)
    source_digits = [
        digit for digit in range(NUM_DIGITS) if digit not in _TRANSFER_DIGITS
    ]
    source_index = digits.index.filter(in_split(TRAIN) & ~in_target_task).withColumn(
        "label", class_index("label", source_digits)
    )
    with training_rows(digits.vectors(source_index), KEY, NUM_PIXELS) as train:
        base_model = DenseNetwork(
            classes=len(source_digits),
            hidden=_TRANSFER_HIDDEN_WIDTHS,
            patience=2,
            seed=seed,
        ).fit(train)
    out.save_model("base_network", base_model)

    target_index = digits.index.filter(in_target_task).withColumn(
        "is_six", col("label") == 6
    )
    network = DenseNetwork(
        label="is_six", hidden=_TRANSFER_HIDDEN_WIDTHS, patience=2, sweeps=5, seed=seed
    )
    depth = len(_TRANSFER_HIDDEN_WIDTHS)
    labelled = checkpoint(
        top_k(target_index.filter(in_split(TRAIN)), KEY, labelled_images)
    )
    with training_rows(digits.vectors(labelled), KEY, NUM_PIXELS) as train:

        def fit_transfer_models() -> list[NetworkModel]:
            pretrained = out.load_model("base_network", NetworkModel)
            head = network.with_settings(
                base=pretrained,
                reused_layers=depth,
                frozen_layers=depth,
                learning_rate=0.01,
            )
            frozen = head.with_settings(output="frozen").fit(train)
            return [
                frozen,
                network.with_settings(
                    output="tuned", base=frozen, learning_rate=3e-4
                ).fit(train),
            ]

        scratch, (frozen, tuned) = run_concurrently(
            spark,
            lambda: network.with_settings(output="scratch").fit(train),
            fit_transfer_models,
        )

    model_names = ["scratch", "frozen", "tuned"]
    scored = tuned.transform(
        frozen.transform(
            scratch.transform(digits.vectors(target_index.filter(in_split(TEST))))
        )
    )
    predictions = checkpoint(
        scored.select(*KEY, "is_six", *positive_probabilities(model_names))
    )
    scores = (
        unpivot_predictions(
            predictions, "is_six", {name: f"p_{name}" for name in model_names}
        )
        .groupBy("model")
        .agg(
            avg(binary_cross_entropy("predicted", "actual")).alias("loss"),
            accuracy("actual", col("predicted") > 0.5).alias("accuracy"),
        )
    )
    out.write_table("test_scores", scores)
    return predictions


@return_empty_if_no_rows(
    "image_id bigint, label int, mean_probs array<double>, std_probs array<double>, predicted int, "
    "plain_predicted int"
)
def image_dropout_uncertainty(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rate: float = 0.2,
    passes: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Estimate predictive uncertainty for each test image using Monte Carlo dropout.

    Writes `test_accuracy`, with and without dropout.
    """
    digits = DigitsDataset(spark, data_dir)
    train, test = (
        digits.vectors(digits.index.filter(in_split(split))) for split in (TRAIN, TEST)
    )
    network = DenseNetwork(
        classes=NUM_DIGITS,
        hidden=_HIDDEN_WIDTHS,
        patience=2,
        output="plain_predicted",
        seed=seed,
    )
    with training_rows(train, KEY, NUM_PIXELS) as train_rows:
        scaler = VectorStandardiser().fit(train_rows)
        model = network.fit(scaler.transform(train_rows))
    # The test split is a single id range, so it spans few partitions. Repartition to about one block per task.
    num_blocks = math.ceil(digits.index.filter(in_split(TEST)).count() / BLOCK_ROWS)
    repartitioned = test.repartition(
        max(num_blocks, spark.sparkContext.defaultParallelism), *KEY
    )
    scored = model.with_dropout_spread(
        model.transform(scaler.transform(repartitioned)), KEY, rate, passes, seed
    )
    predicted = argmax("mean_probs").alias("predicted")
    predictions = checkpoint(
        scored.select(
            *KEY, "label", "mean_probs", "std_probs", predicted, "plain_predicted"
        )
    )
    accuracies = accuracy_by_model(
        predictions, "label", {"dropout": "predicted", "plain": "plain_predicted"}
    )
    OutputFolder(spark, output_dir).write_table("test_accuracy", accuracies)
    return predictions
