import numpy as np
import pandas as pd
import pytest
from fitloom.ml.network import NetworkModel
from fitloom.plans import load_sql_definitions
from fitloom.plans.images import digit_network
from fitloom.sources.outputs import OutputFolder
from tests.comparison import accuracy_score, matrix, values


def load_digits(run):
    return (
        run.sql(load_sql_definitions()["split_digits"])
        .set_index("image_id")
        .sort_index()
    )


def load_scaled_images(run, image_ids):
    return (
        matrix(
            run.sql(load_sql_definitions()["whole_images"])
            .set_index("image_id")
            .pixels[image_ids]
        )
        / 255
    )


def assign_consecutive_folds(labels: pd.Series, num_folds: int) -> pd.Series:
    def assign_folds(group):
        return np.repeat(
            range(num_folds),
            [len(chunk) for chunk in np.array_split(group.index, num_folds)],
        )

    return labels.astype(int).groupby(labels).transform(assign_folds)


@pytest.mark.job("digit_network", "medium")
def test_network_stops_early_and_saved_weights_reproduce_predictions(run):
    result = run.rows
    losses = run.written("losses").set_index("epoch").validate_loss
    assert (
        accuracy_score(result.predicted, result.label) >= 0.8
        and losses.index.max() == losses.idxmin() + 10
    )
    network = run.out.load_model("network", NetworkModel).layers()
    np.testing.assert_allclose(
        matrix(result.probs),
        network.probabilities(load_scaled_images(run, result.image_id)),
        atol=1e-5,
    )
    precisions = (result.predicted == result.label).groupby(result.predicted).mean()
    np.testing.assert_allclose(
        result.macro_precision,
        precisions.sum() / len({*result.label, *result.predicted}),
    )


def test_training_resumes_from_saved_network(spark, data_dirs, tmp_path):
    def train_and_get_losses(**kwargs):
        digit_network(spark, str(data_dirs["small"]), str(tmp_path), **kwargs)
        return values(
            OutputFolder(spark, tmp_path).read_table("losses"), "train_loss", "epoch"
        )

    (first_loss,) = train_and_get_losses(most_epochs=1)
    resumed_losses = train_and_get_losses(most_epochs=3, seed=1)
    assert (
        len(resumed_losses) == 3 and resumed_losses[0] == first_loss > resumed_losses[1]
    )


@pytest.mark.job("image_transfer_learning", "medium")
def test_transfer_learning_classifies_fives_and_sixes(run):
    assert len(run.rows) == len(
        load_digits(run).query("split == 'test' and label in (5, 6)")
    )
    scores = run.written("test_scores").set_index("model")
    assert scores.accuracy["tuned"] == pytest.approx(
        accuracy_score(run.rows.p_tuned > 0.5, run.rows.is_six)
    )
    assert (
        scores.accuracy["tuned"] >= 0.75 and len(run.out.versions("base_network")) == 1
    )


@pytest.mark.job("image_dropout_uncertainty", "medium")
def test_dropout_uncertainty_is_higher_for_misclassified_images(run):
    result = run.rows
    np.testing.assert_allclose(matrix(result.mean_probs).sum(axis=1), 1)
    is_correct = result.predicted == result.label
    uncertainty = matrix(result.std_probs).max(axis=1)
    assert (
        is_correct.mean() >= 0.75
        and uncertainty[~is_correct].mean() > uncertainty[is_correct].mean() > 0
    )
