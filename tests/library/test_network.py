import numpy as np
import pytest

from fitloom.ml.network import DenseNetwork, Layers
from fitloom.operators.metrics import accuracy
from fitloom.runtime import checkpoint
from fitloom.sources.generated import make_two_moons
from tests.comparison import values

NETWORK_PARAMS = {"hidden": [16, 8], "learning_rate": 0.02, "sweeps": 3}


@pytest.fixture(scope="module")
def moons(spark):
    return checkpoint(
        make_two_moons(spark, 600)
        .selectExpr("row_no", "array(x1, x2) AS features", "y AS label")
        .coalesce(2)
    )


@pytest.fixture(scope="module")
def fitted(moons):
    return DenseNetwork(**NETWORK_PARAMS, epochs=6).fit(moons)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(10)
    widths = [3, 4, 4, 2]
    weights = rng.normal(size=len(Layers.random(widths, 0).values))
    points = rng.normal(size=(5, 3))
    labels = np.array([0, 1, 1, 0, 1])

    def mean_loss(params):
        return Layers(widths, params).loss_and_gradient(points, labels)[0] / len(labels)

    numerical_gradient = [
        (mean_loss(weights + delta) - mean_loss(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        Layers(widths, weights).loss_and_gradient(points, labels)[1],
        numerical_gradient,
        atol=1e-6,
    )


def test_network_learns_nonlinear_decision_boundary(fitted, moons):
    assert (
        fitted.transform(moons).agg(accuracy("label", "prediction")).first()[0] > 0.95
    )


def test_resumed_training_matches_uninterrupted_training(fitted, moons):
    partial_model = DenseNetwork(**NETWORK_PARAMS, epochs=3).fit(moons)
    resumed_model = DenseNetwork(**NETWORK_PARAMS, epochs=6).train(
        moons, resume=partial_model
    )
    np.testing.assert_array_equal(resumed_model.settings.values, fitted.settings.values)


def test_fine_tuning_preserves_frozen_layers_and_base_model(fitted, moons):
    original_weights = fitted.settings.values.copy()
    fine_tuned = DenseNetwork(
        **NETWORK_PARAMS,
        classes=3,
        epochs=1,
        base=fitted,
        reused_layers=2,
        frozen_layers=1
    ).fit(moons)
    (first, second, last), (base_first, base_second, _) = (
        fine_tuned.layers().matrices(),
        fitted.layers().matrices(),
    )
    assert (
        np.array_equal(first, base_first)
        and not np.array_equal(second, base_second)
        and last.shape == (9, 3)
    )
    np.testing.assert_array_equal(fitted.settings.values, original_weights)


def test_dropout_masks_depend_only_on_key_and_seed(fitted, moons):
    def compute_stddevs(df, seed):
        return values(
            fitted.with_dropout_spread(df, ["row_no"], 0.2, 10, seed),
            "std_probs",
            "row_no",
        )

    assert (
        compute_stddevs(moons, 1)[:50]
        == compute_stddevs(moons.filter("row_no < 50").repartition(3), 1)
        != compute_stddevs(moons, 2)[:50]
    )
