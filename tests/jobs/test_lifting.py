import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from fitloom.plans import load_sql_definitions
from fitloom.plans.lifting.lines import INPUTS
from fitloom.plans.lifting.results import DEADLIFT, read_complete_results
from fitloom.sources.tables import LIFTS
from tests.comparison import (
    accuracy_score,
    is_hashed_to_test,
    matrix,
    rms,
    standardise,
    add_intercept,
)


def full_results(run, *required):
    return run.sql(
        f"FROM ({load_sql_definitions()['full_results']}) ORDER BY result_id"
    ).dropna(subset=list(required))


def load_train_and_validation(run):
    results = full_results(run, *INPUTS)
    is_val = results.result_id.map(is_hashed_to_test)
    return [
        (split[INPUTS].to_numpy(), split[DEADLIFT].to_numpy())
        for split in (results[~is_val], results[is_val])
    ]


@pytest.mark.job("polynomial_regression", "medium")
def test_polynomial_coefficients_match_least_squares(run):
    results = full_results(run, *INPUTS)
    age, bodyweight = standardise(results[["age", "bodyweight_kg"]].to_numpy()).T
    assert run.rows.groupby("degree").size().tolist() == [3, 6, 10]
    for _, terms in run.rows.groupby("degree"):
        features = np.column_stack(
            [
                age**term.age_power * bodyweight**term.weight_power
                for term in terms.itertuples()
            ]
        )
        expected = np.linalg.lstsq(features, results[DEADLIFT])[0]
        np.testing.assert_allclose(terms.coefficient, expected, rtol=1e-8)
        np.testing.assert_allclose(
            terms.rmse, rms(features @ expected - results[DEADLIFT])
        )


@pytest.mark.job("regularized_regression", "medium")
def test_regularised_weights_satisfy_optimality_conditions(run):
    results = full_results(run, *INPUTS)
    features = standardise(results[INPUTS].to_numpy())
    row_count = len(results)
    penalties = {
        "ridge_1": (0, 1 / row_count),
        "ridge_1000": (0, 1000 / row_count),
        "lasso_0.1": (0.1, 0),
    }
    penalties |= {"lasso_10": (10, 0), "elastic": (0.05, 0.05)}
    coefficients = run.rows.pivot(index="model", columns="term", values="coefficient")
    for model, (l1, l2) in penalties.items():
        weights = coefficients.loc[model, INPUTS].to_numpy()
        residuals = (
            results[DEADLIFT].to_numpy()
            - coefficients.intercept[model]
            - features @ weights
        )
        neg_gradient = features.T @ residuals / row_count - l2 * weights
        np.testing.assert_allclose(
            neg_gradient[weights != 0], l1 * np.sign(weights[weights != 0]), atol=1e-8
        )
        assert (
            np.all(np.abs(neg_gradient[weights == 0]) <= l1)
            and abs(residuals.mean()) < 1e-9
        )
    assert (coefficients.loc["lasso_10"] == 0).any()


@pytest.mark.job("early_stopping_descent", "odd")
def test_early_stopping_matches_numpy_gradient_descent(run):
    (train_features, y_train), (val_features, y_val) = load_train_and_validation(run)
    x_train = add_intercept(standardise(train_features))
    x_val = add_intercept(standardise(val_features, like=train_features))
    weights = np.zeros(5)
    errors = []
    weight_history = []
    best_index = 0
    while len(errors) < min(500, best_index + 11):
        weights = weights - 0.2 * x_train.T @ (x_train @ weights - y_train) / len(
            y_train
        )
        weight_history.append(weights)
        errors.append(
            (rms(x_train @ weights - y_train) ** 2, rms(x_val @ weights - y_val) ** 2)
        )
        best_index = (
            len(errors) - 1
            if errors[-1][1] < errors[best_index][1] - 0.01
            else best_index
        )
    rows = run.rows.sort_values("epoch")
    np.testing.assert_allclose(rows[["train_mse", "validate_mse"]], errors)
    assert rows.epoch[rows.is_best].tolist() == [best_index + 1]
    np.testing.assert_allclose(
        run.written("best_weights").coefficient, weight_history[best_index]
    )


@pytest.mark.job("learning_curve", "small")
def test_learning_curve_matches_separate_fits(run):
    (train_features, y_train), (val_features, y_val) = load_train_and_validation(run)
    assert sorted(run.rows.pct) == list(range(5, 101, 5))
    for row in run.rows.itertuples():
        assert row.train_rows == -(-len(y_train) * row.pct // 100)
        x_subset = add_intercept(train_features[: row.train_rows])
        weights = np.linalg.lstsq(x_subset, y_train[: row.train_rows])[0]
        assert row.train_rmse == pytest.approx(
            rms(x_subset @ weights - y_train[: row.train_rows])
        )
        assert row.validate_rmse == pytest.approx(
            rms(add_intercept(val_features) @ weights - y_val)
        )


@pytest.mark.job("minibatch_descent", "medium")
def test_minibatch_descent_converges_near_optimum(run):
    weight_col, lift_col = "bodyweight_kg", DEADLIFT
    results = run.sql(
        f"FROM lift_results WHERE isfinite({weight_col}) AND isfinite({lift_col}) AND {lift_col} > 0"
    )
    x = standardise(results[weight_col].to_numpy())
    y = results[lift_col]
    last_epoch = run.rows.set_index("epoch").loc[50]
    assert len(run.rows) == 50 and last_epoch.row_count == len(results)
    assert last_epoch.mse == pytest.approx(
        rms(last_epoch.intercept + last_epoch.slope * x - y) ** 2
    )
    assert last_epoch.mse <= 1.01 * rms(np.polyval(np.polyfit(x, y, 1), x) - y) ** 2


@pytest.mark.job("softmax_regression", "medium")
def test_softmax_probabilities_match_newton_solution(run):
    rows = run.rows.merge(full_results(run), on="result_id")
    x = add_intercept(standardise(rows[list(LIFTS)].to_numpy()))
    y = np.eye(4)[rows.label]
    penalty_mask = np.repeat([0.0, 1, 1, 1], 4)
    weights = np.zeros(16)
    for _ in range(25):
        exp_logits = np.exp(x @ weights.reshape(4, 4))
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        jacobian = np.einsum("nk,kl->nkl", probs, np.eye(4)) - np.einsum(
            "nk,nl->nkl", probs, probs
        )
        hessian = 10 * np.einsum("ni,nj,nkl->ikjl", x, x, jacobian).reshape(
            16, 16
        ) + np.diag(penalty_mask)
        weights -= np.linalg.lstsq(
            hessian, 10 * (x.T @ (probs - y)).ravel() + penalty_mask * weights
        )[0]
    np.testing.assert_allclose(matrix(rows.probs), probs, atol=0.002)
    assert (rows.predicted == matrix(rows.probs).argmax(axis=1)).all()


@pytest.mark.job("shuffle_three_way_split", "odd")
def test_three_way_split_shuffles_rows_and_splits_by_position(run):
    rows = run.rows.sort_values("pos")
    assert rows.pos.tolist() == list(range(600)) and rows.result_id.is_unique
    assert rows.split.tolist() == ["train"] * 480 + ["validate"] * 60 + ["test"] * 60
    assert abs(rows.pos.corr(rows.result_id)) < 0.15


@pytest.mark.job("deadlift_prediction", "medium")
def test_deadlift_models_are_accurate_and_match_after_reload(spark, run):
    rows = run.rows.set_index("result_id")
    test = rows[rows.split == "test"]
    assert len(test) == math.ceil(len(rows) / 5)
    scored_df = run.out.load_model("models", PipelineModel).transform(
        read_complete_results(spark, str(run.data_dir))
    )
    rescored = (
        scored_df.select("result_id", "linear", "tree", "forest")
        .toPandas()
        .set_index("result_id")
        .loc[rows.index]
    )
    for model in rescored:
        assert rms(test[f"pred_{model}"] - test.actual) <= 0.6 * rows.actual.std()
        np.testing.assert_allclose(rescored[model], rows[f"pred_{model}"])
    assert len(run.written("cross_validation")) == 9
    assert run.written("importances").set_index("place").feature[1] in LIFTS


@pytest.mark.job("deadlift_from_body", "medium")
def test_body_model_excludes_lift_features_and_matches_least_squares(run):
    rows = run.rows.merge(full_results(run), on="result_id")
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert rms(test.pred_forest - test.actual) <= 0.75 * rows.actual.std()
    bodyweight = train.bodyweight_kg.fillna(train.bodyweight_kg.median())
    x = add_intercept(
        np.column_stack(
            [
                train.age,
                bodyweight,
                train.sex == "M",
                train.sex == "F",
                train.tested == "Yes",
            ]
        )
    )
    expected_rmse = rms(x @ np.linalg.lstsq(x, train.actual)[0] - train.actual)
    assert rms(train.pred_linear - train.actual) == pytest.approx(expected_rmse)


@pytest.mark.job("deadlift_tree_regularisation", "medium")
def test_larger_min_leaf_size_reduces_overfitting(run):
    rows = run.rows.set_index("min_leaf_rows").sort_index()
    assert (
        rows.train_rmse.is_monotonic_increasing
        and rows.test_rmse[10] < rows.test_rmse[1]
    )


@pytest.mark.job("equipment_decision_surface", "medium")
def test_decision_surfaces_classify_equipment_accurately(run):
    lifters = full_results(run, "sex", "age").query("equipment in ('Raw', 'Multi-ply')")
    binned = lifters.assign(
        i=np.rint(lifters[DEADLIFT] * 99 / 600),
        j=np.rint(lifters.best3_bench_kg * 99 / 600),
    )
    assert run.rows.kernel.value_counts().to_dict() == {
        "polynomial": 10_000,
        "gaussian": 10_000,
    }
    for _, surface in run.rows.groupby("kernel"):
        np.testing.assert_allclose(
            surface[["deadlift_kg", "bench_kg"]], 600 * surface[["i", "j"]] / 99
        )
        labelled = binned.merge(surface, on=["i", "j"])
        assert accuracy_score(labelled.predicted, labelled.equipment) >= 0.87


@pytest.mark.job("equipment_vote_comparison", "medium")
def test_hard_and_soft_voting_accuracy_is_close_to_best_model(run):
    accuracy = run.rows.set_index("model").accuracy
    assert len(accuracy) == 5 and accuracy[["hard_vote", "soft_vote"]].min() >= max(
        0.9, accuracy.max() - 0.02
    )
