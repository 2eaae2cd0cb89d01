"""Tests for learning curves, the polynomial degree search and the Q-network against NumPy reference results."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from fitloom.ml.q_network import QNetworkModel
from fitloom.sources.tables import DISTRICT_INPUTS
from tests.comparison import accuracy_score, is_hashed_to_test, matrix, rms


@pytest.mark.job("housing_overfitting_curves", "medium")
def test_learning_curves_match_numpy_polynomial_fits(run):
    districts = run.sql("FROM districts ORDER BY district_id").dropna(
        subset=[*DISTRICT_INPUTS, "median_house_value"]
    )
    is_val = districts.district_id.map(is_hashed_to_test)
    for row in run.rows.query("model != 'forest'").itertuples():
        train, degree = districts[~is_val][: row.train_rows], (
            1 if row.model == "line" else 10
        )
        model = np.polynomial.Chebyshev.fit(
            train.median_income, train.median_house_value, degree
        )
        errors = [
            rms(model(split.median_income) - split.median_house_value)
            for split in (train, districts[is_val])
        ]
        assert [row.train_rmse, row.validate_rmse] == pytest.approx(errors, rel=1e-4)
    assert sorted(set(run.rows.train_rows)) == [16, 64, 256, 1024, (~is_val).sum()]
    assert (
        run.rows.nlargest(3, "train_rows").set_index("model").validate_rmse.idxmin()
        == "forest"
    )


@pytest.mark.job("polynomial_classifier_search", "medium")
def test_best_degree_pipeline_is_saved_and_scores_raw_input(spark, run):
    rows = run.rows
    scores = run.written("candidates").set_index("degree").sort_index().mean_accuracy
    test = rows.query("split == 'test'")
    assert (rows.degree == scores.idxmax()).all() and (
        rows.predicted == (rows.margin > 0)
    ).all()
    assert accuracy_score(test.predicted, test.label) == pytest.approx(
        run.written("test_accuracy").accuracy[0]
    )
    assert accuracy_score(test.predicted, test.label) >= 0.9
    raw_df = spark.read.parquet(str(run.data_dir / "lift_results.parquet")).filter(
        f"result_id = {rows.result_id[0]}"
    )
    scored_df = run.out.load_model("classifier", PipelineModel).transform(raw_df)
    assert scored_df.first().predicted_margin == pytest.approx(rows.margin[0])


@pytest.mark.job("pole_q_network", "medium")
def test_q_network_fits_td_targets_and_learns_corrective_actions(table, run):
    steps = run.sql(
        "SELECT DISTINCT episode_id, step, state, reward, done FROM episode_steps WHERE env = 'pole'"
    )
    rows = run.rows.merge(steps, on=["episode_id", "step"], validate="one_to_one")
    np.testing.assert_allclose(
        rows.target, rows.reward.fillna(0) + 0.95 * rows.next_value * ~rows.done
    )
    action_values = rows.q_0.where(rows.action == 0, rows.q_1)
    states = matrix(rows.state)
    assert (
        5 < action_values.mean() < 30
        and rms(action_values - rows.target) ** 2 <= 0.3 * rows.target.var()
    )
    is_falling = (np.abs(states[:, 2]) > 0.1) & (states[:, 2] * states[:, 3] > 0)
    assert accuracy_score(rows.greedy[is_falling], states[is_falling, 2] > 0) >= 0.7
    scored_df = run.out.load_model("q_network", QNetworkModel).transform(
        table("state array<double>", [states[0]])
    )
    assert scored_df.first().q_values == pytest.approx([rows.q_0[0], rows.q_1[0]])
