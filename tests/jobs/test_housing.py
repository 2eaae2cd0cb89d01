import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from fitloom.operators.splits import with_random_folds
from fitloom.plans.housing.preparation import RATIOS
from fitloom.sources.tables import DISTRICT_INPUTS, read_table
from tests.comparison import assert_same_rows, rms, add_intercept


def assert_rmse_is_reported_and_below(predictions, max_std_ratio):
    test_set = predictions[predictions.split == "test"]
    assert len(test_set) == math.ceil(len(predictions) / 5)
    assert test_set.rmse.max() <= max_std_ratio * test_set.actual.std()
    for _, group in predictions.groupby("split"):
        np.testing.assert_allclose(group.rmse, rms(group.predicted - group.actual))


@pytest.mark.job("housing_prepared_features", "odd")
def test_saved_pipeline_reproduces_features(spark, run):
    pipeline = run.out.load_model("preparation", PipelineModel)
    expected = run.result.drop_columns("split")
    actual_df = pipeline.transform(
        read_table(spark, str(run.data_dir), "districts")
    ).select(expected.column_names)
    assert_same_rows(actual_df.toArrow(), expected)
    assert len(run.written("feature_statistics")) == 11 + len(run.rows.indicators[0])


@pytest.mark.job("housing_value_model", "medium")
def test_best_forest_is_selected_and_evaluated_on_stratified_split(run):
    result = run.rows.merge(run.sql("FROM districts"), on="district_id")
    assert_rmse_is_reported_and_below(result, 0.7)
    held_out = (result.split == "test").groupby(
        np.ceil(result.median_income / 1.5).clip(upper=5).fillna(5)
    )
    assert (
        abs(held_out.sum() - held_out.size() * (result.split == "test").mean()) < 1
    ).all()
    best = run.written("candidates").sort_values("mean_mse").iloc[0]
    assert (
        best.is_best
        and (result.trees == best.trees).all()
        and (result.max_features == best.max_features).all()
    )
    assert run.written("importances").importance.sum() == pytest.approx(1)


@pytest.mark.job("housing_model_comparison", "medium")
def test_forest_outperforms_single_tree_in_cross_validation(run):
    labels = run.sql(
        "FROM districts WHERE isfinite(median_house_value)"
    ).median_house_value
    for _, folds in run.rows.sort_values("fold").groupby("model"):
        assert folds.row_count.tolist() == [
            len(chunk) for chunk in np.array_split(labels.to_numpy(), 10)
        ]
        np.testing.assert_allclose(folds.mean_rmse, folds.rmse.mean())
        np.testing.assert_allclose(folds.std_rmse, folds.rmse.std(ddof=0))
    mean_rmse = run.rows.groupby("model").rmse.mean()
    assert mean_rmse["forest"] < min(mean_rmse["tree"], 0.7 * labels.std())


@pytest.mark.job("housing_ratio_search", "medium")
def test_ratio_search_matches_reference_cross_validation(spark, run):
    districts = with_random_folds(
        read_table(spark, str(run.data_dir), "districts"), ["district_id"], 3
    ).toPandas()
    districts = districts.dropna(subset="median_house_value")

    def compute_fold_mse(excluded_ratio, fold):
        is_train = districts.fold != fold
        target = districts.median_house_value
        features = districts[list(DISTRICT_INPUTS)].fillna(
            districts[is_train].median(numeric_only=True)
        )
        for name in RATIOS.keys() - {excluded_ratio}:
            features[name] = features[RATIOS[name][0]] / features[
                RATIOS[name][1]
            ].replace(0, np.nan)
        features = features.join(pd.get_dummies(districts.ocean_proximity, dtype=float))
        features = add_intercept(
            (
                (features - features[is_train].mean())
                / features[is_train].std().replace(0, np.nan)
            ).fillna(0)
        )
        weights = np.linalg.lstsq(features[is_train], target[is_train])[0]
        return rms((features @ weights - target)[~is_train]) ** 2

    assert len(run.rows) == 4 and run.rows.is_best[run.rows.rmse.idxmin()]
    for row in run.rows.itertuples():
        assert row.rmse**2 == pytest.approx(
            np.mean([compute_fold_mse(row.left_out, fold) for fold in range(3)])
        )


@pytest.mark.job("housing_kernel_regression", "medium")
def test_best_kernel_candidate_is_selected_and_evaluated(run):
    assert_rmse_is_reported_and_below(run.rows, 0.75)
    candidates = run.written("candidates").sort_values("mean_r_squared")
    hyperparams = ["gamma", "c", "epsilon"]
    assert len(candidates) == 30 and (
        run.rows[hyperparams] == candidates[hyperparams].iloc[-1]
    ).all(axis=None)
