import inspect
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from fitloom import __main__ as command_line
from fitloom.plans import get_all_jobs


@pytest.mark.job("calibrate_scores", "medium")
def test_platt_scaling_minimises_smoothed_cross_entropy(run):
    predictions = run.written("calibrated_predictions").groupby("model")
    assert run.rows.slope.isna().tolist() == (run.rows.positives == 0).tolist()
    for model in run.rows.dropna().itertuples():
        rows = predictions.get_group(model.model)
        targets = np.where(
            rows.is_positive,
            (model.positives + 1) / (model.positives + 2),
            1 / (model.negatives + 2),
        )
        errors = rows.probability - targets
        assert len(rows) == model.positives + model.negatives
        assert (errors.sum(), errors @ rows.score) == pytest.approx((0, 0), abs=1e-7)


@pytest.mark.job("generated_training_sets", "medium")
def test_synthetic_datasets_match_expected_shapes_and_noise(run):
    line, parabola, moons = (
        run.rows[run.rows["shape"] == shape] for shape in ("line", "parabola", "moons")
    )
    assert (
        sorted(line.row_no)
        == sorted(moons.row_no)
        == list(range(len(run.sql("FROM districts"))))
    )
    for rows, true_coefs in ((line, [3, 4]), (parabola, [0.5, 1, 2])):
        np.testing.assert_allclose(
            np.polyfit(rows.x1, rows.y, len(true_coefs) - 1), true_coefs, atol=0.12
        )
        assert np.std(rows.y - np.polyval(true_coefs, rows.x1)) == pytest.approx(
            1, abs=0.05
        )
    angle = np.pi * (moons.row_no // 2) / (len(moons) / 2 - 1)
    sign = 1 - 2 * moons.y
    noise = np.array(
        [
            moons.x1 - moons.y - sign * np.cos(angle),
            moons.x2 - moons.y / 2 - sign * np.sin(angle),
        ]
    )
    np.testing.assert_allclose(
        noise @ noise.T / len(moons), 0.15**2 * np.eye(2), atol=0.002
    )


def test_every_job_is_documented_and_requires_only_spark_and_data_dir():
    catalogue = (Path(__file__).parents[2] / "JOBS.md").read_text(encoding="utf-8")
    for name, job in get_all_jobs().items():
        assert f"`{name}`" in catalogue
        params = inspect.signature(job).parameters.values()
        assert job.__doc__ and [
            param.name for param in params if param.default is param.empty
        ] == ["spark", "data_dir"]


def test_cli_writes_job_output_and_validates_parameters(
    spark, data_dirs, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)
    arguments = [
        "lift_histograms",
        "--data",
        str(data_dirs["small"]),
        "--output",
        str(tmp_path),
    ]
    assert (
        len(pd.read_parquet(command_line.run([*arguments, "--set", "bins=4"]))) == 5 * 4
    )
    with pytest.raises(SystemExit):
        command_line.run([*arguments, "--set", "colour=red"])


# Job name -> (source table, key column, columns to corrupt in the test split, prediction columns).
INVALID_INPUT_CASES = {
    "bagged_trees": (
        "tumours",
        "sample_id",
        ["radius_mean", "area_worst"],
        ["single_tree", "p_bagging", "p_pasting"],
    ),
    "deadlift_from_body": (
        "lift_results",
        "result_id",
        ["age", "bodyweight_kg"],
        ["pred_linear", "pred_forest"],
    ),
    "housing_kernel_regression": (
        "districts",
        "district_id",
        ["median_income", "median_house_value"],
        ["predicted"],
    ),
}


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.job(name, "medium"))
        for name in INVALID_INPUT_CASES
    ],
)
def test_held_out_rows_do_not_leak_into_training(spark, run, tmp_path, name):
    table, key, corrupted_cols, prediction_cols = INVALID_INPUT_CASES[name]
    rows = run.sql(f"FROM {table}")
    before = run.rows.set_index(key).sort_index()
    rows.loc[rows[key].isin(before.index[before.split == "test"]), corrupted_cols] *= 7
    rows.to_parquet(tmp_path / f"{table}.parquet")
    after = (
        get_all_jobs()[name](spark, str(tmp_path))
        .toPandas()
        .set_index(key)
        .sort_index()
    )
    is_train = before.split == "train"
    np.testing.assert_allclose(
        after[is_train][prediction_cols], before[is_train][prediction_cols], rtol=1e-9
    )
    assert not np.allclose(after[prediction_cols], before[prediction_cols])
