"""Tests that each job's side outputs are consistent with its main result."""

import numpy as np
import pytest


@pytest.mark.job("energy_zero_cleanup", "odd")
def test_readings_are_routed_to_outputs_by_verdict(run):
    tables = {
        "kept": "kept_readings",
        "bad_zero": "bad_zero_ids",
        "unknown_meter": "quarantined_readings",
    }
    for verdict, name in tables.items():
        assert sorted(run.written(name).reading_id) == sorted(
            run.rows.reading_id[run.rows.verdict == verdict]
        )
    assert (
        run.written("meter_errors").row_count.sum()
        == len(run.written("quarantined_readings"))
        > 0
    )


@pytest.mark.job("lift_clean_encode", "odd")
def test_dictionary_encoding_round_trips(run):
    rows = run.rows.merge(run.sql("SELECT result_id, sex, equipment FROM lift_results"))
    for code, column in {
        "sex_code": "sex",
        "equipment_code": "equipment",
        "equipment_seen_code": "equipment",
    }.items():
        assert (
            rows[code]
            .map(run.written(f"{code}_dictionary").set_index("code").text)
            .equals(rows[column])
        )


@pytest.mark.job("narrow_tables_by_content", "odd")
def test_downcast_table_preserves_values(run):
    before, after = (
        rows.set_index("result_id").sort_index()
        for rows in (run.sql("FROM lift_results"), run.written("lift_results"))
    )
    text_by_code = (
        run.written("lift_results_equipment_dictionary").set_index("code").text
    )
    assert list(map(text_by_code.get, after.equipment)) == before.equipment.tolist()
    np.testing.assert_array_equal(after.age, before.age.astype(np.float32), strict=True)


@pytest.mark.job("image_vector_source", "odd")
def test_every_image_is_in_a_split_or_quarantined_with_a_reason(run):
    written_ids = [
        image_id
        for name in ("train", "test", "quarantine")
        for image_id in run.written(name).image_id
    ]
    assert sorted(written_ids) == sorted(run.sql("FROM digit_images").image_id)
    assert set(run.written("quarantine").reason) == {
        "wrong_length",
        "bad_pixels",
        "bad_label",
    }


@pytest.mark.job("q_value_iteration", "odd")
def test_policy_has_one_action_per_state_and_discount(run):
    key_cols = ["discount_pct", "state_id"]
    assert sorted(run.written("policy").set_index(key_cols).index) == sorted(
        run.rows.groupby(key_cols).groups
    )


@pytest.mark.job("td_targets", "odd")
def test_reported_mse_matches_mean_of_squared_errors(run):
    assert run.written("td_error").mse[0] == pytest.approx(
        run.rows.squared_error.mean()
    )


@pytest.mark.job("roc_auc", "odd")
def test_auc_matches_area_under_written_roc_curve(run):
    curves = (
        run.written("roc_curves")
        .sort_values("threshold", ascending=False)
        .groupby("model")
    )
    for model in run.rows.dropna().itertuples():
        curve = curves.get_group(model.model)
        assert model.auc == pytest.approx(
            np.trapezoid(
                [0, *curve.true_positive_rate], [0, *curve.false_positive_rate]
            )
        )


@pytest.mark.job("stream_episode_returns", "odd")
def test_progress_matches_episode_aggregates(run):
    progress = run.written("episode_progress").sort_values("env")
    episodes = run.rows.groupby("env")
    assert progress.episode_count.tolist() == episodes.size().tolist()
    np.testing.assert_allclose(progress.mean_return, episodes.episode_return.mean())
