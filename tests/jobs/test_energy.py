import math

import numpy as np
import pandas as pd
import pytest
from fitloom.plans import load_sql_definitions


@pytest.mark.job("split_readings_by_building", "medium")
def test_stratified_split_allocates_test_rows_by_largest_remainder(run):
    result = run.rows
    stratum_sizes = result.groupby("building_id").size()
    num_test_rows = math.ceil(len(result) / 5)
    quotas, remainders = divmod(stratum_sizes * num_test_rows, len(result))
    quotas[
        remainders.sort_values(ascending=False, kind="stable").index[
            : num_test_rows - quotas.sum()
        ]
    ] += 1
    assert (
        len(result) == len(run.sql("FROM meter_readings"))
        and result.reading_id.is_unique
    )
    assert (result.split == "test").groupby(
        result.building_id
    ).sum().to_dict() == quotas.to_dict()
    assert (result.stratum_test_rows == result.building_id.map(quotas)).all()
    assert (result.stratum_rows == result.building_id.map(stratum_sizes)).all()


@pytest.mark.job("sample_readings", "odd")
def test_sample_returns_exactly_one_fifth_of_rows_unchanged(run):
    readings = run.sql("FROM meter_readings").set_index("reading_id")
    sample = run.rows.set_index("reading_id")
    assert (
        sorted(sample.draw_no) == list(range(len(readings) // 5))
        and sample.index.is_unique
    )
    pd.testing.assert_frame_equal(
        sample.drop(columns="draw_no"), readings.loc[sample.index]
    )
    assert np.mean(sample.index) == pytest.approx(np.mean(readings.index), rel=0.05)


@pytest.mark.job("approx_reading_quantiles", "medium")
def test_approximate_quantiles_are_within_rank_error_bound(run):
    readings = (
        run.sql("FROM meter_readings WHERE isfinite(meter_reading)")
        .groupby("meter")
        .meter_reading
    )
    assert len(run.rows) == 5 * readings.ngroups
    for row in run.rows.itertuples():
        group = readings.get_group(row.meter)
        target_rank = len(group) * row.pct / 100
        tolerance = 0.001 * len(group) + 1
        assert row.value_count == len(group) and (group == row.estimate).any()
        assert (
            (group < row.estimate).sum() + 1 - tolerance
            <= target_rank
            <= (group <= row.estimate).sum() + tolerance
        )
