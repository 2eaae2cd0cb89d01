import itertools

import numpy as np
import pandas as pd
import pytest

from fitloom.operators.timeseries import (
    apply_in_order,
    interpolate_gaps,
    compute_run_lengths,
)
from tests.comparison import values


def test_interpolate_gaps_matches_numpy_interp(table):
    rng = np.random.default_rng(3)
    hours = np.sort(rng.choice(np.arange(5, 190), 60, replace=False))
    levels = np.where(rng.random(60) < 0.3, np.nan, rng.normal(size=60))
    observations = [
        ("a", hour, None if np.isnan(level) else level)
        for hour, level in zip(hours, levels)
    ]
    df = table(
        "series string, hour bigint, level double", [*observations, ("empty", 3, None)]
    )
    filled_pdf = (
        interpolate_gaps(df, ["series"], "hour", ["level"], range(200))
        .orderBy("series", "hour")
        .toPandas()
    )
    is_observed = ~np.isnan(levels)
    np.testing.assert_allclose(
        filled_pdf.level[:200],
        np.interp(range(200), hours[is_observed], levels[is_observed]),
    )
    assert (
        filled_pdf.hour[filled_pdf.had_level == 1].tolist()
        == hours[is_observed].tolist()
    )
    assert len(filled_pdf) == 400 and filled_pdf.level[200:].isna().all()


def test_runs_are_merged_across_buckets(table):
    rng = np.random.default_rng(4)
    series = {
        "mixed": np.repeat(
            rng.choice(np.array([True, False, None]), 40), rng.integers(1, 150, 40)
        ).tolist(),
        "constant": [True] * 1500,
        "single": [None],
    }
    records = [
        (name, time, flag)
        for name, flags in series.items()
        for time, flag in enumerate(flags)
    ]
    expected = set()
    for name, flags in series.items():
        for run_id, (flag, run) in enumerate(
            itertools.groupby(range(len(flags)), flags.__getitem__), start=1
        ):
            times = list(run)
            expected.add((name, run_id, flag, len(times), times[0], times[-1]))
    actual = compute_run_lengths(
        table("name string, time int, flag boolean", records),
        ["name"],
        ["time"],
        "flag",
    ).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_apply_in_order_includes_lookback_rows_across_chunk_boundaries(table):
    levels = np.random.default_rng(5).normal(size=100)
    df = table(
        "name string, time int, level double",
        [("a", time, level) for time, level in enumerate(levels)],
    )

    def moving_sum(chunk):
        assert len(chunk) <= 9
        return chunk.level.rolling(3, min_periods=1).sum()

    actual_df = apply_in_order(
        df, ["name"], ["time"], moving_sum, "total double", look_back=2, chunk_rows=7
    )
    assert values(actual_df, "total", "time") == pytest.approx(
        pd.Series(levels).rolling(3, min_periods=1).sum().tolist()
    )
