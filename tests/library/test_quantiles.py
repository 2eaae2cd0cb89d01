import math

import numpy as np
import pytest

from fitloom.operators.quantiles import (
    compute_column_medians,
    compute_column_quantiles,
    compute_group_quantiles,
)

PROBABILITIES = [0.0, 0.25, 0.5, 0.999, 1.0]


@pytest.mark.parametrize("sort_limit", [200_000, 20])
def test_column_quantiles_are_exact_above_and_below_sort_limit(table, sort_limit):
    rng = np.random.default_rng(1)
    columns = {
        "smooth": rng.lognormal(size=60_001),
        "tied": rng.integers(-2, 3, 60_001).clip(0) * 1.0,
    }
    df = table(
        "smooth double, tied double",
        [*zip(*columns.values()), (math.nan, None), (math.inf, -math.inf)],
    )
    actual = compute_column_quantiles(
        df.repartition(5), list(columns), PROBABILITIES, sort_limit
    )
    for name, column in columns.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(column, PROBABILITIES), rtol=1e-12
        )


def test_column_medians_with_few_or_no_finite_values(table):
    df = table(
        "two int, one double, none double", [(1, 5.0, None), (4, math.nan, math.inf)]
    )
    assert compute_column_medians(df, df.columns) == {
        "two": 2.5,
        "one": 5.0,
        "none": None,
    }
    assert compute_column_medians(df.limit(0), ["two"]) == {"two": None}


def test_group_quantiles_are_exact_for_large_and_small_groups(table):
    rng = np.random.default_rng(2)
    groups = {"hot": rng.normal(size=5000).round(2), "pair": [1.0, 2.0], None: [7.0]}
    df = table(
        "name string, x double",
        [(name, x) for name, xs in groups.items() for x in [*xs, math.nan]],
    )
    actual = compute_group_quantiles(
        df, "x", {f"q{i}": p for i, p in enumerate(PROBABILITIES)}, ["name"]
    ).collect()
    assert len(actual) == len(groups)
    for name, *quantiles in actual:
        np.testing.assert_allclose(
            quantiles, np.quantile(groups[name], PROBABILITIES), atol=1e-12
        )
