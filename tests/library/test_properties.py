"""Property-based tests for the ordering and quantile operators."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.operators.ordering import with_position
from fitloom.operators.quantiles import compute_column_quantiles
from fitloom.runtime import create_small_dataframe
from tests.comparison import values

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


@few_examples
@given(st.lists(st.none() | st.text(max_size=3), min_size=20, max_size=80))
def test_positions_follow_code_point_order_for_any_text(spark, texts):
    indexed_df = with_position(
        create_small_dataframe(spark, enumerate(texts), "id int, text string"),
        ["text", "id"],
    )
    expected = sorted(
        range(len(texts)), key=lambda i: (texts[i] is not None, texts[i] or "")
    )
    assert values(indexed_df, "id", "pos") == expected


@few_examples
@given(
    st.lists(st.floats(-1e12, 1e12) | st.just(math.nan), min_size=5), st.floats(0, 1)
)
def test_quantiles_are_exact_for_any_probability(spark, numbers, probability):
    df = create_small_dataframe(
        spark, [(number,) for number in [0.0, *numbers]], "x double"
    )
    actual = compute_column_quantiles(df, ["x"], [probability])["x"]
    np.testing.assert_allclose(
        actual, np.nanquantile([0.0, *numbers], probability), rtol=1e-9, atol=1e-3
    )
