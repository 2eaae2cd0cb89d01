import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitloom.functions import arrays, hashing, labels, numeric
from fitloom.operators.splits import split_by_hash
from tests.comparison import is_hashed_to_test

NAN, INF = math.nan, math.inf


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression over column `x` for each input value."""
    return lambda expr, dtype, inputs: [
        row[0] for row in table(f"x {dtype}", inputs).select(expr).collect()
    ]


def test_non_finite_values_are_treated_as_null(apply):
    inputs = [1.5, 0.0, -2.0, NAN, INF, -INF, None]
    assert apply(numeric.finite_or_null("x"), "double", inputs) == [
        1.5,
        0.0,
        -2.0,
        None,
        None,
        None,
        None,
    ]
    assert apply(numeric.is_finite("x"), "double", inputs) == [True] * 3 + [False] * 4
    assert apply(numeric.is_positive("x"), "double", inputs) == [True] + [False] * 6
    assert apply(numeric.safe_divide(lit(3.0), "x"), "double", inputs) == [
        2.0,
        None,
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_capped_bucket_and_bin_index(apply):
    assert apply(
        numeric.capped_bucket(col("x") / 1.5), "double", [1.5, 1.6, 9.0, None, NAN]
    ) == [1, 2, 5, 5, 5]
    assert apply(
        numeric.bin_index("x", 0, 10, 5), "double", [0.0, 1.9, 2.0, 10.0, NAN]
    ) == [0, 0, 1, 4, None]


def test_huber_loss_and_invert_log_target(apply):
    errors = [0.1, 0.5, -1.8, 0.2]
    assert apply(numeric.huber_loss(col("x")), "double", errors) == pytest.approx(
        [0.005, 0.125, 1.3, 0.02]
    )
    assert apply(
        numeric.invert_log_target("x"), "double", [math.log(3), -1.0, None]
    ) == pytest.approx([2, 0, None])


def test_is_finite_vector_requires_expected_length_and_finite_elements(apply):
    vectors = [
        [1.0, 2.0],
        [1.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, INF],
        [-INF, 1.0],
        [],
        None,
    ]
    for dtype in ("array<double>", "array<float>"):
        assert (
            apply(arrays.is_finite_vector("x", 2), dtype, vectors)
            == [True] + [False] * 7
        )


def test_array_functions(apply):
    assert apply(arrays.argmax("x"), "array<int>", [[1, 7, 7], [3]]) == [1, 0]
    assert apply(arrays.reshape("x", 2), "array<int>", [[1, 2, 3, 4], []]) == [
        [[1, 2], [3, 4]],
        [],
    ]
    assert apply(
        arrays.prepend_bias(arrays.divide_elements("x", 2)), "array<int>", [[1, 4]]
    ) == [[1, 0.5, 2]]
    assert apply(arrays.one_hot("x", 2), "int", [1, 5, None]) == [
        [0, 1],
        [0, 0],
        [0, 0],
    ]


def test_hash_split_matches_hashlib(apply):
    ids = [*range(40), -1, 2**63 - 1, -(2**63)]
    assert apply(hashing.md5_last_byte("x"), "bigint", range(6)) == [
        116,
        203,
        100,
        244,
        18,
        16,
    ]
    assert apply(split_by_hash("x") == "test", "bigint", [*ids, None]) == [
        *map(is_hashed_to_test, ids),
        None,
    ]


def test_hash_samples_have_expected_moments_and_are_uncorrelated_across_salts(spark):
    columns = [
        hashing.hash_uniform(["id"], 1, "a"),
        hashing.hash_uniform(["id"], 1, "b"),
        hashing.normal(["id"], 1, "a"),
    ]
    samples = np.array(spark.range(20_000).select(*columns).collect())
    np.testing.assert_allclose(samples.mean(axis=0), [0.5, 0.5, 0], atol=0.02)
    np.testing.assert_allclose(samples.var(axis=0), [1 / 12, 1 / 12, 1], rtol=0.04)
    np.testing.assert_allclose(np.corrcoef(samples.T), np.eye(3), atol=0.03)


def test_labels_are_encoded_and_prefixes_stripped(apply):
    assert apply(labels.class_index("x", [0, 1, 7]), "int", [7, 0, 5, None]) == [
        2,
        0,
        None,
        None,
    ]
    assert apply(labels.one_vs_rest("x", "M"), "string", ["M", "m"]) == [1, 0]
    assert apply(labels.strip_prefix("x"), "string", ["É12", "C", None]) == [
        "12",
        "",
        None,
    ]
