"""Tests for the polynomial preprocessing used to compare pipelines in shared passes."""

import numpy as np
import pytest
from pyspark.ml import Pipeline

from fitloom.ml import features
from fitloom.ml.features import FeatureAssembler, PolynomialFeatures, VectorStandardiser
from tests.comparison import values


def build_polynomial_pipeline(degree):
    return Pipeline(
        stages=[
            FeatureAssembler(columns=list("xyz")),
            PolynomialFeatures(width=3, degree=degree),
            VectorStandardiser(),
        ]
    )


@pytest.fixture
def ball(table):
    points = np.random.default_rng(4).normal(size=(300, 4))
    is_inside = np.square(points).sum(axis=1) < 3.4
    folds = [None] * 10 + [0] * 110 + [1] * 180
    records = [
        (i, *points[i, :3], int(is_inside[i]), fold) for i, fold in enumerate(folds)
    ]
    return table(
        "id int, x double, y double, z double, label int, fold int", records
    ).repartitionByRange(2, "id")


def test_matrix_form_matches_pipeline_transform(ball):
    model = build_polynomial_pipeline(3).fit(ball)
    points = ball.orderBy("id").toPandas()[list("xyz")].to_numpy()
    assert np.array_equal(
        features.matrix_form(model)(points),
        values(model.transform(ball), "features", "id"),
    )


def test_scaling_preserves_nulls_and_vector_lengths(table):
    df = table(
        "id int, features array<double>",
        [(0, [3.0, 4.0]), (1, [None, 6.0]), (2, [5.0]), (3, None), (4, [])],
    )
    model = VectorStandardiser().fit(df)
    assert values(model.transform(df), "features", "id") == [
        [-1.0, -1.0],
        [None, 1.0],
        [1.0],
        None,
        [],
    ]
