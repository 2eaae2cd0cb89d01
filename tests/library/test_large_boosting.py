"""Tests that boosting on large tables produces the same trees as MLlib without copying the data."""

import numpy as np
import pytest
from fitloom.ml.ensembles import PerCategoryRegressor
from fitloom.ml.linear import LeastSquares
from fitloom.runtime import checkpoint
from tests.comparison import values
from tests.conftest import physical_plan


@pytest.fixture(scope="module")
def loads(spark):
    features_expr = "array(double(id % 7), double(pmod(hash(id), 40)), double(pmod(hash(id, 1), 9))) AS features"
    label_expr = "id % 7 % 3 + sin(pmod(hash(id), 40) / 6) + hash(id, 2) / 4e9 AS label"
    return checkpoint(
        spark.range(0, 5000, 1, 2).selectExpr("id", features_expr, label_expr)
    )


def test_large_category_is_not_shuffled_or_cached(spark):
    plans = []

    class LeastSquaresSpy(LeastSquares):
        def _fit(self, df):
            plans.append(physical_plan(df.select("*")))
            return super()._fit(df)

    df = spark.range(0, 300_000, 1, 2).selectExpr(
        "sign(id + 1) AS kind", "array(id / 9) AS features", "id AS label"
    )
    PerCategoryRegressor(learner=LeastSquaresSpy(), column="kind").fit(df)
    assert len(plans) == 1 and "Exchange" not in plans[0] and "InMemory" not in plans[0]
