"""Test that time block assignment is exact and does not shuffle the input rows."""

import pytest

from fitloom.operators.splits import TimeFolds, with_folds
from tests.comparison import values
from tests.conftest import physical_plan


@pytest.mark.parametrize("count", [0, 5, 100])
def test_blocks_are_assigned_without_shuffle(spark, count):
    df = spark.range(count).selectExpr(
        "id", "nullif(id * 7 % 10, 3) AS hour", "repeat('x', id) AS payload"
    )
    blocks_df = TimeFolds().assign(df, ["hour", "id"])
    assert "Window" not in physical_plan(blocks_df)
    assert values(blocks_df, "block", "id") == values(
        with_folds(df, ["hour", "id"], 12), "fold", "id"
    )


def test_blocks_are_balanced_with_duplicate_keys(spark):
    blocks_df = TimeFolds().assign(
        spark.range(36).selectExpr("id % 2 AS hour"), ["hour"]
    )
    assert dict(blocks_df.groupBy("block").count().collect()) == dict.fromkeys(
        range(12), 3
    )
