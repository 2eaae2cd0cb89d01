"""Test that a Q-network computes targets once per block per epoch, not per sweep or mini-batch."""

import pytest

from fitloom.ml import q_network
from fitloom.ml.outcomes import ConvergenceWarning


def test_targets_are_computed_once_per_epoch(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    with_targets = q_network._with_targets

    def with_targets_spy(*args):
        call_count.add(1)
        return with_targets(*args)

    monkeypatch.setattr(q_network, "_with_targets", with_targets_spy)
    state_exprs = "array(sin(id)) AS state", "array(sin(id + 1)) AS next_state"
    steps_df = spark.range(0, 500, 1, 1).selectExpr(
        *state_exprs, "int(id % 2) AS action", "1D AS reward", "id % 9 = 0 AS done"
    )
    with pytest.warns(ConvergenceWarning):
        q_network.QNetwork(actions=2, hidden=[4], epochs=2).fit(steps_df)
    assert call_count.value == 2
