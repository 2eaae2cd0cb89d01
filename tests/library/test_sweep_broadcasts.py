"""Test that state values are not broadcast when their total size across sweeps exceeds the limit."""

import pytest

from fitloom.operators import q_values
from fitloom.operators.joins import BROADCAST_LIMIT_CONF_KEY, LookupJoinStrategy
from tests.comparison import values


@pytest.fixture
def ring(spark, monkeypatch):
    """Return a cycle of 50 states (about 2,400 bytes in total) with a reward of 1 per transition."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_CONF_KEY, "5000")
    original_join = LookupJoinStrategy.join

    def checked_join(strategy, facts_df, *args):
        assert not (strategy.broadcast and facts_df.sparkSession is session)
        return original_join(strategy, facts_df, *args)

    monkeypatch.setattr(LookupJoinStrategy, "join", checked_join)
    columns = [
        "id AS state_id",
        "0 AS action",
        "(id + 1) % 50 AS next_state_id",
        "1D AS prob",
        "1D AS reward",
    ]
    return session.range(50).selectExpr(*columns)


def test_solve_q_values_applies_broadcast_limit_across_sweeps(ring):
    assert values(q_values.solve_q_values(ring, 0.2, 0.01), "q_value") == pytest.approx(
        [1.25] * 50, abs=0.01
    )


def test_iterate_q_values_applies_broadcast_limit_across_sweeps(ring):
    assert values(q_values.iterate_q_values(ring, [0.5], 4), "q_value") == [1.875] * 50
