from datetime import datetime

import numpy as np
import pytest

from fitloom.operators.episodes import (
    sample_replay_batches,
    build_step_windows,
    with_advantages,
    with_discounted_returns,
)
from fitloom.operators.q_values import (
    iterate_q_values,
    solve_q_values,
    with_greedy_action,
)
from fitloom.runtime import create_small_dataframe
from tests.comparison import values

STEPS_SCHEMA = "episode_id bigint, step int, env string, reward double"
EDGES_SCHEMA = (
    "state_id bigint, action int, next_state_id bigint, prob double, reward double"
)


@pytest.mark.parametrize(
    ("discount", "chunk_steps"),
    [(0.95, 4096), (0.95, 7), (0.001, 4096), (0.0, 4096), (1.0, 500)],
)
def test_discounted_returns_for_long_episode_with_missing_steps(
    table, discount, chunk_steps
):
    rng = np.random.default_rng(7)
    steps = np.sort(rng.choice(40_000, 20_000, replace=False))
    rewards = rng.normal(size=len(steps))
    expected = rewards.copy()
    for i in reversed(range(len(rewards) - 1)):
        expected[i] += discount * expected[i + 1]
    steps_df = table(
        STEPS_SCHEMA,
        [(1, step, "maze", reward) for step, reward in zip(steps, rewards)],
    )
    returns_df = with_discounted_returns(steps_df, discount, chunk_steps)
    np.testing.assert_allclose(
        values(returns_df, "discounted_return", "step"), expected, atol=1e-9
    )


def test_advantages_are_standardised_per_environment(table):
    df = table(
        STEPS_SCHEMA,
        [
            (1, 0, "a", 1.0),
            (1, 1, "a", 2.0),
            (2, 2, "a", 8.0),
            (3, 3, "b", 0.1),
            (4, 4, "b", 0.1),
        ],
    )
    advantages = values(with_advantages(df, 0.5), "advantage", "step")
    assert advantages == pytest.approx([-(0.5**0.5), -(0.5**0.5), 2**0.5, None, None])


def test_windows_span_chunk_boundaries_but_not_missing_steps(table):
    steps = [-1, 0, 1, 2, 3, 5, 6, 7, 2**31 - 1]
    steps_df = table(STEPS_SCHEMA, [(1, step, "pole", float(step)) for step in steps])
    windows = values(
        build_step_windows(steps_df, 3, ["reward"], chunk_steps=2), "reward", "step"
    )
    assert windows == [[-1, 0, 1], [0, 1, 2], [1, 2, 3], [5, 6, 7]]


def test_replay_samples_all_steps_when_buffer_is_not_full(table):
    records = [
        (1, step, "pole", 0.0, datetime(2017, 1, 1, 9 - step))
        for step in (0, 0, 0, 1, 2)
    ]
    steps_df = table(f"{STEPS_SCHEMA}, logged_at timestamp_ntz", records)
    assert set(values(sample_replay_batches(steps_df, 10, 5, 10), "step")) == {0, 1, 2}
    assert set(values(sample_replay_batches(steps_df, 2, 5, 10), "step")) == {0, 1}


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_q_value_iteration_matches_numpy(request, session):
    rng = np.random.default_rng(8)
    probabilities = rng.dirichlet(np.ones(5), (4, 2))
    rewards = rng.normal(size=(4, 2, 5))
    records = [
        (*index, probabilities[index], rewards[index])
        for index in np.ndindex(rewards.shape)
    ]
    expected = np.zeros((4, 2))
    for _ in range(9):
        expected = (
            probabilities * (rewards + 0.9 * np.append(expected.max(axis=1), 0))
        ).sum(axis=2)
    q_table = iterate_q_values(
        create_small_dataframe(request.getfixturevalue(session), records, EDGES_SCHEMA),
        [0.9],
        9,
    )
    rows = with_greedy_action(q_table).orderBy("state_id", "action").toPandas()
    np.testing.assert_allclose(rows.q_value, expected.ravel())
    assert rows.action[rows.is_greedy].tolist() == expected.argmax(axis=1).tolist()


def test_q_values_converge_within_tolerance(table):
    transitions_df = table(EDGES_SCHEMA, [(0, 0, 0, 1.0, 1.0), (0, 1, None, 1.0, -3.0)])
    assert values(
        solve_q_values(transitions_df, 0.5, 1e-3), "q_value", "action"
    ) == pytest.approx([2, -3], abs=1e-3)
