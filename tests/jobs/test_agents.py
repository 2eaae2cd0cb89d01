import numpy as np
import pytest

from fitloom.plans import load_sql_definitions
from tests.comparison import accuracy_score


def steps(run):
    return run.sql(load_sql_definitions()["distinct_steps"])


@pytest.mark.job("q_learning_from_log", "medium")
def test_q_values_match_value_iteration(run):
    transitions = (
        steps(run).query("env == 'maze'").dropna(subset=["state_id", "next_state_id"])
    )
    state_action = [transitions.state_id, transitions.action]
    expected_q = transitions.reward.groupby(state_action).mean()
    for _ in range(250):
        next_value = (
            transitions.next_state_id.map(expected_q.groupby("state_id").max()).fillna(
                0
            )
            * ~transitions.done
        )
        expected_q = (
            (transitions.reward + 0.9 * next_value).groupby(state_action).mean()
        )
    result = run.rows.sort_values(["state_id", "action"], ignore_index=True)
    np.testing.assert_allclose(result.q_value, expected_q, atol=0.01, rtol=0)
    assert result.visits.tolist() == transitions.groupby(state_action).size().tolist()
    assert (
        result.index[result.is_greedy].tolist()
        == result.groupby("state_id").q_value.idxmax().tolist()
    )


@pytest.mark.job("replay_sample", "medium")
def test_replay_samples_uniformly_from_latest_steps(run):
    replay_buffer = (
        steps(run)
        .sort_values(["logged_at", "episode_id", "step"])
        .groupby("env")
        .tail(2000)
    )
    sampled = run.rows.merge(
        replay_buffer, on=["env", "episode_id", "step", "action", "reward", "done"]
    )
    assert (
        len(sampled) == len(run.rows) == 10_000 and (sampled.memory_size == 2000).all()
    )
    assert not sampled.duplicated(["env", "batch", "slot"]).any()
    coverage = len(sampled.drop_duplicates(["episode_id", "step"])) / len(replay_buffer)
    assert coverage == pytest.approx(1 - np.exp(-2.5), abs=0.02)


@pytest.mark.job("elite_policy_cloning", "medium")
def test_cloned_policy_predicts_elite_episode_actions(run):
    result = run.rows
    assert len(result) == len(run.sql(load_sql_definitions()["elite_episode_pairs"]))
    assert (
        result.predicted == (result.score_1 > result.score_0)
    ).all() and accuracy_score(result.predicted, result.action) >= 0.65
    assert run.written("action_shares").share.sum() == pytest.approx(1)
