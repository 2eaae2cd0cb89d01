"""Offline reinforcement learning from logged agent episodes."""

from fitloom.plans.agents.episodes import (
    advantage_weighted_gradient,
    discounted_advantages,
    episode_summary,
    replay_sample,
    stream_episode_returns,
    trajectory_windows,
)
from fitloom.plans.agents.imitation import (
    elite_episode_pairs,
    elite_policy_cloning,
    pole_q_network,
)
from fitloom.plans.agents.maze import q_learning_from_log, q_value_iteration, td_targets

__all__ = [
    "advantage_weighted_gradient",
    "discounted_advantages",
    "elite_episode_pairs",
    "elite_policy_cloning",
    "episode_summary",
    "pole_q_network",
    "q_learning_from_log",
    "q_value_iteration",
    "replay_sample",
    "stream_episode_returns",
    "td_targets",
    "trajectory_windows",
]
