"""Offline CartPole training: behavioural cloning of the best episodes, and Q-learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, when

from fitloom.functions.arrays import argmax, is_finite_vector, one_hot
from fitloom.functions.hashing import SEED
from fitloom.ml.blocks import training_rows
from fitloom.ml.network import DenseNetwork
from fitloom.ml.outcomes import return_empty_if_no_rows
from fitloom.ml.q_network import QNetwork
from fitloom.operators.episodes import STEP_KEY, build_step_windows
from fitloom.operators.joins import lookup_join
from fitloom.operators.profile import value_counts
from fitloom.plans.agents.episodes import (
    DISCOUNT,
    POLE,
    CARTPOLE_STATE_SIZE,
    read_steps,
)
from fitloom.runtime import checkpoint
from fitloom.sources.outputs import OutputFolder

ELITE_SCORE = 60.0


def elite_episode_pairs(
    spark: SparkSession, data_dir: str, min_score: float = ELITE_SCORE
) -> DataFrame:
    """Build (observation, one-hot next action) pairs from high-scoring CartPole episodes."""
    steps = checkpoint(read_steps(spark, data_dir, "action", "next_state", env=POLE))
    scores = steps.groupBy("episode_id").agg(F.sum("reward").alias("episode_score"))
    elite_steps = lookup_join(
        steps,
        checkpoint(scores.filter(col("episode_score") >= min_score)),
        ["episode_id"],
        "inner",
    )
    observation = col("next_state")[0]
    action = col("action")[1]
    return (
        build_step_windows(elite_steps, 2, ["next_state", "action", "episode_score"])
        .filter(is_finite_vector(observation, CARTPOLE_STATE_SIZE) & action.isin(0, 1))
        .select(
            "episode_id",
            (col("step") + 1).alias("step"),
            observation.alias("observation"),
            one_hot(action, 2).alias("one_hot"),
            col("episode_score")[1].alias("episode_score"),
        )
    )


@return_empty_if_no_rows(
    "episode_id bigint, step int, action int, score_0 double, score_1 double, predicted int"
)
def elite_policy_cloning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Fit a small network that imitates the actions of the elite episodes, and score their steps.

    Writes `training_pairs` and `action_shares`, and saves `policy`. Returns no rows if there are no elite episodes.
    """
    out = OutputFolder(spark, output_dir)
    pairs = out.write_table("training_pairs", elite_episode_pairs(spark, data_dir))
    examples = pairs.select(*STEP_KEY, "observation", argmax("one_hot").alias("action"))
    network = DenseNetwork(
        features="observation",
        label="action",
        output="predicted",
        hidden=[128, 52],
        patience=3,
        sweeps=2,
        seed=seed,
    )
    with training_rows(examples, STEP_KEY) as train:
        policy = network.fit(train)
    out.save_model("policy", policy)
    scores = [
        col("predicted_probs")[action].alias(f"score_{action}") for action in (0, 1)
    ]
    scored = checkpoint(
        policy.transform(examples).select(*STEP_KEY, "action", *scores, "predicted")
    )
    out.write_table("action_shares", value_counts(scored, ["predicted"]))
    return scored


@return_empty_if_no_rows(
    "episode_id bigint, step int, action int, q_0 double, q_1 double, next_value double, target double, greedy int"
)
def pole_q_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount: float = DISCOUNT,
    seed: int = SEED,
) -> DataFrame:
    """Learn Q-values for pushing left and right from the logged CartPole steps, and return each step's greedy action.

    Saves `q_network`, which scores any table with a `state` column.
    """
    logged_steps = read_steps(
        spark, data_dir, "state", "action", "next_state", "done", env=POLE
    )
    has_valid_states = is_finite_vector(
        "state", CARTPOLE_STATE_SIZE
    ) & is_finite_vector("next_state", CARTPOLE_STATE_SIZE)
    with training_rows(
        logged_steps.filter(has_valid_states & col("action").isin(0, 1)), STEP_KEY
    ) as steps:
        network = QNetwork(
            actions=2, hidden=[33, 33], discount=discount, seed=seed
        ).fit(steps)
        OutputFolder(spark, output_dir).save_model("q_network", network)
        scored = network.transform(steps).withColumn(
            "next_value", array_max(network.action_values("next_state"))
        )
        target = col("reward") + when(col("done"), 0.0).otherwise(
            discount * col("next_value")
        )
        q_columns = [col("q_values")[action].alias(f"q_{action}") for action in (0, 1)]
        greedy_action = argmax("q_values").alias("greedy")
        return checkpoint(
            scored.select(
                *STEP_KEY,
                "action",
                *q_columns,
                "next_value",
                target.alias("target"),
                greedy_action,
            )
        )
