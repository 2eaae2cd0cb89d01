"""Q-values for the maze, computed from its known transition model or from logged steps alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from fitloom.functions.numeric import is_finite
from fitloom.operators.episodes import STEP_KEY
from fitloom.operators.q_values import (
    STATE_ACTION_KEY,
    iterate_q_values,
    estimate_transitions,
    solve_q_values,
    with_greedy_action,
    with_td_targets,
)
from fitloom.plans.agents.episodes import DISCOUNT, MAZE, read_steps
from fitloom.runtime import checkpoint
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table

SWEEPS = 50
# Q-values within this tolerance are tied. Without it, the greedy action would depend on summation order.
_TIE_TOLERANCE = 1e-9


def _read_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transitions").filter(
        is_finite("prob", "reward")
    )


def _read_maze_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    steps = read_steps(
        spark, data_dir, *STATE_ACTION_KEY, "next_state_id", "done", env=MAZE
    )
    return steps.dropna(subset=["state_id", "next_state_id"])


def _publish_q_table(q_table: DataFrame, out: OutputFolder) -> DataFrame:
    stored = out.write_table("q_table", q_table)
    out.write_table("policy", stored.filter("is_greedy").drop("is_greedy"))
    return stored


def q_value_iteration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount_pcts: Sequence[int] = (90, 95),
    sweeps: int = SWEEPS,
) -> DataFrame:
    """Solve the maze by Q-value iteration and derive the greedy policy for each discount factor.

    Writes `q_table` and `policy`.
    """
    q_values = iterate_q_values(
        _read_transitions(spark, data_dir), [pct / 100 for pct in discount_pcts], sweeps
    )
    q_table = q_values.select(
        F.round(col("discount") * 100).cast("int").alias("discount_pct"),
        *STATE_ACTION_KEY,
        "q_value",
    )
    return _publish_q_table(
        with_greedy_action(q_table, ["discount_pct"], _TIE_TOLERANCE),
        OutputFolder(spark, output_dir),
    )


def q_learning_from_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount: float = 0.9,
    tolerance: float = 0.009,
) -> DataFrame:
    """Learn Q-values and a policy from logged steps alone, without the maze's true transition model.

    The values are within `tolerance` of those that Q-learning converges to on this log. Writes `q_table`
    and `policy`.
    """
    transitions = checkpoint(estimate_transitions(_read_maze_steps(spark, data_dir)))
    visits = transitions.select(*STATE_ACTION_KEY, "visits").distinct()
    q_table = with_greedy_action(
        solve_q_values(transitions.drop("visits"), discount, tolerance)
    )
    return _publish_q_table(
        visits.join(q_table, STATE_ACTION_KEY), OutputFolder(spark, output_dir)
    )


def td_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    discount: float = DISCOUNT,
) -> DataFrame:
    """Compute each logged step's temporal-difference target and its squared error against the solved Q-table.

    Writes `td_error`.
    """
    q_table = iterate_q_values(_read_transitions(spark, data_dir), [discount], SWEEPS)
    scored = with_td_targets(_read_maze_steps(spark, data_dir), q_table, discount)
    targets = checkpoint(scored.select(*STEP_KEY, "target", "q_taken", "squared_error"))
    summary = targets.agg(
        count("squared_error").alias("row_count"), avg("squared_error").alias("mse")
    )
    OutputFolder(spark, output_dir).write_table("td_error", summary)
    return targets
