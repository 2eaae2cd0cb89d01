"""Q-values for a Markov decision process (MDP) stored as an edge table.

An edge table has the columns state_id, action, next_state_id, prob and reward. An action is valid if it
has edges. A next state that is null or has no valid action is terminal and has value 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, inline, lit, struct, when

from fitloom.operators.joins import SALT_COLUMN, LookupJoinStrategy, lookup_join
from fitloom.runtime import cached, checkpoint, release_checkpoints

STATE_ACTION_KEY = ["state_id", "action"]

_SWEEPS_PER_CHECKPOINT = 7
_EDGES_PER_TASK = 200_000


@dataclass(frozen=True)
class _BellmanUpdater:
    """Runs synchronous Bellman sweeps for multiple discount factors, with one state value column per factor."""

    edges: DataFrame
    lookup: LookupJoinStrategy
    discounts: dict[str, float]
    zeros: DataFrame

    @classmethod
    @contextmanager
    def over(
        cls, edges_df: DataFrame, discounts: Sequence[float], num_sweeps: int
    ) -> Iterator[_BellmanUpdater]:
        """Yield an updater with the edges cached and partitioned to minimize shuffling over about `num_sweeps` sweeps."""
        discount_by_col = {
            f"value_{i}": float(discount) for i, discount in enumerate(discounts)
        }
        edge_counts_df = checkpoint(
            edges_df.groupBy(col("state_id").alias("next_state_id")).count()
        )
        initial_values_df = edge_counts_df.drop("count").withColumns(
            dict.fromkeys(discount_by_col, lit(0.0))
        )
        join_strategy = LookupJoinStrategy.choose(
            edges_df, initial_values_df, ["next_state_id"], num_sweeps
        )
        num_edges, max_edges_per_state = (
            count or 0
            for count in edge_counts_df.agg(F.sum("count"), F.max("count")).first()
        )
        num_partitions = 2 + num_edges // _EDGES_PER_TASK
        if not join_strategy.broadcast:
            edges_df = join_strategy.salted(edges_df).repartition(
                num_partitions, "next_state_id", SALT_COLUMN
            )
        elif max_edges_per_state <= _EDGES_PER_TASK:
            # Co-locate each state's edges in one partition so that sweeps need no shuffle.
            edges_df = edges_df.repartition(num_partitions, "state_id")
        with cached(edges_df):
            edges_df.count()
            yield cls(edges_df, join_strategy, discount_by_col, initial_values_df)

    def action_values(self, state_values_df: DataFrame) -> DataFrame:
        expected_returns = [
            F.sum(
                col("prob") * (col("reward") + discount * coalesce(name, lit(0.0)))
            ).alias(name)
            for name, discount in self.discounts.items()
        ]
        if not self.lookup.broadcast:
            # Without the hint, Spark would plan each sweep's join in isolation and broadcast the state values anyway.
            state_values_df = state_values_df.hint("shuffle_hash")
        return (
            self.lookup.join(self.edges, state_values_df)
            .groupBy(*STATE_ACTION_KEY)
            .agg(*expected_returns)
        )

    def advance(self, state_values_df: DataFrame, num_sweeps: int) -> DataFrame:
        last_checkpoint_df = None
        for sweep in range(1, num_sweeps + 1):
            by_state = self.action_values(state_values_df).groupBy(
                col("state_id").alias("next_state_id")
            )
            state_values_df = by_state.agg(
                *[F.max(name).alias(name) for name in self.discounts]
            )
            if sweep % _SWEEPS_PER_CHECKPOINT == 0 or sweep == num_sweeps:
                state_values_df = checkpoint(state_values_df)
                if last_checkpoint_df is not None:
                    release_checkpoints(last_checkpoint_df)
                last_checkpoint_df = state_values_df
        return state_values_df

    def q_table(self, state_values_df: DataFrame) -> DataFrame:
        q_value_structs = [
            struct(lit(discount).alias("discount"), col(name).alias("q_value"))
            for name, discount in self.discounts.items()
        ]
        return checkpoint(
            self.action_values(state_values_df).select(
                *STATE_ACTION_KEY, inline(array(*q_value_structs))
            )
        )


def iterate_q_values(
    edges_df: DataFrame, discounts: Sequence[float], num_sweeps: int
) -> DataFrame:
    """Return (state_id, action, discount, q_value) rows after exactly `num_sweeps` sweeps, starting from zero."""
    if num_sweeps < 1:
        raise ValueError("at least one sweep is needed")
    with _BellmanUpdater.over(edges_df, discounts, num_sweeps) as updater:
        return updater.q_table(updater.advance(updater.zeros, num_sweeps - 1))


def solve_q_values(edges_df: DataFrame, discount: float, tolerance: float) -> DataFrame:
    """Run value iteration and return (state_id, action, q_value) rows within `tolerance` of the optimal Q-values."""
    if not 0 <= discount < 1:
        raise ValueError("values only settle for a discount from 0 to below 1")
    # Each batch of sweeps contracts the error by this factor, so its largest update bounds the remaining error.
    contraction = discount**_SWEEPS_PER_CHECKPOINT
    with _BellmanUpdater.over(
        edges_df, [discount], math.ceil(_SWEEPS_PER_CHECKPOINT / (1 - discount))
    ) as updater:
        values_df, error_bound = updater.zeros, math.inf
        while error_bound > tolerance:
            previous_df = values_df.withColumnRenamed("value_0", "before")
            values_df = updater.advance(values_df, _SWEEPS_PER_CHECKPOINT)
            max_delta_expr = F.max(F.abs(col("value_0") - col("before")))
            max_delta = (
                values_df.join(previous_df, "next_state_id")
                .agg(max_delta_expr)
                .first()[0]
                or 0.0
            )
            release_checkpoints(previous_df)
            if not math.isfinite(max_delta):
                raise OverflowError("the rewards are too large to add up")
            # The second bound guarantees termination even if rounding error keeps very large values from converging.
            error_bound = min(
                discount * max_delta * contraction / (1 - contraction),
                error_bound * contraction,
            )
        return updater.q_table(values_df).drop("discount")


def estimate_transitions(steps_df: DataFrame) -> DataFrame:
    """Estimate the MDP edge table from logged steps, including the `visits` count of each state-action pair."""
    outcomes_df = checkpoint(
        steps_df.groupBy(
            *STATE_ACTION_KEY,
            when(~col("done"), col("next_state_id")).alias("next_state_id"),
        ).agg(F.count("*").alias("times"), avg("reward").alias("reward"))
    )
    visits_df = checkpoint(
        outcomes_df.groupBy(*STATE_ACTION_KEY).agg(F.sum("times").alias("visits"))
    )
    return (
        lookup_join(outcomes_df, visits_df, STATE_ACTION_KEY)
        .withColumn("prob", col("times") / col("visits"))
        .drop("times")
    )


def with_greedy_action(
    q_values_df: DataFrame, by: Sequence[str] = (), tie_tolerance: float = 0.0
) -> DataFrame:
    """Add `is_greedy`, true for each state's lowest action with a Q-value within `tie_tolerance` of the maximum."""
    state_key = [*by, "state_id"]
    with_max_df = lookup_join(
        q_values_df,
        checkpoint(
            q_values_df.groupBy(*state_key).agg(F.max("q_value").alias("_best"))
        ),
        state_key,
    )
    candidates_df = with_max_df.filter(col("q_value") >= col("_best") - tie_tolerance)
    policy_df = checkpoint(
        candidates_df.groupBy(*state_key).agg(F.min("action").alias("_choice"))
    )
    is_greedy = col("action").eqNullSafe(col("_choice"))
    return lookup_join(q_values_df, policy_df, state_key).select(
        *q_values_df.columns, is_greedy.alias("is_greedy")
    )


def with_td_targets(
    steps_df: DataFrame, q_values_df: DataFrame, discount: float
) -> DataFrame:
    """Add the temporal-difference `target`, the Q-value of the action taken (`q_taken`) and their `squared_error`."""
    next_values_df = q_values_df.groupBy(col("state_id").alias("next_state_id")).agg(
        F.max("q_value").alias("_next")
    )
    q_taken_df = q_values_df.select(*STATE_ACTION_KEY, col("q_value").alias("q_taken"))
    next_value = coalesce(when(~col("done"), col("_next")), lit(0.0))
    return (
        lookup_join(
            lookup_join(steps_df, checkpoint(next_values_df), ["next_state_id"]),
            q_taken_df,
            STATE_ACTION_KEY,
        )
        .withColumn("target", col("reward") + discount * next_value)
        .withColumn("squared_error", F.pow(col("target") - col("q_taken"), 2))
        .drop("_next")
    )
