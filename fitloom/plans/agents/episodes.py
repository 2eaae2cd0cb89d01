"""Returns, advantages and training data derived from the episode step log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    count,
    posexplode,
    stddev_pop,
)

from fitloom.functions.arrays import is_finite_vector, prepend_bias
from fitloom.functions.hashing import SEED
from fitloom.functions.numeric import integer_divide
from fitloom.operators.episodes import (
    EPISODE_KEY,
    STEP_KEY,
    SEGMENT_KEY,
    distinct_steps,
    aggregate_episodes,
    merge_segment_summaries,
    sample_replay_batches,
    build_step_windows,
    with_advantages,
)
from fitloom.runtime import cached, checkpoint, create_small_dataframe
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import read_table, stream_table
from fitloom.streaming.batches import process_available_batches
from fitloom.streaming.upsert import UpsertTable

POLE, MAZE = "pole", "maze"
CARTPOLE_STATE_SIZE = 4
DISCOUNT = 0.95

_EPISODES_PER_PARTITION = 100_000


def read_steps(
    spark: SparkSession, data_dir: str, *columns: str, env: str | None = None
) -> DataFrame:
    """Read the key, reward and `columns` of the deduplicated steps, optionally filtered to one environment."""
    step_log = read_table(spark, data_dir, "episode_steps")
    return distinct_steps(
        (step_log.filter(col("env") == env) if env else step_log).select(
            *STEP_KEY, "reward", *columns
        )
    )


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise returns, episode lengths and action shares for each environment."""
    by_action = checkpoint(
        read_steps(spark, data_dir, "env", "action")
        .groupBy("env", "episode_id", "action")
        .agg(count("*").alias("steps"), F.sum("reward").alias("earned"))
    )
    episodes = by_action.groupBy("env", "episode_id").agg(
        *[F.sum(name).alias(name) for name in ("steps", "earned")]
    )
    statistics = {
        "episode_count": count("*"),
        "mean_return": avg("earned"),
        "std_return": stddev_pop("earned"),
        "min_return": F.min("earned"),
        "max_return": F.max("earned"),
        "mean_length": avg("steps"),
    }
    env_stats = episodes.groupBy("env").agg(
        F.sum("steps").alias("all_steps"),
        *[statistic.alias(name) for name, statistic in statistics.items()],
    )
    action_counts = by_action.groupBy("env", "action").agg(
        F.sum("steps").alias("action_steps")
    )
    action_share = (col("action_steps") / col("all_steps")).alias("action_share")
    return action_counts.join(env_stats, "env").select(
        *action_counts.columns, action_share, *statistics
    )


def discounted_advantages(
    spark: SparkSession, data_dir: str, discount: float = DISCOUNT
) -> DataFrame:
    """Compute each step's discounted return and its advantage, standardised over its environment's episodes."""
    return with_advantages(read_steps(spark, data_dir, "env"), discount).drop("reward")


def advantage_weighted_gradient(
    spark: SparkSession, data_dir: str, discount: float = DISCOUNT
) -> DataFrame:
    """Compute the first policy-gradient step of a zero-initialised logistic CartPole policy."""
    steps = with_advantages(
        read_steps(spark, data_dir, "env", "action", "state"), discount
    )
    is_valid = (
        col("action").isin(0, 1)
        & is_finite_vector("state", CARTPOLE_STATE_SIZE)
        & col("advantage").isNotNull()
    )
    weight = col("advantage") * (col("action") - 0.5)
    return (
        steps.filter((col("env") == POLE) & is_valid)
        .select(
            weight.alias("weight"),
            posexplode(prepend_bias("state")).alias("pos", "value"),
        )
        .groupBy("pos")
        .agg(
            avg(col("weight") * col("value")).alias("gradient"),
            count("*").alias("step_count"),
        )
    )


def trajectory_windows(
    spark: SparkSession, data_dir: str, length: int = 3
) -> DataFrame:
    """Build sliding windows over CartPole episodes, excluding any that cross an episode's end or a missing step."""
    steps = read_steps(spark, data_dir, "state", "action", "done", env=POLE)
    windows = build_step_windows(
        steps.filter(is_finite_vector("state", CARTPOLE_STATE_SIZE)),
        length,
        ["state", "action", "reward", "done"],
    )
    return windows.filter(~array_contains(F.slice("done", 1, length - 1), True)).select(
        *STEP_KEY,
        col("state").alias("states"),
        col("action").alias("actions"),
        col("reward").alias("rewards"),
        col("done")[length - 1].alias("ends_episode"),
    )


def replay_sample(
    spark: SparkSession,
    data_dir: str,
    buffer_size: int = 2000,
    num_batches: int = 100,
    batch_size: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Sample training batches uniformly, with replacement, from each environment's most recent steps."""
    step_log = read_table(spark, data_dir, "episode_steps").select(
        *STEP_KEY, "env", "action", "reward", "done", "logged_at"
    )
    sampled = sample_replay_batches(
        step_log, buffer_size, num_batches, batch_size, seed=seed
    )
    return sampled.select(
        "env", "batch", "slot", "memory_size", *STEP_KEY, "action", "reward", "done"
    )


def stream_episode_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each episode's return and length from a stream with late, duplicate or out-of-order steps.

    Upserts into `episodes` and publishes `episode_progress` after every batch. Late steps are never dropped,
    because the `stretches` table stores one bit per step. A batch reads only the partitions of its own episodes.
    """
    out = OutputFolder(spark, output_dir)
    step_stream = stream_table(
        spark, data_dir, "episode_steps", files_per_batch
    ).select(*STEP_KEY, "env", "reward", "done")
    empty_segments = merge_segment_summaries(
        create_small_dataframe(spark, [], step_stream.schema)
    )
    partition_expr = integer_divide("episode_id", _EPISODES_PER_PARTITION)
    segments = UpsertTable(
        out,
        "stretches",
        empty_segments.schema,
        SEGMENT_KEY,
        "step_count",
        partition_expr,
    )
    episodes = UpsertTable(
        out,
        "episodes",
        aggregate_episodes(empty_segments).schema,
        EPISODE_KEY,
        "step_count",
        partition_expr,
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        # Each table is recomputed from its upstream table, so replaying a batch after a crash is idempotent.
        with cached(batch):
            affected_partitions = segments.touched_by(batch)
            segments.upsert(
                merge_segment_summaries(batch, segments.read(affected_partitions))
            )
            changed_keys = batch.select(*EPISODE_KEY).distinct()
            episodes.upsert(
                aggregate_episodes(segments.read(affected_partitions)).join(
                    changed_keys, EPISODE_KEY, "left_semi"
                )
            )
        _publish_progress(out, episodes, affected_partitions)

    process_available_batches(step_stream, out, "episodes", upsert_batch)
    return episodes.read()


def _publish_progress(
    out: OutputFolder, episodes: UpsertTable, affected_partitions: list[int]
) -> None:
    """Recompute the subtotals of the affected partitions, then aggregate all subtotals into `episode_progress`."""
    by_partition = episodes.read(affected_partitions).groupBy(
        "env", episodes.partition.alias("part")
    )
    subtotals = by_partition.agg(
        count("*").alias("episodes"),
        F.sum("step_count").alias("steps"),
        F.sum("episode_return").alias("earned"),
    )
    if out.has("episode_subtotals"):
        subtotals = subtotals.unionByName(
            out.read_table("episode_subtotals").filter(
                ~col("part").isin(affected_partitions)
            )
        )
    by_env = out.write_table("episode_subtotals", subtotals).groupBy("env")
    progress = by_env.agg(
        F.sum("episodes").alias("episode_count"),
        F.sum("steps").alias("step_count"),
        (F.sum("earned") / F.sum("episodes")).alias("mean_return"),
        (F.sum("steps") / F.sum("episodes")).alias("mean_length"),
    )
    out.write_table("episode_progress", progress)
