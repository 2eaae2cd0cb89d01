"""Arithmetic on logs of agents' steps, with one row per (episode_id, step).

No function puts a whole episode in one task: ordered work runs on chunks of step numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    lag,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    stddev_pop,
    timestamp_diff,
    try_divide,
    when,
)

from fitloom.functions.hashing import SEED, draw
from fitloom.functions.numeric import finite_or_null
from fitloom.operators.joins import lookup_join
from fitloom.operators.ordering import with_position
from fitloom.operators.timeseries import get_chunk_index, overlapping_chunks
from fitloom.runtime import checkpoint

STEP_KEY = ["episode_id", "step"]
EPISODE_KEY = ["env", "episode_id"]
SEGMENT_KEY = [*EPISODE_KEY, "stretch"]
CHUNK_STEPS = 4096

_SEGMENT_BITS = 6


def distinct_steps(log_df: DataFrame) -> DataFrame:
    """Deduplicate logged steps and replace null or non-finite rewards with 0."""
    return log_df.withColumn(
        "reward", coalesce(finite_or_null("reward"), lit(0.0))
    ).dropDuplicates(STEP_KEY)


def merge_segment_summaries(
    log_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate the 64-step segments that have new steps in the log, merging in their summaries from `existing_df`.

    Each summary tracks its steps in the `seen` bitmask, so a duplicate step is counted once, however late it arrives.
    """
    segment = shiftright("step", _SEGMENT_BITS)
    steps_df = distinct_steps(log_df).select(
        "env",
        "episode_id",
        segment.alias("stretch"),
        call_function(
            "shiftleft", lit(1).cast("bigint"), pmod("step", lit(2**_SEGMENT_BITS))
        ).alias("seen"),
        lit(1).cast("bigint").alias("step_count"),
        col("step").alias("last_step"),
        "reward",
        "done",
    )
    if existing_df is not None:
        joined_df = steps_df.join(
            existing_df.select(*SEGMENT_KEY, col("seen").alias("before")),
            SEGMENT_KEY,
            "left",
        )
        new_df = joined_df.where(
            isnull("before") | (col("before").bitwiseAND(col("seen")) == 0)
        ).drop("before")
        steps_df = new_df.unionByName(
            existing_df.join(new_df, SEGMENT_KEY, "left_semi")
        )
    return steps_df.groupBy(*SEGMENT_KEY).agg(
        bit_or("seen").alias("seen"),
        F.sum("step_count").alias("step_count"),
        F.max("last_step").alias("last_step"),
        F.sum("reward").alias("reward"),
        max_by("done", "last_step").alias("done"),
    )


def aggregate_episodes(segments_df: DataFrame) -> DataFrame:
    """Return `step_count`, `last_step`, the undiscounted `episode_return` and `is_complete` for each episode."""
    has_all_steps = (F.min("stretch") == 0) & (
        F.sum("step_count") - 1 == F.max("last_step")
    )
    return segments_df.groupBy(*EPISODE_KEY).agg(
        F.sum("step_count").alias("step_count"),
        F.max("last_step").alias("last_step"),
        F.sum("reward").alias("episode_return"),
        (max_by("done", "last_step") & has_all_steps).alias("is_complete"),
    )


def with_discounted_returns(
    steps_df: DataFrame, discount: float, chunk_steps: int = CHUNK_STEPS
) -> DataFrame:
    """Add `discounted_return`: the reward plus `discount` times the return of the next logged step.

    Returns are computed within each chunk, then combined with the discounted return at the start of the next chunk.
    """
    if not 0 <= discount <= 1:
        raise ValueError(f"the discount must lie between 0 and 1, not {discount}")
    if discount < 1:
        # Cap the chunk size so that the powers of the discount used to weight rewards stay far from underflow.
        chunk_steps = max(
            1, min(chunk_steps, int(-100 / math.log10(max(discount, 1e-100))))
        )
    chunk_key = ["episode_id", "_chunk"]
    reverse_window = Window.partitionBy(*chunk_key).orderBy(desc("step"))
    weight = F.pow(lit(float(discount)), col("_later"))
    local_returns_df = checkpoint(
        steps_df.withColumn(
            "_chunk", get_chunk_index(col("step").cast("bigint"), chunk_steps)
        )
        .withColumn("_later", row_number().over(reverse_window) - 1)
        .withColumn("_own", weight * F.sum(col("reward") / weight).over(reverse_window))
    )
    summaries_df = local_returns_df.groupBy(*chunk_key).agg(
        max_by("_own", "_later").alias("head"),
        F.pow(lit(float(discount)), count("*")).alias("decay"),
    )
    # Step numbers are 32-bit, so even the longest episode has a bounded number of chunk summaries.
    counted_df = summaries_df.withColumn(
        "chunks", count("*").over(Window.partitionBy("episode_id"))
    )
    boundary_returns_df = (
        counted_df.where(col("chunks") > 1)
        .groupBy("episode_id")
        .applyInPandas(
            _compute_chunk_boundary_returns,
            "episode_id bigint, _chunk bigint, _after double",
        )
    )
    total_return = col("_own") + weight * discount * coalesce("_after", lit(0.0))
    return local_returns_df.join(boundary_returns_df, chunk_key, "left").select(
        *steps_df.columns, total_return.alias("discounted_return")
    )


def _compute_chunk_boundary_returns(chunks: pd.DataFrame) -> pd.DataFrame:
    chunks = chunks.sort_values("_chunk", ascending=False)
    boundary_returns = np.zeros(len(chunks) + 1)
    for index, (chunk_return, decay) in enumerate(zip(chunks["head"], chunks["decay"])):
        boundary_returns[index + 1] = chunk_return + decay * boundary_returns[index]
    return chunks[["episode_id", "_chunk"]].assign(_after=boundary_returns[:-1])


def with_advantages(
    steps_df: DataFrame, discount: float, group_by: Sequence[str] = ("env",)
) -> DataFrame:
    """Add `discounted_return` and `advantage`, the return standardised over all episodes of the group."""
    returns_df = checkpoint(with_discounted_returns(steps_df, discount))
    return_col = col("discounted_return")
    stats_df = returns_df.groupBy(*group_by).agg(
        avg(return_col).alias("_mean"),
        when(F.min(return_col) < F.max(return_col), stddev_pop(return_col)).alias(
            "_deviation"
        ),
    )
    advantage = try_divide(return_col - col("_mean"), col("_deviation"))
    return lookup_join(returns_df, checkpoint(stats_df), group_by).select(
        *returns_df.columns, advantage.alias("advantage")
    )


def build_step_windows(
    steps_df: DataFrame,
    length: int,
    columns: Sequence[str],
    chunk_steps: int = CHUNK_STEPS,
) -> DataFrame:
    """Return one row per sliding window of `length` consecutive steps, with its first `step` and an array per column."""
    step = col("step").cast("bigint")
    chunk_window = Window.partitionBy("episode_id", "_chunk").orderBy("step")
    lag_arrays = [
        array(
            *[
                lag(name, offset).over(chunk_window)
                for offset in reversed(range(length))
            ]
        )
        for name in columns
    ]
    return (
        steps_df.withColumn(
            "_chunk", explode(overlapping_chunks(step, chunk_steps, length - 1))
        )
        .withColumns(
            {
                "_first": lag("step", length - 1).over(chunk_window),
                **dict(zip(columns, lag_arrays)),
            }
        )
        .where(
            (col("_chunk") == get_chunk_index(step, chunk_steps))
            & (step - col("_first") == length - 1)
        )
        .select("episode_id", col("_first").alias("step"), *columns)
    )


def sample_replay_batches(
    log_df: DataFrame,
    buffer_size: int,
    num_batches: int,
    batch_size: int,
    group_by: Sequence[str] = ("env",),
    seed: int = SEED,
) -> DataFrame:
    """Sample uniformly, with replacement, from each group's latest `buffer_size` distinct steps.

    Returns one row per group, `batch` and `slot`, with `memory_size` and the sampled step's columns.
    """
    steps_df = checkpoint(
        distinct_steps(_filter_recent_steps(log_df, buffer_size, group_by))
    )
    indexed_df = with_position(
        steps_df, ["logged_at", *STEP_KEY], group_by, position="_pos", size="_size"
    )
    buffer_df = checkpoint(
        indexed_df.withColumn("_age", col("_size") - 1 - col("_pos"))
        .where(col("_age") < buffer_size)
        .drop("_pos")
    )
    sample_indices_df = (
        buffer_df.where(col("_age") == 0)
        .select(*group_by, least("_size", lit(buffer_size)).alias("memory_size"))
        .withColumn("batch", explode(sequence(lit(0), lit(num_batches - 1))))
        .withColumn("slot", explode(sequence(lit(0), lit(batch_size - 1))))
        .withColumn(
            "_age",
            pmod(draw([*group_by, "batch", "slot"], seed, "replay"), "memory_size"),
        )
    )
    return sample_indices_df.join(buffer_df, [*group_by, "_age"]).drop("_age", "_size")


def _filter_recent_steps(
    log_df: DataFrame, min_steps: int, group_by: Sequence[str]
) -> DataFrame:
    """Filter each group to just enough of its most recent minutes to cover `min_steps` distinct steps."""
    minute = timestamp_diff(
        "MINUTE", lit("1970-01-01").cast("timestamp_ntz"), col("logged_at")
    )
    with_minute_df = log_df.withColumn("_minute", minute)
    counts_df = with_minute_df.groupBy(*group_by, "_minute").agg(
        count_distinct(*STEP_KEY).alias("steps")
    )
    newer_step_count = F.sum("steps").over(
        Window.partitionBy(*group_by).orderBy(desc("_minute"))
    ) - col("steps")
    recent_minutes_df = counts_df.withColumn("later", newer_step_count).where(
        col("later") < min_steps
    )
    cutoffs_df = checkpoint(
        recent_minutes_df.groupBy(*group_by).agg(F.min("_minute").alias("_cut"))
    )
    return (
        lookup_join(with_minute_df, cutoffs_df, group_by)
        .where(col("_minute") >= col("_cut"))
        .select(*log_df.columns)
    )
