"""Size-limited stratified sampling of training data for the text classifiers."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    get,
    sort_array,
)

from fitloom.functions.arrays import map_literal
from fitloom.functions.hashing import SEED, hash_uniform
from fitloom.runtime import checkpoint, collect_at_most

MAX_LABELS = 256
_OVERSAMPLING_FACTOR = 1.25


class Sample(NamedTuple):
    """Sampled `text` and `label` rows, with per-label sizes and weights (estimated distinct texts per sampled row)."""

    rows: DataFrame
    sizes: dict
    weights: dict


def sample_by_label(df: DataFrame, per_label: int, seed: int = SEED) -> Sample:
    """Sample at most `per_label` distinct texts per label by text hash, dropping rows with a null text or label.

    Texts are deduplicated so that heavily repeated ones are not overrepresented in training.
    """
    label_type = dict(df.dtypes)["label"]
    hashed_df = df.select(
        "text", "label", hash_uniform(["text"], seed, "training sample").alias("draw")
    ).na.drop()
    counts_df = hashed_df.groupBy("label").agg(approx_count_distinct("draw"))
    rates = {
        label: _OVERSAMPLING_FACTOR * per_label / count
        for label, count in collect_at_most(counts_df, MAX_LABELS, "labels")
    }

    def is_below_threshold(thresholds: dict) -> Column:
        return col("draw") < map_literal(thresholds, label_type, "double")[col("label")]

    candidates_df = checkpoint(hashed_df.filter(is_below_threshold(rates)).distinct())
    first_excluded_hash = get(sort_array(collect_list("draw")), per_label)
    label_stats = (
        candidates_df.groupBy("label").agg(first_excluded_hash, F.count("*")).collect()
    )
    cutoffs = {
        label: min(rates[label], 1.0) if cutoff is None else cutoff
        for label, cutoff, _ in label_stats
    }
    return Sample(
        rows=candidates_df.filter(is_below_threshold(cutoffs)).drop("draw"),
        sizes={label: min(count, per_label) for label, _, count in sorted(label_stats)},
        weights={label: 1 / cutoff for label, cutoff in sorted(cutoffs.items())},
    )
