"""Hard and soft voting over the class scores of an ensemble."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, avg, col, count, count_if, transform

from fitloom.functions.arrays import argmax
from fitloom.functions.scores import softmax

# Mean probabilities within this tolerance are tied. Without it, the result would depend on summation order.
_TIE_TOLERANCE = 1e-9


def aggregate_votes(
    predictions: DataFrame, scores_col: str, num_classes: int, by: Sequence[str]
) -> DataFrame:
    """Aggregate one row of raw class scores per voter into `voters`, `hard_vote`, `soft_vote` and `soft_prob`.

    The hard vote is the most frequently predicted class and the soft vote has the highest mean probability.
    Ties go to the lowest class index.
    """
    votes = predictions.select(
        *by, argmax(scores_col).alias("choice"), softmax(scores_col).alias("probs")
    )
    aggregated = votes.groupBy(*by).agg(
        count("*").alias("voters"),
        array(
            *[count_if(col("choice") == label) for label in range(num_classes)]
        ).alias("votes"),
        array(*[avg(col("probs")[label]) for label in range(num_classes)]).alias(
            "means"
        ),
    )
    is_max = transform(
        "means", lambda mean: mean >= array_max("means") - _TIE_TOLERANCE
    )
    return aggregated.select(
        *by,
        "voters",
        argmax("votes").alias("hard_vote"),
        argmax(is_max).alias("soft_vote"),
        array_max("means").alias("soft_prob"),
    )
