"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014).

Both steps compute a per-node minimum with map-side aggregation and look it up with a salted or size-checked join.
No task ever collects a node's adjacency list, and even a path graph converges in a logarithmic number of steps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    posexplode,
    when,
)

from fitloom.operators.joins import lookup_join
from fitloom.runtime import checkpoint, release_checkpoints


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Nodes with no edge to another node are omitted.
    """
    ordered_pairs = pairs.select(
        greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = checkpoint(ordered_pairs.filter(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        edges = _apply_star_step(_apply_star_step(edges, _small_star), _large_star)
    roots = edges.select("low", "low").toDF("node", "root").distinct()
    return checkpoint(edges.toDF("node", "root").union(roots))


def _apply_star_step(
    edges: DataFrame, step: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    min_neighbours = checkpoint(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_edges = checkpoint(step(edges, min_neighbours).distinct())
    release_checkpoints(edges)
    release_checkpoints(min_neighbours)
    return new_edges


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return lookup_join(edges, least, ["high"]).select(
        new_high.alias("high"), col("least").alias("low")
    )


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, or to the node itself if none is smaller."""
    joined = lookup_join(edges, least.withColumnRenamed("high", "low"), ["low"])
    return joined.select("high", coalesce("least", "low").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return not degrees.filter((col("is_high") == 1) & (col("degree") > 1)).count()
