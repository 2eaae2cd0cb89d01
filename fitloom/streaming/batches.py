"""Incremental processing with the `availableNow` trigger, so a scheduler can rerun a job to pick up new data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fitloom.runtime import create_small_dataframe
from fitloom.sources.folders import children
from fitloom.sources.outputs import OutputFolder


def process_available_batches(
    stream: DataFrame,
    out: OutputFolder,
    name: str,
    batch_fn: Callable[[DataFrame, int], object],
    mode: str = "append",
) -> None:
    """Call `batch_fn` on each new micro-batch and return once all available input is processed.

    Offsets and state are checkpointed in the output directory. After a restart, the last batch may be replayed
    with the same batch ID, so `batch_fn` must be idempotent.
    """
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{out.root}/{name}_progress"
    )
    writer.foreachBatch(batch_fn).trigger(availableNow=True).start().awaitTermination()


def publish_running_aggregate(
    agg_df: DataFrame, out: OutputFolder, name: str
) -> DataFrame:
    """Publish a small streaming aggregate as table `name` after each micro-batch and return the latest result."""
    process_available_batches(
        agg_df,
        out,
        name,
        lambda df, _: out.publish(name, df.write.parquet),
        mode="complete",
    )
    return (
        out.read_table(name)
        if out.has(name)
        else create_small_dataframe(out.spark, [], agg_df.schema)
    )


class BatchLog:
    """An idempotent, append-only sink with one directory per micro-batch. Already committed batches are skipped."""

    def __init__(self, out: OutputFolder, name: str, schema: str | StructType):
        self._parts = OutputFolder(out.spark, f"{out.root}/{name}")
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_dir = f"batch_{batch_id:09d}"
        if not self._parts.has(batch_dir):
            self._parts.publish(batch_dir, df.write.parquet)

    def read(self) -> DataFrame:
        spark = self._parts.spark
        paths = [
            path
            for batch_dir in children(spark, self._parts.root)
            for path in self._parts.versions(batch_dir)
        ]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_small_dataframe(spark, [], self._schema)
        )
