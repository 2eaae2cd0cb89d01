"""Incremental upserts into a partitioned Parquet table."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, lit, max_by, pmod, when, xxhash64
from pyspark.sql.types import StructType

from fitloom.functions.arrays import map_literal
from fitloom.runtime import cached, create_small_dataframe
from fitloom.sources.folders import children
from fitloom.sources.outputs import OutputFolder

MAX_PARTITIONS = 4096

_WHOLE, _ADDED = "whole", "added"
_ROWS_PER_TASK = 1_000_000
_FEWEST_ROWS_PER_TASK = 50_000


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `version_col`."""
    latest_cols = [
        max_by(name, version_col).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*latest_cols).select(*df.columns)


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest `version_col` for each key.

    Upserts are idempotent and independent of batch order. Each batch is published atomically, so readers never
    see a partial batch.

    `partition` is an integer expression derived from the key. A batch appends delta files to the affected
    partitions, and readers merge them. A partition is compacted only once it has `most_additions` deltas, so a
    few late-arriving rows do not trigger a full table rewrite.
    """

    def __init__(
        self,
        out: OutputFolder,
        name: str,
        schema: StructType,
        key: Sequence[str],
        version_col: str,
        partition: Column,
        most_additions: int = 16,
    ):
        self._out = out
        self._name = name
        self._schema = schema
        self._key = key
        self._version = version_col
        self._most_additions = most_additions
        self.partition = pmod(partition, lit(MAX_PARTITIONS))
        self._folders: dict[int, list[str]] = {}
        for path in out.versions(name):
            self._adopt(path)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs of the rows in `df`."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def upsert(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            sizes = self._sizes(batch_df)
            if not sizes:
                return
            to_compact = [
                part_id
                for part_id in sizes
                if len(self._folders.get(part_id, [])) > self._most_additions
            ]
            stored_df = self._stored(to_compact)
            shuffled_df = self._dealt(
                stored_df.unionByName(batch_df),
                sizes + self._sizes(stored_df) if to_compact else sizes,
            )
            merged_df = get_latest_per_key(
                shuffled_df, ["_task", *self._key], self._version
            ).drop("_task")
            part_type = when(self.partition.isin(to_compact), _WHOLE).otherwise(_ADDED)
            output_df = merged_df.withColumn(
                "part", concat_ws("-", self.partition, part_type)
            )
            self._adopt(
                self._out.publish(
                    self._name, output_df.write.partitionBy("part").parquet
                )
            )

    def _sizes(self, df: DataFrame) -> Counter[int]:
        return Counter(dict(df.groupBy(self.partition).count().collect()))

    def _dealt(self, df: DataFrame, sizes: Counter[int]) -> DataFrame:
        """Repartition into `_task` groups of bounded size, combining small partitions and splitting large ones by key."""
        offsets = dict(zip(sizes, itertools.accumulate(sizes.values(), initial=0)))
        offset, size = (
            map_literal(lookup, "bigint", "bigint")[self.partition.cast("bigint")]
            for lookup in (offsets, sizes)
        )
        cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(sizes.total() / _ROWS_PER_TASK),
            min(cores, sizes.total() // _FEWEST_ROWS_PER_TASK),
        )
        task_id = (
            (offset + pmod(xxhash64(*self._key), size)) / sizes.total() * num_tasks
        ).cast("int")
        return df.withColumn("_task", task_id).repartitionById(num_tasks, "_task")

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Return the latest row per key from the given partitions, or from all partitions by default."""
        selected = (
            self._folders.keys()
            if partitions is None
            else self._folders.keys() & partitions
        )
        compacted = {
            part_id for part_id in selected if len(self._folders[part_id]) == 1
        }
        merged_df = get_latest_per_key(
            self._stored(selected - compacted), self._key, self._version
        )
        return self._stored(compacted).unionByName(merged_df)

    def _stored(self, partitions: Iterable[int]) -> DataFrame:
        spark = self._out.spark
        paths = [path for part_id in partitions for path in self._folders[part_id]]
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_small_dataframe(spark, [], self._schema)
        )

    def _adopt(self, path: str) -> None:
        for entry in children(self._out.spark, path):
            if entry.startswith("part="):
                part_id, part_type = entry.removeprefix("part=").split("-")
                previous_paths = (
                    [] if part_type == _WHOLE else self._folders.get(int(part_id), [])
                )
                self._folders[int(part_id)] = [*previous_paths, f"{path}/{entry}"]
