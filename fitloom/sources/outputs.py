"""Versioned storage for job outputs: tables, reports, CSV files and models.

Each write goes to a new directory, `<root>/<name>/v<number>`, and is committed with a marker file. Readers use the
latest committed version. A rerun therefore replaces an output atomically, an interrupted run leaves the previous
version current, and nothing is ever deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import parallel_map, scratch_path
from fitloom.sources.csv_files import write_csv
from fitloom.sources.folders import children, exists, touch

Loaded = TypeVar("Loaded", bound=MLReadable)

_PUBLISHED_MARKER = "_PUBLISHED"
_SOURCE_MARKER = "_MADE_FROM_"


class OutputFolder:
    """Named, versioned outputs under one root. The default root is a scratch directory deleted on process exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else scratch_path(spark, "outputs")

    def publish(
        self, name: str, write_fn: Callable[[str], None], fingerprint: str | None = None
    ) -> str:
        """Write the next version of `name` with `write_fn`, commit it and return its path.

        `fingerprint` comes from `compute_source_fingerprint` and is recorded so `has` can detect stale outputs.
        """
        version_numbers = self._numbers(name)
        path = self._path(name, version_numbers[-1] + 1 if version_numbers else 1)
        write_fn(path)
        if fingerprint:
            touch(self.spark, f"{path}/{_SOURCE_MARKER}{fingerprint}")
        touch(self.spark, f"{path}/{_PUBLISHED_MARKER}")
        return path

    def versions(self, name: str) -> list[str]:
        """Return the paths of all committed versions, oldest first."""
        return list(self._newest_first(name))[::-1]

    def has(self, name: str, fingerprint: str | None = None) -> bool:
        """Return whether a committed version exists and, if `fingerprint` is given, the latest one matches it."""
        path = next(self._newest_first(name), None)
        return path is not None and (
            not fingerprint
            or exists(self.spark, f"{path}/{_SOURCE_MARKER}{fingerprint}")
        )

    def latest(self, name: str) -> str:
        """Return the path of the latest committed version."""
        for path in self._newest_first(name):
            return path
        raise FileNotFoundError(f"{self.root} holds no complete {name}")

    def write_table(
        self, name: str, df: DataFrame, fingerprint: str | None = None
    ) -> DataFrame:
        """Publish `df` as Parquet and return the stored table, so downstream steps do not recompute it."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet, fingerprint)
        )

    def write_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Publish several independent tables concurrently."""
        return parallel_map(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.latest(name))

    def write_csv(self, name: str, df: DataFrame, sort_cols: Sequence[str]) -> str:
        """Publish CSV files, each with a header. Read in file name order, the rows are sorted by `sort_cols`."""
        return self.publish(name, lambda path: write_csv(df.orderBy(*sort_cols), path))

    def save_model(
        self, name: str, model: MLWritable, fingerprint: str | None = None
    ) -> str:
        return self.publish(name, model.write().save, fingerprint)

    def load_model(self, name: str, model_type: type[Loaded]) -> Loaded:
        return model_type.load(self.latest(name))

    def _newest_first(self, name: str) -> Iterator[str]:
        paths = (self._path(name, version) for version in reversed(self._numbers(name)))
        return (
            path for path in paths if exists(self.spark, f"{path}/{_PUBLISHED_MARKER}")
        )

    def _numbers(self, name: str) -> list[int]:
        entries = children(self.spark, f"{self.root}/{name}")
        return sorted(
            int(entry[1:]) for entry in entries if re.fullmatch(r"v\d+", entry)
        )

    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"
