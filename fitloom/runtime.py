"""Spark runtime utilities: scratch storage, checkpoints, caching, concurrent jobs and small DataFrames."""

from __future__ import annotations

import atexit
import math
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import wraps
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.sources.folders import get_fs_and_path

Item = TypeVar("Item")
Result = TypeVar("Result")

_HUGE_METHOD_LIMIT_CONF_KEY = "spark.sql.codegen.hugeMethodLimit"
_FOLDER_LOCK = threading.Lock()
_SCRATCH_NAME = f"fitloom-{uuid.uuid4().hex}"
_scratch_folders: dict[str, tuple] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may go without any checkpoint folder. It then gets a temporary one.
    """
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        return configured_dir
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="fitloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when this process exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/{_SCRATCH_NAME}"
    with _FOLDER_LOCK:
        if scratch_dir not in _scratch_folders:
            _scratch_folders[scratch_dir] = get_fs_and_path(spark, scratch_dir)
    return f"{scratch_dir}/{purpose}-{uuid.uuid4().hex}"


@atexit.register
def discard_scratch() -> None:
    """Delete this process's scratch directories. Long-running applications may call this once done with all results."""
    with _FOLDER_LOCK, suppress(Py4JError, ConnectionError):
        while _scratch_folders:
            _, (fs, hadoop_path) = _scratch_folders.popitem()
            fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in the checkpoint directory so the result survives executor loss.

    The data is stored as Parquet, so downstream queries get column pruning and accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, "checkpoint")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_checkpoints(rows: DataFrame) -> None:
    """Delete the checkpoints that `rows` reads, leaving other files untouched. Call only once nothing needs them."""
    checkpoint_pattern = re.compile(rf".*/{_SCRATCH_NAME}/checkpoint-[0-9a-f]{{32}}")
    for input_dir in {file.rpartition("/")[0] for file in rows.inputFiles()}:
        if checkpoint_pattern.fullmatch(input_dir):
            fs, hadoop_path = get_fs_and_path(rows.sparkSession, unquote(input_dir))
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. An already cached DataFrame stays cached on exit."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_compiled_stages(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a wide-table job so its generated code can be JIT-compiled. Its first argument must be the session.

    Whole-stage codegen fuses joins and projections into one method, but the JVM does not JIT-compile methods over
    8,000 bytes. While the job runs, such stages skip whole-stage codegen. A limit already set on the session is kept.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> Result:
        if spark.conf.get(_HUGE_METHOD_LIMIT_CONF_KEY, None) is not None:
            return job(spark, *args, **kwargs)
        spark.conf.set(_HUGE_METHOD_LIMIT_CONF_KEY, 8000)
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.unset(_HUGE_METHOD_LIMIT_CONF_KEY)

    return wrapper


def get_num_partitions(rows: DataFrame) -> int:
    """Return the partition count of `rows`. Intended for scans, caches and checkpoints, as it runs pending shuffles."""
    return rows.rdd.getNumPartitions()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition `rows` only if it has fewer partitions than cores, to parallelise expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if get_num_partitions(rows) >= parallelism
        else rows.repartition(parallelism, *key)
    )


def parallel_map(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    limit: int = 8,
) -> list[Result]:
    """Apply `work`, which runs Spark jobs, to each item using up to `limit` threads. Results are in input order."""
    with ThreadPoolExecutor(limit) as pool:
        # Wrap once per item: threads sharing one copy of Spark's local properties would overwrite each other's values.
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def get_job_concurrency(rows: DataFrame) -> int:
    """Return the number of concurrent jobs over `rows` needed to saturate the cores (one for a large table)."""
    return math.ceil(
        3
        * rows.sparkSession.sparkContext.defaultParallelism
        / max(get_num_partitions(rows), 1)
    )


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run independent callables that submit Spark jobs concurrently."""
    return parallel_map(spark, lambda task: task(), tasks)


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as coefficients or one row per candidate."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver for use in a model, raising ValueError if there are more than `limit`."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return collected
