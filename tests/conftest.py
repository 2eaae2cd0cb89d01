from __future__ import annotations

import inspect
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fitloom.operators.joins import BROADCAST_LIMIT_CONF_KEY
from fitloom.plans import get_all_jobs
from fitloom.runtime import create_small_dataframe
from fitloom.session import build_session
from fitloom.sources.outputs import OutputFolder
from tests.comparison import run_sql
from tests.odd_tables import write_edge_case_tables

MAX_CONCURRENT_JOBS = 4
JOB_PROPERTY = "fitloom.tests.job"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs that finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("fitloom tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark) -> SparkSession:
    """Return a session with broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_CONF_KEY, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows. Single-column rows need not be tuples."""

    def create_df(schema: str, rows) -> DataFrame:
        return create_small_dataframe(
            spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, Path]:
    """Return the dataset directories by size, plus 'odd', a copy of the smallest with edge-case rows added."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the tables in sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    edge_case_dir = write_edge_case_tables(
        root / "sf0.001", tmp_path_factory.mktemp("odd")
    )
    return {
        "small": root / "sf0.001",
        "medium": root / "sf0.01",
        "large": root / "sf0.1",
        "odd": edge_case_dir,
    }


@dataclass(frozen=True)
class Run:
    """A completed job run: its main result, the physical plans of its outputs, its output folder and its input data."""

    result: pa.Table
    plan: str
    out: OutputFolder
    data_dir: Path

    @property
    def rows(self) -> pd.DataFrame:
        return self.result.to_pandas()

    def written(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.out.latest(name))

    def sql(self, query: str) -> pd.DataFrame:
        return run_sql(self.data_dir, query).to_pandas()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="session")
def written_plans(spark) -> Iterator[dict[str, list[str]]]:
    """Record the physical plan of every table and checkpoint a job writes, as its final plan may be just a scan."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        if job_id := spark.sparkContext.getLocalProperty(JOB_PROPERTY):
            plans[job_id].append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="session")
def started_jobs(
    request, spark, data_dirs, written_plans, tmp_path_factory
) -> Iterator[dict[tuple, Future[Run]]]:
    """Submit the jobs the selected tests need. Several run concurrently because small jobs leave cores idle."""

    def run_job(name: str, dataset: str, output_dir: Path) -> Run:
        job = get_all_jobs()[name]
        kwargs = (
            {"output_dir": str(output_dir)}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        spark.sparkContext.setLocalProperty(JOB_PROPERTY, str(output_dir))
        result_df = job(spark, str(data_dirs[dataset]), **kwargs)
        if hasattr(job, "result_schema"):
            assert (
                result_df.dtypes
                == create_small_dataframe(spark, [], job.result_schema).dtypes
            )
        plan = "\n".join([*written_plans[str(output_dir)], physical_plan(result_df)])
        return Run(
            result_df.toArrow(),
            plan,
            OutputFolder(spark, output_dir),
            data_dirs[dataset],
        )

    required_jobs = dict.fromkeys(
        marker.args
        for item in request.session.items
        for marker in item.iter_markers("job")
    )
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        job: pool.submit(run_job, *job, tmp_path_factory.mktemp(job[0]))
        for job in required_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_jobs) -> Run:
    return started_jobs[request.node.get_closest_marker("job").args].result()
