"""SparkSession setup with the configuration the jobs are tuned for. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB so streams that never evict keys keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a call site per column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "fitloom",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to spark-submit is used.

    In local mode, shuffle partitions default to one per core unless explicitly configured.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_CONF_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF_KEY, sc.defaultParallelism)
    return spark
