from pyspark.sql.functions import col

from fitloom.sources.folders import children
from fitloom.sources.outputs import OutputFolder
from fitloom.streaming.batches import BatchLog, publish_running_aggregate
from fitloom.streaming.metrics import running_precision
from fitloom.streaming.upsert import UpsertTable
from tests.comparison import values


def test_upsert_keeps_latest_version_before_and_after_compaction(
    spark, table, tmp_path
):
    output = OutputFolder(spark, tmp_path)
    schema = "id int, version int, value string"
    batches = [
        [(0, 5, "new"), (1, 1, "a"), (1, 2, "b")],
        [(0, 3, "late")],
        [],
        [(2, 1, "c"), (0, 3, "late")],
    ]
    batches += [[(2, 2, None)], [(2, 2, None)]]
    ingested_rows, partition_dirs = [], set()
    for rows in batches:
        batch_df = table(schema, rows)
        upsert_table = UpsertTable(
            output,
            "current",
            batch_df.schema,
            ["id"],
            "version",
            col("id") % 2,
            most_additions=1,
        )
        upsert_table.upsert(batch_df)
        ingested_rows += rows
        expected = {
            row[0]: row for row in sorted(ingested_rows, key=lambda row: row[1])
        }
        assert sorted(map(tuple, upsert_table.read().collect())) == sorted(
            expected.values()
        )
        partition_dirs |= {
            entry
            for entry in children(spark, output.latest("current"))
            if entry.startswith("part=")
        }
    assert partition_dirs == {"part=0-added", "part=0-whole", "part=1-added"}


def test_batch_log_append_is_idempotent(spark, tmp_path):
    log = BatchLog(OutputFolder(spark, tmp_path), "log", "id bigint")
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(log.read(), "id") == [0, 1]


def test_precision_is_computed_over_all_rows_not_averaged_over_batches(
    spark, table, tmp_path
):
    output = OutputFolder(spark, tmp_path / "out")
    schema = "actual string, claimed string"
    input_dir = str(tmp_path / "in")
    precisions = []
    for actual, predicted in (("11110", "11111"), ("0001", "1110")):
        table(schema, zip(actual, predicted)).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        precision_df = running_precision(
            stream_df, col("actual") == "1", col("claimed") == "1", by=[]
        )
        precisions.append(
            publish_running_aggregate(precision_df, output, "precision")
            .first()
            .precision_value
        )
    assert precisions == [0.8, 0.5]


def test_large_partition_is_merged_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fitloom.streaming.upsert._ROWS_PER_TASK", 500)
    batch_df = spark.range(0, 2000, 1, 1).selectExpr(
        "id % 1000 AS key", "id AS version"
    )
    upsert_table = UpsertTable(
        OutputFolder(spark, tmp_path),
        "current",
        batch_df.schema,
        ["key"],
        "version",
        col("key") * 0,
    )
    upsert_table.upsert(batch_df)
    assert sorted(map(tuple, upsert_table.read().collect())) == [
        (key, key + 1000) for key in range(1000)
    ]
    assert len(upsert_table.read().inputFiles()) == 4
