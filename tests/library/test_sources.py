import bz2
import gzip
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from fitloom import runtime
from fitloom.runtime import cached, checkpoint, collect_at_most, get_checkpoint_dir
from fitloom.sources.csv_files import read_csv, write_csv
from fitloom.sources.folders import exists
from fitloom.sources.generated import make_uniform_grid
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import SchemaError, enforce_schema, require_unique_key
from tests.comparison import values


def test_enforce_schema_upcasts_types_and_reports_mismatches(table):
    df = table("extra int, x float, id tinyint", [(0, 1.5, 1)])
    assert enforce_schema(df, "id bigint, x double", "t").dtypes == [
        ("id", "bigint"),
        ("x", "double"),
    ]
    with pytest.raises(
        SchemaError,
        match="x should be int but is float; y should be int but is missing",
    ):
        enforce_schema(df, "x int, y int", "t")


def test_duplicate_key_raises_schema_error(table):
    with pytest.raises(SchemaError, match="'id': 2"):
        require_unique_key(table("id int", [1, 2, 2]), ["id"], "t")


def test_failed_write_preserves_previous_output(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    assert not output.has("numbers")
    output.write_table("numbers", spark.range(2))

    def write_then_fail(path):
        spark.range(50).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        output.publish("numbers", write_then_fail)
    assert output.read_table("numbers").count() == 2
    output.write_table("numbers", spark.range(3))
    assert output.read_table("numbers").count() == 3


def test_csv_preserves_special_characters_and_reads_empty_fields_as_null(
    spark, table, tmp_path
):
    texts = [" padded ", 'a, "b"', "Café", "", None]
    write_csv(table("id int, text string", enumerate(texts)), str(tmp_path / "texts"))
    actual_df = read_csv(spark, str(tmp_path / "texts"), "id int, text string")
    assert values(actual_df, "text", "id") == [text or None for text in texts]


def test_compressed_csv_is_read_with_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"id,x\n1,0.5\n"))
    (tmp_path / "b.csv.bz2").write_bytes(bz2.compress(b"id,x\n2,\n"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path)).collect())) == [
        (1, 0.5),
        (2, None),
    ]


def test_uniform_grid_is_cartesian_product(spark):
    grid = (
        make_uniform_grid(spark, {"x": (0, 1), "y": (-2, 2)}, 3)
        .select("x", "y")
        .collect()
    )
    assert list(map(tuple, grid)) == [(x, y) for x in (0, 0.5, 1) for y in (-2, 0, 2)]


def test_checkpoint_writes_to_configured_directory(spark):
    files = checkpoint(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_discard_scratch_deletes_only_current_process_files(spark, monkeypatch):
    existing_df = checkpoint(spark.range(3))
    monkeypatch.setattr(runtime, "_SCRATCH_NAME", "another-process")
    monkeypatch.setattr(runtime, "_scratch_folders", {})
    (scratch_file,) = checkpoint(spark.range(3).coalesce(1)).inputFiles()
    runtime.discard_scratch()
    assert not exists(spark, scratch_file) and existing_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_only_outermost_cached_context_unpersists(spark):
    df = spark.range(12345)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")
