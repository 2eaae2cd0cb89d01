import os
import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from fitloom.llm.jobs import sharded_documents
from fitloom.llm.sharding import shard_hash, with_shards, write_shards
from fitloom.runtime import create_small_dataframe


def reference_shard_prefixes(entries, limit, prefix=""):
    """Map each hash to its shard prefix, given (hash bit string, size in bytes) entries."""
    if (
        sum(size for _, size in entries) <= limit
        or len({bits for bits, _ in entries}) == 1
    ):
        return {bits: prefix for bits, _ in entries}
    zeros, ones = (
        [entry for entry in entries if entry[0][len(prefix)] == bit] for bit in "01"
    )
    return reference_shard_prefixes(
        zeros, limit, prefix + "0"
    ) | reference_shard_prefixes(ones, limit, prefix + "1")


def collect_and_check_shards(docs, limit):
    rows = (
        with_shards(docs, limit)
        .withColumn("bits", F.bin(shard_hash("doc_id", "text")))
        .collect()
    )
    entries = [(row.bits[1:], len((row.text or "").encode())) for row in rows]
    expected = reference_shard_prefixes(entries, limit)
    assert [row.prefix for row in rows] == [expected[bits] for bits, _ in entries]
    for row in rows:
        sizes = [size for bits, size in entries if expected[bits] == row.prefix]
        assert (row.shard_docs, row.shard_bytes, row.oversized) == (
            len(sizes),
            sum(sizes),
            sum(sizes) > limit,
        )
    assert len(rows) == docs.count()
    return rows


def test_splits_only_oversized_buckets_and_handles_hot_key(spark_without_broadcasts):
    rng = random.Random(0)
    rows = [
        (min(i, 400), f"{i} " + "é" * int(rng.paretovariate(1) % 400))
        for i in range(600)
    ]
    sharded_rows = collect_and_check_shards(
        create_small_dataframe(
            spark_without_broadcasts, rows, "doc_id bigint, text string"
        ),
        limit=900,
    )
    assert max(row.shard_bytes for row in sharded_rows) <= 900
    assert len({len(row.prefix) for row in sharded_rows}) > 3


def test_duplicate_rows_respect_shard_limit_regardless_of_partitioning(
    spark, spark_without_broadcasts
):
    rows = (
        [(i, f"text {i}") for i in range(300)]
        + [(7, "same row")] * 200
        + [(None, "no id")] * 100
    )

    def collect_sharded_rows(session, num_partitions):
        docs = create_small_dataframe(
            session, rows, "doc_id bigint, text string"
        ).repartition(num_partitions)
        return sorted(with_shards(docs, limit=120).collect(), key=str)

    sharded_rows = collect_sharded_rows(spark, 1)
    assert sharded_rows == collect_sharded_rows(spark_without_broadcasts, 7)
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    shard_sizes = Counter()
    for row in sharded_rows:
        shard_sizes[row.prefix] += len(row.text)
    assert all(
        row.shard_bytes == shard_sizes[row.prefix] <= 120 for row in sharded_rows
    )
    assert not any(
        next_prefix.startswith(prefix)
        for prefix, next_prefix in pairwise(sorted(shard_sizes))
    )


def test_handles_edge_case_rows(odd_docs, no_docs, tmp_path):
    collect_and_check_shards(odd_docs, limit=80)
    rows = with_shards(odd_docs, limit=50).collect()
    assert len(rows) == odd_docs.count()
    assert sorted((row.doc_id, row.shard_docs) for row in rows if row.oversized) == [
        (6, 1),
        (7, 1),
        (8, 1),
        (9, 1),
    ]
    assert len({row.shard for row in rows if row.doc_id == 4}) == 2
    assert {(row.hash, row.slot, row._salt, row.doc) for row in rows} == {
        ("hash", "slot", "_salt", "doc")
    }
    write_shards(with_shards(no_docs), str(tmp_path / "none"))
    with pytest.raises(ValueError, match="at least one byte"):
        with_shards(odd_docs, 0)


def test_written_shards_contain_all_documents(spark, corpus_dir, documents, tmp_path):
    report = sharded_documents(
        spark, corpus_dir, str(tmp_path), shard_bytes=150_000
    ).toPandas()
    assert report.groupby("shard").n_bytes.sum().max() <= 150_000
    output_dir = tmp_path / "shards" / "v000001"
    assert (
        sum(name.startswith("shard=") for name in os.listdir(output_dir))
        == report.shard.nunique()
        > 16
    )
    assert (
        dict(spark.read.parquet(str(output_dir)).select("doc_id", "text").collect())
        == documents.text.to_dict()
    )
