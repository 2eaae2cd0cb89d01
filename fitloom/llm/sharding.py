"""Size-bounded sharding using extendible hashing.

A shard contains the documents whose hash starts with its prefix. Starting from the empty prefix, a bucket is split
on the next bit only if it exceeds the byte limit. Shard assignment therefore depends only on the documents, and
adding documents changes only the shards that receive them.

A bucket ID is its prefix with a leading 1 bit, so its parent is `id // 2` and its bit length determines its depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)

from fitloom.llm.batches import text_or_empty
from fitloom.llm.corpus import unpack_doc_struct
from fitloom.operators.joins import LookupJoinStrategy, lookup_join
from fitloom.operators.ordering import with_position
from fitloom.runtime import checkpoint, release_checkpoints

SHARD_BYTES = 16 * 2**20

_KEY_BITS, _TEXT_BITS = 40, 22
_HASH_BITS = _KEY_BITS + _TEXT_BITS
_SPARE_BITS = 2
_BITS_PER_DEEPER_PAGE = 14


def shard_hash(key: str, text: str) -> Column:
    """Concatenate a 1 bit, the key hash and the text hash, so rows sharing a key are split only if they do not fit."""
    key_bits = shiftrightunsigned(xxhash64(key), 64 - _KEY_BITS)
    text_bits = shiftrightunsigned(xxhash64(text), 64 - _TEXT_BITS)
    return shiftleft(key_bits, _TEXT_BITS) + text_bits + 2**_HASH_BITS


def _salt_hot_hashes(df: DataFrame, hot_hashes: DataFrame) -> DataFrame:
    """Salt the low bits of each hot hash with a row number so that its rows can be split across shards."""
    lookup = LookupJoinStrategy.choose(df, hot_hashes, ["hash"])
    # Checkpoint immediately so that a task retry cannot assign a row a different ID.
    hot_df = checkpoint(
        lookup.join(df, hot_hashes, "left_semi").withColumn(
            "place", monotonically_increasing_id()
        )
    )
    numbered = with_position(hot_df, ["place"], ["hash"])
    salted = numbered.withColumn(
        "hash", col("hash").bitwiseXOR(col("pos") % 2**_TEXT_BITS)
    )
    return lookup.join(df, hot_hashes, "left_anti").union(salted.select(*df.columns))


def _slot(depth: int) -> Column:
    return shiftright("hash", _HASH_BITS - depth)


def _build_directory_pages(
    entries: DataFrame, limit: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the directory as (depth, page) pairs, where each page maps occupied slots at that depth to shards.

    The first page is deep enough for uniformly distributed data. Deeper pages cover only buckets still over the limit.
    """
    total_bytes = entries.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    depth = min(
        math.ceil(math.log2(max(total_bytes / limit, 1))) + _SPARE_BITS, _HASH_BITS
    )
    while True:
        page = _build_directory_page(entries, min_depth, depth, limit)
        yield depth, page
        with_slots = entries.withColumn("slot", _slot(depth))
        unassigned = checkpoint(
            lookup_join(with_slots, page.select("slot"), ["slot"], "left_anti").drop(
                "slot"
            )
        )
        release_checkpoints(entries)
        if unassigned.isEmpty():
            return
        entries = unassigned
        min_depth = depth + 1
        depth = min(depth + _BITS_PER_DEEPER_PAGE, _HASH_BITS)


def _build_directory_page(
    entries: DataFrame, min_depth: int, max_depth: int, limit: int
) -> DataFrame:
    """Compute all bucket splits from `min_depth` to `max_depth` using a single per-slot aggregation of the entries."""
    aggs = [
        F.sum("bytes").alias("bytes"),
        F.sum("docs").alias("docs"),
        F.min("low").alias("low"),
    ]
    aggs.append(F.max("high").alias("high"))
    doc_stats = entries.withColumns(
        {"docs": lit(1), "low": col("hash"), "high": col("hash")}
    )
    slot_stats = checkpoint(
        doc_stats.groupBy(_slot(max_depth).alias("slot")).agg(*aggs)
    )
    ancestors = array(
        *[shiftright("slot", bits) for bits in range(max_depth - min_depth + 1)]
    )
    paths = slot_stats.withColumn("bucket", explode(ancestors))

    def needs_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > limit) & (min_hash < max_hash)

    siblings = Window.partitionBy(shiftright("bucket", 1))
    parent_split = needs_split(
        F.sum("bytes").over(siblings),
        F.min("low").over(siblings),
        F.max("high").over(siblings),
    )
    buckets = (
        paths.groupBy("bucket")
        .agg(*aggs)
        .withColumn("exists", (col("bucket") == 1) | parent_split)
    )
    shards = buckets.filter(
        col("exists") & ~needs_split(col("bytes"), col("low"), col("high"))
    )
    shard_stats = shards.select(
        "bucket", col("docs").alias("shard_docs"), col("bytes").alias("shard_bytes")
    )
    return checkpoint(
        paths.select("slot", "bucket")
        .join(shard_stats, "bucket")
        .withColumnRenamed("bucket", "shard")
    )


def with_shards(
    docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add `shard`, its hash `prefix` in binary, `shard_docs`, `shard_bytes` and `oversized`.

    A row's size is the UTF-8 byte length of its text, or 0 for null text. Null keys are hashed like any other key.
    Duplicate rows share a shard if they fit, and are otherwise distributed across several. A single row larger than
    `limit` gets its own shard, flagged as `oversized`. Building the directory shuffles only hashes and sizes.
    """
    if limit < 1:
        raise ValueError("the limit must be at least one byte")
    size = octet_length(text_or_empty(text))
    hashed = docs.select(
        shard_hash(key, text).alias("hash"),
        size.alias("bytes"),
        struct("*").alias("doc"),
    )
    entries = checkpoint(hashed.drop("doc"))
    by_hash = entries.groupBy("hash").agg(
        ((count("*") > 1) & (F.sum("bytes") > limit)).alias("is_crowded")
    )
    hot_hashes = checkpoint(by_hash.filter("is_crowded").select("hash"))
    if not hot_hashes.isEmpty():
        release_checkpoints(entries)
        hashed = _salt_hot_hashes(hashed, hot_hashes)
        entries = checkpoint(hashed.drop("doc"))
    assigned = hashed.withColumn("found", lit(None))
    for depth, page in _build_directory_pages(entries, limit):
        page_match = when(
            col("shard").isNotNull(), struct("shard", "shard_docs", "shard_bytes")
        )
        joined = lookup_join(assigned.withColumn("slot", _slot(depth)), page, ["slot"])
        assigned = joined.select(
            "hash", "doc", coalesce("found", page_match).alias("found")
        )
    result = assigned.select("doc", "found.*").withColumns(
        {
            "prefix": substr(F.bin("shard"), lit(2)),
            "oversized": col("shard_bytes") > limit,
        }
    )
    return unpack_doc_struct(result)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of `with_shards` as Parquet, partitioned into one `shard=<number>` directory per shard.

    The texts are shuffled once. Spark splits a shard across several tasks if it is too large for one.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
