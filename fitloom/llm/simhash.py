"""Near-duplicate detection using SimHash.

Texts are read once and only their 64-bit fingerprints are shuffled. Identical fingerprints are deduplicated first.
If the bits are split into m blocks, two fingerprints within Hamming distance r match on at least m - r of them, so
bucketing on every combination of m - r blocks puts each near-duplicate pair in some bucket. Tasks run bit-sliced
comparisons within buckets and emit only a spanning forest of the matches.

A large group of near-duplicates causes bucket skew. A sorted-neighbourhood pass connects most of the group in linear
time, and tiles then cover every pair that could still add a link. The result is exact, and the number of
fingerprints held by each task is bounded.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fitloom.functions.arrays import array_literal
from fitloom.functions.numeric import ColumnLike, integer_divide
from fitloom.llm.batches import apply_text_udf, to_list
from fitloom.llm.bit_slices import find_pairs_within_radius
from fitloom.llm.components import connected_components
from fitloom.llm.corpus import join_lookup
from fitloom.operators.joins import LookupJoinStrategy, lookup_join
from fitloom.operators.ordering import with_position
from fitloom.runtime import checkpoint

SHINGLE_WORDS = 4
RADIUS = 4
TILE_SIDE = 4096

_CELL_COLUMNS = ["mask", "cell"]
_HASH_SEED = 42
_TARGET_BUCKET_SIZE = 1024
_TARGET_CELL_SIZE = 256
_HASH_BATCH_SIZE = 2**15


def simhash(text: ColumnLike, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash, setting each bit that is set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Repeated shingles count each time. A text shorter than
    `shingle_words` is treated as a single shingle. Null text or text without words returns 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "bigint", text)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(to_list(pc.ascii_lower(texts).cast(pa.binary()))):
        words = text.split()
        shingles = map(
            b" ".join,
            zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits).view(np.int64))


def bucket_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    A larger fingerprint count yields more and wider masks to keep buckets small. This affects cost, not results.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must be from 0 to 31")
    blocks = radius + 1
    while count > _TARGET_BUCKET_SIZE * 2 ** (64 * (blocks - radius) / blocks):
        blocks += 1
    masks = [
        sum(1 << bit for bit in range(block, 64, blocks)) for block in range(blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(masks, blocks - radius)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def spanning_links(
    fingerprints: DataFrame, radius: int = RADIUS, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Given distinct `fingerprint` values, return links that form the same components as all pairs within `radius`."""
    count = fingerprints.count()
    masks = bucket_masks(count, radius)
    # Batch small buckets into cells to amortise the overhead of each comparison call.
    bucket = col("fingerprint").bitwiseAND(col("mask"))
    cell = pmod(xxhash64(bucket), lit(math.ceil(count / _TARGET_CELL_SIZE) or 1))
    masked = fingerprints.select(
        "fingerprint", explode(array_literal(masks, "array<bigint>")).alias("mask")
    )
    entries = masked.withColumn("cell", cell)
    hot_cells = checkpoint(
        entries.groupBy(*_CELL_COLUMNS)
        .count()
        .filter(col("count") > 2 * tile_side)
        .select(*_CELL_COLUMNS)
    )
    if hot_cells.isEmpty():
        return _find_links_in_tiles(entries, radius)
    lookup = LookupJoinStrategy.choose(entries, hot_cells, _CELL_COLUMNS)
    hot_entries = checkpoint(lookup.join(entries, hot_cells, "left_semi"))
    small_cell_links = _find_links_in_tiles(
        lookup.join(entries, hot_cells, "left_anti"), radius
    )
    components = connected_components(
        small_cell_links.union(
            _find_links_in_tiles(_sorted_runs(hot_entries, tile_side), radius)
        )
    )
    roots = components.withColumnRenamed("node", "fingerprint")
    return _find_links_in_tiles(
        build_candidate_tiles(hot_entries, roots, tile_side), radius
    ).union(roots)


def _sorted_runs(hot_entries: DataFrame, tile_side: int) -> DataFrame:
    """Split each cell into sorted runs with 50% overlap. Neighbours share leading bits, so they often match."""
    # Rotate by a mask-dependent amount so that each mask sorts on different bits and finds different links.
    rotated = expr(
        "shiftleft(fingerprint, hash(mask) & 63) | shiftrightunsigned(fingerprint, 64 - (hash(mask) & 63))"
    )
    run_id = integer_divide("pos", tile_side)
    ranked = with_position(hot_entries, [rotated], _CELL_COLUMNS)
    return ranked.select(
        "fingerprint", *_CELL_COLUMNS, explode(array(run_id, run_id + 1)).alias("run")
    )


def build_candidate_tiles(
    hot_entries: DataFrame, roots: DataFrame, tile_side: int
) -> DataFrame:
    """Build tiles (`a`, `b`) that cover all pairs in each cell, except pairs within its core.

    The core is the cell's largest connected component according to `roots`. Non-core and core fingerprints are hash
    partitioned separately, with non-core partitions numbered first. A tile pairs two partitions, at least one non-core.
    """
    joined = lookup_join(hot_entries, roots, ["fingerprint"])
    with_roots = checkpoint(joined.withColumn("root", coalesce("root", "fingerprint")))
    component_sizes = with_roots.groupBy(*_CELL_COLUMNS, "root").count()
    cores = component_sizes.groupBy(*_CELL_COLUMNS).agg(
        F.max(struct("count", "root")).root.alias("core"),
        ceil(F.max("count") / tile_side).alias("core_parts"),
        ceil((F.sum("count") - F.max("count")) / tile_side).alias("rest_parts"),
    )
    in_core = col("root") == col("core")
    rest_parts = col("rest_parts")
    core_parts = col("core_parts")
    part_id = when(
        in_core, rest_parts + pmod(F.hash("fingerprint"), core_parts)
    ).otherwise(pmod(F.hash("fingerprint"), rest_parts))
    num_candidate_parts = when(in_core, rest_parts).otherwise(rest_parts + core_parts)
    return (
        lookup_join(
            with_roots, checkpoint(cores.filter(rest_parts > 0)), _CELL_COLUMNS, "inner"
        )
        .withColumns(
            {
                "own": part_id,
                "other": explode(sequence(lit(0), num_candidate_parts - 1)),
            }
        )
        .filter(col("own") != col("other"))
        .select(
            "fingerprint",
            *_CELL_COLUMNS,
            least("own", "other").alias("a"),
            greatest("own", "other").alias("b"),
        )
    )


def _find_links_in_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    """Group by all columns except `fingerprint` and return a spanning forest of each group's pairs within `radius`."""

    def find_links(tile: pa.Table) -> pa.Table:
        return _spanning_forest(
            tile["fingerprint"].to_numpy(), tile["mask"][0].as_py(), radius
        )

    return tiles.groupBy(*tiles.drop("fingerprint").columns).applyInArrow(
        find_links, "fingerprint bigint, other bigint"
    )


def _spanning_forest(fingerprints: np.ndarray, mask: int, radius: int) -> pa.Table:
    fingerprints = fingerprints[np.lexsort([fingerprints, fingerprints & mask])]
    buckets = fingerprints & mask
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    roots = np.arange(len(fingerprints))
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), bucket_ends, radius, mask
    ):
        while (disconnected := roots[left] != roots[right]).any():
            left = roots[left[disconnected]]
            right = roots[right[disconnected]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    has_parent = roots != np.arange(len(roots))
    return pa.table(
        {
            "fingerprint": fingerprints[has_parent],
            "other": fingerprints[roots[has_parent]],
        }
    )


def _document_key(doc_id: str, text: str) -> Column:
    """Build a composite key that distinguishes documents with duplicate IDs. It sorts by ID, with nulls last."""
    return struct(
        isnull(doc_id).alias("unnamed"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("text"),
    )


def _with_canonical_keys(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's document `key`, its `fingerprint`, and the minimum key in its group as `keeper`."""
    hashed = checkpoint(
        docs.select(
            _document_key(doc_id, text).alias("key"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    fingerprints = checkpoint(
        hashed.groupBy("fingerprint").agg(
            F.min("key").alias("first"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(
        spanning_links(fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = lookup_join(fingerprints, roots, ["fingerprint"]).filter(
        col("root").isNotNull() | (col("rows") > 1)
    )
    duplicates = checkpoint(
        duplicates.select(
            "fingerprint", "first", coalesce("root", "fingerprint").alias("root")
        )
    )
    by_root = checkpoint(duplicates.groupBy("root").agg(F.min("first").alias("keeper")))
    by_fingerprint = checkpoint(
        lookup_join(duplicates, by_root, ["root"]).select("fingerprint", "keeper")
    )
    return lookup_join(hashed, by_fingerprint, ["fingerprint"]).withColumn(
        "keeper", coalesce("keeper", "key")
    )


def near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest ID in its component) for each input row.

    Fingerprints are linked if at most `radius` bits differ. Texts without words have fingerprint 0 and are matched
    as usual. `component_id` is null only if every ID in the group is null. Other input columns are ignored.
    """
    return _with_canonical_keys(docs, doc_id, text, shingle_words, radius).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """Deduplicate by `near_duplicate_groups`, keeping exactly one unchanged row with the smallest ID in each group."""
    groups = _with_canonical_keys(docs, doc_id, text, shingle_words, radius)
    key_counts = groups.groupBy(
        "key", (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = checkpoint(key_counts.filter(~col("stays") | (col("count") > 1)))
    unique_docs = join_lookup(
        docs, _document_key(doc_id, text), duplicate_keys.select("key"), "left_anti"
    )
    repeated_keys = duplicate_keys.filter("stays").select("key")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_lookup(
            docs, _document_key(doc_id, text), repeated_keys, "left_semi"
        ).dropDuplicates([doc_id, text])
    )
