"""Benchmark contamination detection in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array for each shard.
A binary search for every suffix of every benchmark item then finds the exact matches and their positions. If the
benchmark fits in one block, the corpus is scanned once with no shuffle. Words are compared by value rather than
by hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    sha2,
    sort_array,
    struct,
    try_divide,
    unhex,
)

from fitloom.llm.batches import (
    LETTERS_AND_DIGITS,
    TokenizedTexts,
    apply_text_udf,
    segment_ids,
    split_words,
    to_struct,
)
from fitloom.llm.corpus import join_lookup
from fitloom.operators.joins import union_by_name
from fitloom.operators.ordering import with_running_totals
from fitloom.runtime import checkpoint, release_checkpoints

WINDOW = 13
CONTAMINATION_THRESHOLD = 0.05
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 16 * 2**20

_MATCHES_SCHEMA = (
    "array<struct<start: int, length: int, item_id: string, item_start: int>>"
)
_FINDINGS_SCHEMA = f"n_words bigint, item_ids array<string>, matches {_MATCHES_SCHEMA}"
# Symbols below 1 are sentinels, not words. They differ so that no match extends past the end of an item.
_GAP, _ITEM_END = 0, -1


def _words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), LETTERS_AND_DIGITS)


class ItemBlock(NamedTuple):
    """Benchmark items concatenated into one sequence of word ids. Each suffix is identified by its start position."""

    vocabulary: pa.Array
    item_ids: pa.Array
    symbols: np.ndarray
    item_at: np.ndarray
    item_starts: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> ItemBlock:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = _words(items["text"].combine_chunks())
        item_offsets = words.offsets + np.arange(len(words.offsets))
        return cls(
            vocabulary=words.distinct,
            item_ids=items["item_id"].combine_chunks(),
            symbols=np.insert(words.codes + 1, words.offsets[1:], _ITEM_END),
            item_at=segment_ids(item_offsets),
            item_starts=item_offsets[:-1],
            windows=np.minimum(np.diff(words.offsets), window),
        )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes, using prefix doubling. `symbols` must end with `_GAP`.

    Gaps are ranked by position, so comparisons stop there. Each iteration sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    order = np.arange(size)
    slots = np.arange(size)
    ranks = np.zeros(size, np.int64)
    keys = np.where(symbols == _GAP, order - size, symbols)
    prefix_length = 1
    while len(slots):
        sort_idx = np.argsort(keys)
        suffixes = order[slots][sort_idx]
        keys = keys[sort_idx]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class Shard:
    """Suffix array over a batch of documents. Each run of out-of-vocabulary words is collapsed into one `_GAP`."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words = _words(texts)
        word_ids = pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy() + 1
        symbols = np.insert(word_ids.take(words.codes), words.offsets[1:], _GAP)
        positions = np.flatnonzero(
            (symbols != _GAP) | np.append(True, symbols[:-1] != _GAP)
        )
        self.word_counts = np.diff(words.offsets)
        self.doc_starts = words.offsets + np.arange(len(words.offsets))
        self._symbols = symbols[positions]
        self._order = suffix_array(self._symbols)
        self.places = positions[self._order]

    def docs_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, side="right") - 1

    def search(self, block: ItemBlock) -> Iterator[tuple[int, int, slice]]:
        """Yield (item suffix, length, suffix array range) for matches at least one window long, shortest first.

        Each iteration extends every item suffix's match by one word and narrows its range. A range is yielded when
        some of its entries stop matching, and identical ranges for the same item are deduplicated.
        """
        suffixes = np.flatnonzero(block.symbols != _ITEM_END)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self._order))
        length = 0
        while len(suffixes):
            targets = block.symbols[suffixes + length]
            items = block.item_at[suffixes]
            next_low = self._first_slot(low, high, length, targets)
            next_high = self._first_slot(next_low, high, length, targets + 1)
            counts = high - low
            next_counts = next_high - next_low
            has_min_length = length >= block.windows[items]
            ended = np.flatnonzero(has_min_length & (next_counts < counts))
            _, unique_idx = np.unique(
                low[ended] * len(block.windows) + items[ended], return_index=True
            )
            for i in ended[unique_idx][::-1]:
                yield suffixes[i], length, slice(low[i], high[i])
            # If every occurrence extends to the left, the preceding suffix finds it as part of a longer match.
            is_covered = has_min_length & np.append(
                False, (np.diff(suffixes) == 1) & (next_counts[:-1] == counts[1:])
            )
            is_active = (next_counts > 0) & ~is_covered
            suffixes = suffixes[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length += 1

    def _first_slot(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for its lower bound: the first suffix whose symbol at `depth` is >= the target."""
        low, high = low.copy(), high.copy()
        active_idx = np.flatnonzero(low < high)
        while len(active_idx):
            mid = (low[active_idx] + high[active_idx]) // 2
            is_less = self._symbols[self._order[mid] + depth] < targets[active_idx]
            low[active_idx[is_less]], high[active_idx[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active_idx = active_idx[low[active_idx] < high[active_idx]]
        return low


def _search_shard(block: ItemBlock, texts: pa.Array) -> pa.StructArray:
    shard = Shard(texts, block.vocabulary)
    lengths, item_suffixes = np.zeros((2, len(shard.places)), np.int32)
    docs_by_item = defaultdict(set)
    for suffix, length, slots in shard.search(block):
        lengths[slots], item_suffixes[slots] = length, suffix
        docs_by_item[block.item_at[suffix]].update(
            np.unique(shard.docs_at(shard.places[slots])).tolist()
        )
    item_ids = [[] for _ in range(len(texts))]
    for item, docs in docs_by_item.items():
        item_id = block.item_ids[item].as_py()
        for doc in docs:
            item_ids[doc].append(item_id)
    return to_struct(
        n_words=shard.word_counts,
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        matches=_maximal_matches(shard, block, lengths, item_suffixes),
    )


def _maximal_matches(
    shard: Shard, block: ItemBlock, lengths: np.ndarray, item_suffixes: np.ndarray
) -> pa.ListArray:
    """Return each document's maximal matches in text order.

    Takes the longest match at each suffix array entry and drops those contained in another match.
    """
    slots = np.flatnonzero(lengths)
    slots = slots[np.argsort(shard.places[slots])]
    ends = shard.places[slots] + lengths[slots]
    slots = slots[ends > np.append(0, np.maximum.accumulate(ends))[:-1]]
    positions = shard.places[slots]
    items = block.item_at[item_suffixes[slots]]
    matches = to_struct(
        start=(positions - shard.doc_starts[shard.docs_at(positions)]).astype(np.int32),
        length=lengths[slots],
        item_id=block.item_ids.take(items),
        item_start=(item_suffixes[slots] - block.item_starts[items]).astype(np.int32),
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, shard.doc_starts).astype(np.int32), matches
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks, each exceeding `block_bytes` by at most one item."""
    items = items.select(
        col("item_id").cast("string"), make_valid_utf8("text").alias("text")
    ).filter("text != ''")
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")).cast("bigint")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    offsets_df = with_running_totals(
        checkpoint(items.distinct()), [md5("text"), "item_id"], {"end": item_bytes}
    )
    blocks_df = checkpoint(
        offsets_df.withColumn("block", floor((col("end") - 1) / block_bytes))
    )
    for (block_id,) in sorted(blocks_df.select("block").distinct().collect()):
        yield blocks_df.filter(col("block") == block_id).select(
            "item_id", "text"
        ).toArrow()


def _materialize_hits(docs: DataFrame, digest: Column, findings: Column) -> DataFrame:
    """Checkpoint the findings for each distinct text that has a match, with its digest as `key`."""
    hits = docs.select(digest.alias("key"), findings.alias("found")).filter(
        F.size("found.matches") > 0
    )
    return checkpoint(hits.dropDuplicates(["key"]).select("key", "found.*"))


def _merge_hits(block_hits: list[DataFrame]) -> DataFrame:
    """Merge hits into one row per `key`. A key has at most one row per block, even if its text is duplicated."""
    hits = union_by_name(block_hits)
    array_aggs = [
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "matches")
    ]
    merged = checkpoint(
        hits.groupBy("key").agg(F.max("n_words").alias("n_words"), *array_aggs)
    )
    release_checkpoints(hits)
    return merged


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start position."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match.length)
        return struct(
            (acc.words + end - greatest(acc.end, match.start)).alias("words"),
            end.alias("end"),
        )

    return aggregate(
        matches, struct(lit(0).alias("words"), lit(0).alias("end")), add_match
    ).words.cast("bigint")


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    window: int = WINDOW,
    threshold: float = CONTAMINATION_THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compare each document with the benchmark `items` (item_id, text) and add columns describing the overlap.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A match must span at least
    `window` words, or the whole item if the item is shorter. The added columns are:

    - `n_words` and `n_hit`: the total word count and the number of words covered by matches;
    - `matches`: the maximal exact matches, each with its word offset in the document and in one matching item;
    - `item_ids`: the distinct ids of all matching items, sorted as strings;
    - `contaminated`: true if `n_hit` is positive and `n_hit / n_words` is at least `threshold`.

    Null and empty texts have no words, in both inputs. Items with a null id still match but are omitted from
    `item_ids`. A benchmark larger than `block_bytes` is sent to the tasks in blocks, with one pass over `docs` per
    block. Only the hits are checkpointed between passes, never the texts.
    """
    digest = unhex(sha2(text, 256))
    search_exprs = (
        apply_text_udf(
            partial(_search_shard, ItemBlock.of(block, window)),
            _FINDINGS_SCHEMA,
            text,
            shard_bytes,
        )
        for block in _iter_item_blocks(items, block_bytes)
    )
    findings, previous_hits = next(search_exprs), []
    for next_findings in search_exprs:
        previous_hits.append(_materialize_hits(docs, digest, findings))
        findings = next_findings
    item_ids = findings.item_ids
    matches = findings.matches
    if previous_hits:
        docs = join_lookup(docs, digest, _merge_hits(previous_hits))
        item_ids = concat(item_ids, coalesce("item_ids", array()))
        matches = sort_array(concat(matches, coalesce("matches", array())))
    distinct_item_ids = sort_array(array_distinct(array_compact(item_ids)))
    docs = docs.withColumns(
        {"n_words": findings.n_words, "item_ids": distinct_item_ids, "matches": matches}
    )
    meets_threshold = try_divide("n_hit", "n_words") >= threshold
    return docs.withColumn("n_hit", _count_covered_words(col("matches"))).withColumn(
        "contaminated", (col("n_hit") > 0) & meets_threshold
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Drop the documents that `with_contamination` flags as contaminated and return the rest unchanged."""
    packed_df = docs.select(col(text).alias("text"), struct("*").alias("doc"))
    return (
        with_contamination(packed_df, items, **options)
        .filter(~col("contaminated"))
        .select("doc.*")
    )
