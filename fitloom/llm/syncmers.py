"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark functions.

A word k-gram is a closed syncmer if its first or last s-gram has the minimum hash of all its s-grams. Selection is
context-independent, so a passage has the same anchors regardless of its position or of edits to the surrounding
text. At least one of any k - s consecutive k-grams is an anchor, so every shared passage of 2k - s - 1 words
is detected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from fitloom.functions.numeric import ColumnLike, all_of
from fitloom.llm.batches import text_or_empty
from fitloom.operators.joins import lookup_join
from fitloom.runtime import checkpoint

ANCHOR_WORDS = 5
INNER_WORDS = 2
MIN_ANCHORS = 10

# Thai, Lao, Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u2E80-\u9FFF"
_WORD = rf"[^\x00-\x20{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it for every array element."""
    return transform(array(value), func)[0]


def anchors(text: ColumnLike, k: int = ANCHOR_WORDS, s: int = INNER_WORDS) -> Column:
    """Return a text's closed syncmers in order, as structs of the first word's `position` and a 64-bit `hash`.

    Hashes are sensitive to case and punctuation, but not to the type of whitespace. A text too short to contain a
    syncmer, including empty or null text, gets a single anchor covering all its words.
    """
    if not 0 < s < k - 1:
        raise ValueError("s must be from 1 to k - 2")

    def extract_anchors(words: Column) -> Column:
        def hash_ngram(start: Column, length: int) -> Column:
            return xxhash64(
                words[start], *[words[start + offset] for offset in range(1, length)]
            )

        def select_syncmers(hashes: Column) -> Column:
            def is_closed(start: Column) -> Column:
                boundary_min = least(hashes[start], hashes[start + (k - s)])
                return all_of(
                    boundary_min <= hashes[start + offset] for offset in range(1, k - s)
                )

            starts = F.filter(sequence(lit(0), size(words) - k), is_closed)
            return transform(starts, lambda start: _anchor(start, hash_ngram(start, k)))

        sgram_hashes = transform(
            sequence(lit(0), size(words) - s), lambda start: hash_ngram(start, s)
        )
        fallback = array(_anchor(lit(0), xxhash64(words)))
        syncmers = when(size(words) >= k, _let(sgram_hashes, select_syncmers))
        return _let(syncmers, lambda arr: when(size(arr) > 0, arr).otherwise(fallback))

    words = regexp_extract_all(text_or_empty(text), lit(_WORD), 0)
    return _let(transform(words, lambda word: xxhash64(word)), extract_anchors)


def _anchor(position: Column, hash_value: Column) -> Column:
    return struct(position.alias("position"), hash_value.alias("hash"))


def fingerprint(
    text: ColumnLike, k: int = ANCHOR_WORDS, s: int = INNER_WORDS
) -> Column:
    """Return distinct anchor hashes in first-seen order, truncated to 32 bits (enough for pairwise comparison)."""
    return array_distinct(
        transform(
            anchors(text, k, s), lambda anchor: shiftright(anchor.hash, 32).cast("int")
        )
    )


def as_hex(fingerprint: ColumnLike) -> Column:
    """Format a fingerprint as space-separated unsigned hexadecimal hashes."""
    return array_join(
        transform(fingerprint, lambda value: F.hex(value.bitwiseAND(0xFFFFFFFF))), " "
    )


def jaccard_similarity(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 for identical texts, 0 for texts with no shared anchor."""
    return _let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (size(left) + size(right) - overlap),
    )


def find_shared_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    least_anchors: int = MIN_ANCHORS,
    k: int = ANCHOR_WORDS,
) -> DataFrame:
    """Find passages shared with an earlier document by grouping anchor matches with the same position offset.

    Each anchor is matched to its first occurrence in the corpus, which tolerates edits. Each run of `least_anchors`
    consecutive anchors is matched the same way, so a passage is found even if its individual anchors first occur
    elsewhere. Output is therefore linear in the number of documents containing a passage. A periodic passage, or one
    with several sources, may produce several rows, which can overlap.

    Each row has `doc_id`, `source_id`, the word range [`start`, `end`), `source_start`, and the number of `anchors`,
    which is at least `least_anchors`. Rows with a null ID are skipped, and duplicate rows count once.
    """
    valid_docs = docs.filter(col(doc_id).isNotNull())
    doc_anchors = checkpoint(
        valid_docs.select(
            col(doc_id).alias("doc_id"), anchors(text, k).alias("anchors")
        )
    )
    anchor_matches = _with_first_sources(
        doc_anchors.select("doc_id", inline("anchors"))
    )
    matches = anchor_matches.unionByName(
        _match_anchor_runs(doc_anchors, max(least_anchors, 1))
    )
    passages = matches.groupBy("doc_id", "source_id", "shift").agg(
        F.min("position").alias("start"),
        (F.max("position") + k).alias("end"),
        F.min(col("position") - col("shift")).alias("source_start"),
        count_distinct("position").alias("anchors"),
    )
    return passages.filter(col("anchors") >= least_anchors).drop("shift")


def _with_first_sources(df: DataFrame) -> DataFrame:
    """Return rows whose `hash` first occurs in an earlier document, adding `source_id` and the offset as `shift`."""
    by_hash = df.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("first"),
        F.max("doc_id").alias("last_id"),
    )
    sources = by_hash.filter(col("last_id") > col("first.doc_id")).select(
        "hash",
        col("first.doc_id").alias("source_id"),
        col("first.position").alias("source_position"),
    )
    matches = lookup_join(df, checkpoint(sources), ["hash"], "inner").filter(
        col("doc_id") > col("source_id")
    )
    return matches.withColumn("shift", col("position") - col("source_position")).drop(
        "hash", "source_position"
    )


def _match_anchor_runs(doc_anchors: DataFrame, length: int) -> DataFrame:
    """Return each anchor in a run of `length` anchors shared with an earlier document, with its source and offset.

    Consecutive anchors overlap, so their hashes and relative positions identify every word in the run.
    """
    run_idx = col("number")
    versioned = doc_anchors.filter(size("anchors") >= length).select(
        "doc_id", "anchors", xxhash64("anchors").alias("version")
    )
    slices = versioned.withColumn(
        "number", explode(sequence(lit(0), size("anchors") - length))
    ).select(
        "doc_id",
        "version",
        "number",
        F.slice("anchors", run_idx + 1, length).alias("run"),
    )
    relative_anchors = transform(
        "run", lambda anchor: _anchor(anchor.position - col("position"), anchor.hash)
    )
    runs = slices.withColumn("position", col("run")[0].position).withColumn(
        "hash", xxhash64(relative_anchors)
    )
    matches = _with_first_sources(
        runs.withColumn("run", col("run.position"))
    ).distinct()
    # In a contiguous sequence of matched runs, the first, the last and every `length`-th run cover all anchors.
    window = (
        Window.partitionBy("doc_id", "version").orderBy(run_idx).rangeBetween(-1, 1)
    )
    covering_runs = matches.withColumn(
        "needed", (count("*").over(window) < 3) | (run_idx % length == 0)
    ).filter("needed")
    return covering_runs.select(
        "doc_id", "source_id", "shift", explode("run").alias("position")
    )
