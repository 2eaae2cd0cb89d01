import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import decontamination
from fitloom.llm.decontamination import decontaminate, suffix_array, with_contamination
from fitloom.llm.jobs import contamination_report
from fitloom.runtime import checkpoint, create_small_dataframe
from tests.llm.conftest import LONG_TEXT

ITEMS_SCHEMA = "item_id bigint, text string"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(texts, items, window=13):
    """Yield (n_words, n_hit, item_ids, contaminated) for each text using brute-force n-gram lookup."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions) and 20 * len(hit_positions) >= len(words)


def assert_matches_reference(rows, items, window=13):
    actual = [(row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows]
    assert actual == list(
        reference_contamination([row.text for row in rows], items, window)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, 0]
    sort_keys = [(symbol, 0 if symbol else pos) for pos, symbol in enumerate(symbols)]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda pos: sort_keys[pos:]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 120}])
def test_repetitive_texts_match_reference_across_shard_and_block_sizes(
    numbered, table, sizes
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdX", k=rng.randrange(60))) for _ in range(300)]
    items = [
        (i, "-".join(rng.choices("ABcd", k=rng.randrange(3, 20)))) for i in range(16)
    ]
    texts += [f"x {text} {text}" for _, text in items]
    rows = with_contamination(
        numbered(texts), table(ITEMS_SCHEMA, items), window=5, **sizes
    ).collect()
    assert_matches_reference(rows, items, window=5)
    for row in rows:
        for start, length, item_id, item_start in row.matches:
            assert (
                words_of(row.text)[start:][:length]
                == words_of(items[int(item_id)][1])[item_start:][:length]
            )
        if row.doc_id >= 300:
            assert max(match.length for match in row.matches) >= len(
                words_of(items[row.doc_id - 300][1])
            )


def test_only_distinct_hits_are_checkpointed_between_blocks(
    spark_without_broadcasts, monkeypatch
):
    spark = spark_without_broadcasts
    checkpoint_row_counts = []

    def checkpoint_and_count(df):
        checkpointed_df = checkpoint(df)
        checkpoint_row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(decontamination, "checkpoint", checkpoint_and_count)
    items = [(1, "first leak"), (2, "other leak"), (3, "third leak")]
    texts = ["first leak, other leak, third leak"] * 200 + [
        f"clean text {i}" for i in range(400)
    ]
    docs = create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")
    rows = with_contamination(
        docs, create_small_dataframe(spark, items, ITEMS_SCHEMA), block_bytes=12
    ).collect()
    assert len(rows) == len(texts) and max(checkpoint_row_counts) <= len(items)
    assert_matches_reference(rows, items)


def test_contamination_threshold_is_five_percent_inclusive(numbered, table):
    docs = numbered(["Leak " + "other " * 19, "Leak " + "other " * 20])
    assert [
        row.doc_id
        for row in decontaminate(docs, table(ITEMS_SCHEMA, [(1, "leak")])).collect()
    ] == [1]


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 12}])
def test_handles_edge_case_rows(odd_docs, odd_rows, no_docs, table, sizes):
    items = [(10, "THE same"), (9, "the same"), (9, "same order")]
    items += [(None, "a"), (2, None), (3, "?"), (4, LONG_TEXT[:900])]
    rows = with_contamination(odd_docs, table(ITEMS_SCHEMA, items), **sizes).collect()
    assert len(rows) == len(odd_rows)
    assert_matches_reference(rows, items)
    clean_df = decontaminate(odd_docs, table(ITEMS_SCHEMA, []))
    assert (clean_df.columns, clean_df.count(), clean_df.first().matches) == (
        odd_docs.columns,
        len(odd_rows),
        "matches",
    )
    assert (
        with_contamination(no_docs, table(ITEMS_SCHEMA, items), **sizes).collect() == []
    )


def test_contamination_report_matches_reference(spark, corpus_dir, documents):
    items = pd.read_parquet(f"{corpus_dir}/benchmark.parquet").itertuples(index=False)
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, n_hit, ids, contaminated) in zip(
            documents.index, reference_contamination(documents.text, items)
        )
    ]
    assert sorted(
        contamination_report(spark, corpus_dir).drop("longest_match").collect()
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
