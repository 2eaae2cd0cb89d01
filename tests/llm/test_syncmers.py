import random

import pytest
import xxhash

from fitloom.llm.jobs import passage_report
from fitloom.llm.syncmers import (
    anchors,
    as_hex,
    fingerprint,
    jaccard_similarity,
    find_shared_passages,
)


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def hash_ngram(words):
    seed = 42
    for word in words:
        seed = xxhash.xxh64_intdigest(
            xxhash.xxh64_intdigest(word.encode(), 42).to_bytes(8, "little"), seed
        )
    return to_signed_int64(seed)


def reference_anchors(words, k, s):
    syncmers = []
    for start in range(len(words) - k + 1):
        smer_hashes = [
            hash_ngram(words[pos : pos + s]) for pos in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            syncmers.append((start, hash_ngram(words[start : start + k])))
    return syncmers or [(0, hash_ngram(words))]


def make_random_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


@pytest.mark.parametrize(("k", "s"), [(5, 2), (9, 1)])
def test_anchors_are_closed_syncmers(numbered, k, s):
    texts = [make_random_text(length, length, vocabulary=4) for length in range(30)] + [
        make_random_text(0, 500)
    ]
    for text, actual in numbered(texts).select("text", anchors("text", k, s)).collect():
        assert actual == reference_anchors(text.split(), k, s)
        assert all(
            current.position - previous.position <= k - s
            for previous, current in zip(actual, actual[1:])
        )


def test_jaccard_similarity_reflects_text_overlap(table):
    shared_text = make_random_text(1, 600)
    unique_text = make_random_text(2, 200)
    pairs = [
        (f"{shared_text} {unique_text}", other)
        for other in (
            f"{shared_text}\n{unique_text} ",
            f"{make_random_text(3, 200)} {shared_text}",
            make_random_text(4, 800),
        )
    ]
    cjk_text = "".join(map(chr, range(20000, 20500)))
    pairs += [(None, ""), ("", "word"), (cjk_text[:400], cjk_text[100:])]
    rows = (
        table("a string, b string", pairs)
        .select(jaccard_similarity(fingerprint("a"), fingerprint("b")))
        .collect()
    )
    assert [row[0] for row in rows] == [
        1,
        pytest.approx(0.6, abs=0.06),
        0,
        1,
        0,
        pytest.approx(0.6, abs=0.06),
    ]


def test_shifted_passage_is_matched_to_earliest_source(numbered):
    passage = make_random_text(0, 60)
    texts = [
        f"{make_random_text(i, 10 * i)} {passage} {make_random_text(-i - 50, 30)}"
        for i in range(1, 20)
    ]
    rows = find_shared_passages(
        numbered([*texts, make_random_text(99, 300), None])
    ).collect()
    assert sorted((row.doc_id, row.source_id) for row in rows) == [
        (doc_id, 0) for doc_id in range(1, 19)
    ]
    for row in rows:
        assert row.start - row.source_start == 10 * row.doc_id
        assert 10 <= row.source_start <= 12 and 56 <= row.end - row.start <= 60


def test_every_repeated_window_of_51_words_is_reported(numbered):
    lines = [make_random_text(100 + i, 12) for i in range(6)]
    pairs = [f"{first} {second}" for first, second in zip(lines, lines[1:])]
    fragments = [
        " ".join(pair.split()[start : start + 10])
        for pair in pairs
        for start in (0, 5, 10, 14)
    ]
    passages = ["ha " * 60, "tick tock " * 40, " ".join(lines)] * 2
    texts = fragments + [
        f"{make_random_text(n, 9 + n)} {passage} {make_random_text(50 + n, 20)}"
        for n, passage in enumerate(passages)
    ]
    words_by_doc = [text.split() for text in texts]
    reported_positions = set()
    for row in find_shared_passages(numbered(texts)).collect():
        words = words_by_doc[row.doc_id][row.start : row.end]
        assert (
            row.source_id < row.doc_id
            and words == words_by_doc[row.source_id][row.source_start :][: len(words)]
        )
        reported_positions |= {(row.doc_id, pos) for pos in range(row.start, row.end)}
    first_doc_by_window, repeated_positions = {}, set()
    for doc_id, words in enumerate(words_by_doc):
        for start in range(len(words) - 50):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 51]), doc_id)
                < doc_id
            ):
                # The first and last anchors may be up to two words inside the passage boundaries.
                repeated_positions |= {
                    (doc_id, pos) for pos in range(start + 2, start + 49)
                }
    assert (
        len({doc_id for doc_id, _ in repeated_positions}) == 3
        and len(repeated_positions - reported_positions) == 0
    )


def test_handles_edge_case_rows_without_python_udfs(odd_docs, odd_rows, no_docs):
    fingerprints_df = odd_docs.select(
        "text", as_hex(fingerprint("text")).alias("printed")
    )
    assert not any(
        marker in fingerprints_df._jdf.queryExecution().executedPlan().toString()
        for marker in ("Python", "InArrow")
    )
    rows = fingerprints_df.collect()
    assert len(rows) == len(odd_rows)
    assert len({row.printed for row in rows}) == len(
        {tuple((row.text or "").split()) for row in rows}
    )
    assert [
        row[:2]
        for row in find_shared_passages(
            odd_docs.filter("doc_id > 2"), least_anchors=1
        ).collect()
    ] == [(5, 4)]
    assert find_shared_passages(no_docs).collect() == []


def test_reported_passage_boundaries_match_source(spark, corpus_dir, documents):
    rows = passage_report(spark, corpus_dir).collect()
    assert rows
    for row in rows:
        passage = documents.text[row.doc_id].encode().split()[row.start : row.end]
        source_passage = (
            documents.text[row.source_id]
            .encode()
            .split()[row.source_start :][: len(passage)]
        )
        assert row.source_id < row.doc_id and (passage[:5], passage[-5:]) == (
            source_passage[:5],
            source_passage[-5:],
        )
