import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from fitloom.llm.jobs import token_counts
from fitloom.llm.token_counts import WordPieceCounter, with_token_counts
from fitloom.llm.vocabularies import NORMAL, default_model_path, read_piece_model

VOCABULARY_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=5), max_size=25)


def reference_token_count(word, start_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else start_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@settings(max_examples=300, deadline=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=14), min_size=5),
)
def test_automaton_matches_greedy_reference(start_pieces, continuation_pieces, words):
    counter = WordPieceCounter(start_pieces, continuation_pieces)
    assert list(map(counter.pieces_in, words)) == [
        reference_token_count(word, start_pieces, continuation_pieces) for word in words
    ]


def test_counter_from_vocab_file_recovers_from_failed_prefix_match(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n,\n")
    counts = (
        WordPieceCounter.load(tmp_path / "vocab.txt")
        .count(pa.array(["abcdz, abcz", ""]))
        .to_pylist()
    )
    assert counts == [
        {"n_words": 3, "n_tokens": 6, "n_unknown": 1},
        {"n_words": 0, "n_tokens": 0, "n_unknown": 0},
    ]


@pytest.fixture(scope="module")
def library_tokenizer():
    pieces = [
        piece.text
        for piece in read_piece_model(default_model_path()).pieces
        if piece.kind == NORMAL
    ]
    wordpieces = {
        piece.strip(" ") if piece[0] == " " else f"\t{piece}" for piece in pieces
    }
    tokens = [
        "[UNK]",
        *(wordpieces | {piece for piece in pieces if len(piece) == 1}) - {""},
    ]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(
        models.WordPiece(
            vocabulary, continuing_subword_prefix="\t", max_input_chars_per_word=1000
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def test_corpus_counts_match_tokenizers_library(
    spark, corpus_dir, documents, library_tokenizer
):
    actual = (
        token_counts(spark, corpus_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[documents.index]
    )
    expected = library_tokenizer.encode_batch(documents.text.tolist())
    assert actual.n_tokens.tolist() == [len(encoded.ids) for encoded in expected]
    assert actual.n_words.tolist() == [
        len(set(encoded.word_ids)) for encoded in expected
    ]


def test_handles_edge_case_rows(odd_docs, odd_rows, no_docs, library_tokenizer):
    counter = WordPieceCounter.load(default_model_path())
    rows = with_token_counts(odd_docs, counter).collect()
    assert len(rows) == len(odd_rows)
    for row in rows:
        if row.text == "z" * 30_000:
            assert (row.n_words, row.n_tokens, row.n_unknown) == (1, 15_001, 0)
        else:
            ids = library_tokenizer.encode(row.text or "").ids
            assert (row.n_tokens, row.n_unknown, row.key) == (
                len(ids),
                ids.count(0),
                "key",
            )
    assert with_token_counts(no_docs, counter).collect() == []
