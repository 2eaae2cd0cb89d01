import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.jobs import encoding_report
from fitloom.llm.sentence_pieces import Encoder, SentencePieceTokenizer
from fitloom.llm.vocabularies import NORMAL, Piece, PieceModel, default_model_path


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceTokenizer.load(default_model_path())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=str(default_model_path()))


def reference_bpe_merge(text, scores):
    symbols = list(text)
    while candidates := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, pos = min(candidates)
        symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
    return symbols


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=20
    ),
    st.lists(st.text("ab", max_size=30), min_size=3),
)
def test_encoder_matches_reference_bpe_with_tied_and_unordered_scores(scores, texts):
    vocabulary = [
        Piece(text, score, NORMAL)
        for text, score in ({"a": 0, "b": 0} | scores).items()
    ]
    encoded = (
        Encoder(PieceModel(vocabulary, False, "?", []))
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert [[vocabulary[token_id].text for token_id in ids] for ids in encoded] == [
        reference_bpe_merge(t, scores) for t in texts
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n=-*.tehin", max_size=80), min_size=1))
def test_encode_matches_sentencepiece(pieces, library, texts):
    assert pieces.encoder.encode(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == library.encode(texts)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 270) | st.sampled_from([0, 1, 28705, 229, 153, 132, 198])
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(pieces, library, id_sequences):
    decoded = pieces.decoder.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_sequences]


def test_decode_matches_sentencepiece_for_bytes_around_control_token(pieces, library):
    assert pieces.decoder.decode(pa.array([[197, 1, 131]])).to_pylist() == [
        library.decode([197, 1, 131])
    ]


def test_rejects_out_of_range_ids_and_unsupported_models(pieces):
    with pytest.raises(ValueError, match="outside the vocabulary"):
        pieces.decoder.decode(pa.array([[32_000]]))
    with pytest.raises(ValueError, match="no byte fallback"):
        SentencePieceTokenizer(PieceModel([], True, "?", ["no byte fallback"]))


def test_handles_edge_case_rows(odd_docs, odd_rows, no_docs, table, pieces, library):
    rows = (
        odd_docs.withColumn("ids", pieces.encode("text"))
        .withColumn("back", pieces.decode("ids"))
        .collect()
    )
    assert len(rows) == len(odd_rows)
    assert all(
        row.ids == library.encode(row.text or "")
        and row.back == library.decode(row.ids)
        for row in rows
    )
    assert no_docs.select(pieces.round_trip("text")).collect() == []
    assert table("ids array<int>", [None]).select(pieces.decode("ids")).first()[0] == ""


def test_encoding_report_matches_sentencepiece(spark, corpus_dir, documents, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = zip(documents.index, library.encode(documents.text.tolist()))
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert sorted(encoding_report(spark, corpus_dir).collect()) == sorted(expected)
