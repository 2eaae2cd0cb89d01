import base64
import bz2
import gzip
import hashlib
import html
import json
import lzma
import re
import zlib
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.jobs import secret_report
from fitloom.llm.secrets import DecodedLayer, SecretScan, redacted, with_secrets

# All credentials in this file are fake test data.
FAKE_AWS_KEY = "AKIA" + "MADEUP0123456789"
HEX_TOKEN = "0123456789abcdef01234567"

ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04x}" for byte in data).encode(),
    "entities": lambda data: "".join(f"&#{byte};" for byte in data).encode(),
    "fullwidth": lambda data: "".join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in data.decode()
    ).encode(),
    "base64": base64.b64encode,
    "unpadded": lambda data: base64.urlsafe_b64encode(data).rstrip(b"="),
    "mail": lambda data: base64.encodebytes(data).strip(),
    "gzip": lambda data: base64.b64encode(gzip.compress(data, mtime=0)),
    "zlib": lambda data: quote(zlib.compress(data)).encode(),
    "bzip2": lambda data: base64.b64encode(bz2.compress(data)),
    "xz": lambda data: base64.b64encode(lzma.compress(data)),
    "zstd": lambda data: base64.b64encode(zstandard.compress(data)),
}


def reference_secret_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "Token",
                "ſecret",
                "API_key",
                "=",
                ":",
                " ",
                '"',
                "abc",
                "😀",
                FAKE_AWS_KEY,
                HEX_TOKEN,
                "%41",
                "\n",
            ]
        )
    )
)
def test_plaintext_secrets_match_reference(parts):
    text = "".join(parts)
    assert [
        secret[:3] for secret in SecretScan(text).secrets if not secret[3]
    ] == reference_secret_spans(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_nested_secret_spans_fall_within_encoded_blob(encodings):
    blob = f"key {FAKE_AWS_KEY} ends".encode()
    for encoding in encodings:
        blob = ENCODERS[encoding](blob)
    scan = SecretScan(f"é😀 {blob.decode()} after")
    spans = [(start, end) for kind, start, end, *_ in scan.secrets if kind == "access"]
    assert spans and not scan.unscanned
    assert all(3 <= start < end <= 3 + len(blob.decode()) for start, end in spans)


def test_spans_are_exact_through_escapes_and_base64():
    assert SecretScan("x pass%77ord%3Dhun%74er2 y").secrets == [
        ("assign", 2, 24, ["url"], 15)
    ]
    assert SecretScan(f"{FAKE_AWS_KEY[:6]}\u200b{FAKE_AWS_KEY[6:]}").secrets == [
        ("access", 0, 21, ["unicode"], 0)
    ]
    prefixed_base64 = (
        "id" + base64.b64encode(f"three {HEX_TOKEN} more words".encode()).decode()
    )
    assert SecretScan(prefixed_base64).secrets == [("hex", 10, 42, ["base64"], 10)]


@pytest.mark.parametrize("escape", [html.escape, json.dumps])
@pytest.mark.parametrize("depth", [1, 3])
def test_detects_assignment_with_escaped_quotes(escape, depth):
    text = '{"password": "made-up-value"}'
    for _ in range(depth):
        text = escape(text)
    assert [
        text[secret.value_start : secret.end] for secret in SecretScan(text).secrets
    ] == ["made-up-value"]


@pytest.mark.parametrize("codec", ["utf-16", "utf-16-le", "utf-16-be"])
@pytest.mark.parametrize("outer", ["url", "base64", "gzip"])
def test_detects_utf16_encoded_secret(codec, outer):
    (secret,) = SecretScan(
        ENCODERS[outer](f"$key = '{FAKE_AWS_KEY}'".encode(codec)).decode()
    ).secrets
    assert (secret.kind, secret.encodings[-2:]) == ("access", [outer, "utf16"])


def test_adjacent_invisible_characters_do_not_duplicate_findings():
    assert SecretScan(f"\u200b{FAKE_AWS_KEY}\u200b.").secrets == [
        ("access", 1, 21, [], 1)
    ]
    assert SecretScan(FAKE_AWS_KEY.encode("utf-16-le").decode()).secrets == [
        ("access", 0, 39, ["utf16"], 0)
    ]


def test_long_backslash_run_is_fully_scanned():
    assert SecretScan("\\" * 500_000 + FAKE_AWS_KEY).secrets == [
        ("access", 500_000, 500_020, [], 500_000)
    ]


def test_assignment_span_includes_key_and_records_value_offset():
    assert SecretScan(f'my token: "{HEX_TOKEN}"').secrets == [
        ("assign", 3, 35, [], 11),
        ("hex", 11, 35, [], 11),
    ]


def test_scan_terminates_on_decoding_cycle():
    class ReversingScan(SecretScan):
        def _unwrapped(self, layer):
            yield DecodedLayer(
                layer.text[::-1], "mirror", lambda *_: (0, len(layer.text)), layer
            )

    scan = ReversingScan(FAKE_AWS_KEY[::-1])
    assert (scan.secrets, scan.unscanned) == ([("access", 0, 20, ["mirror"], 0)], [])


def test_reports_decompression_bomb_and_detects_adjacent_secret():
    gzip_bomb = ENCODERS["gzip"](b" " * 5_000_000).decode()
    scan = SecretScan(
        f"{gzip_bomb} {ENCODERS['gzip'](FAKE_AWS_KEY.encode()).decode()}",
        budget=100_000,
    )
    assert scan.unscanned == [(0, len(gzip_bomb))]
    assert [(secret.kind, secret.encodings) for secret in scan.secrets] == [
        ("access", ["base64", "gzip"])
    ]


@pytest.mark.parametrize(("ampersand", "depth"), [("amp;", 5_000), ("#38;", 400)])
def test_long_text_with_deeply_nested_entity_is_fully_scanned(ampersand, depth):
    filler = "plain and harmless words " * 20_000
    text = f"{filler}token &{ampersand * depth}equals; made-up-value {filler}"
    scan = SecretScan(text)
    assert [text[secret.value_start : secret.end] for secret in scan.secrets] == [
        "made-up-value"
    ]
    assert scan.unscanned == []


def test_text_with_many_false_zlib_headers_is_fully_scanned():
    scan = SecretScan("x^2 + " * 50_000 + FAKE_AWS_KEY)
    assert (scan.secrets, scan.unscanned) == (
        [("access", 300_000, 300_020, [], 300_000)],
        [],
    )


def test_redacts_secrets_in_every_encoding(numbered):
    encoded_texts = [
        f"see {encoder(FAKE_AWS_KEY.encode()).decode()} here"
        for encoder in ENCODERS.values()
    ]
    docs = numbered(
        [f'token = "{HEX_TOKEN}" and {FAKE_AWS_KEY}', None, "clean", *encoded_texts]
    )
    actual = [
        row[0] for row in docs.orderBy("doc_id").select(redacted("text")).collect()
    ]
    assert actual == [
        'token = "[SECRET]" and [SECRET]',
        None,
        "clean",
        *["see [SECRET] here"] * len(encoded_texts),
    ]


def test_handles_edge_case_rows(odd_docs, odd_rows, no_docs, numbered):
    assert [
        (row.secrets, row.unscanned) for row in with_secrets(odd_docs).collect()
    ] == [([], [])] * len(odd_rows)
    assert with_secrets(no_docs).collect() == []
    assert (
        with_secrets(numbered(["é " * 1_000_000 + FAKE_AWS_KEY]))
        .first()
        .secrets[0]
        .start
        == 2_000_000
    )


def test_secret_report_matches_reference(spark, corpus_dir, documents):
    rows = secret_report(spark, corpus_dir).collect()
    assert len(rows) == len(documents) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_secret_spans(documents.text[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


@pytest.mark.parametrize("depth", [2, 60])
def test_nested_encodings_have_no_depth_limit(depth):
    text = "token=abcdef"
    for _ in range(depth):
        text = quote(text)
    assert [
        secret.encodings
        for secret in SecretScan(text).secrets
        if secret.kind == "assign"
    ] == [["url"] * depth]
