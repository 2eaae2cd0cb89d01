"""Credential detection in plaintext and in nested layers of URL, Unicode, base64 and compression encodings.

The scan uses a worklist seeded with the original text. Each layer is scanned, then passed to every decoder to
enqueue further layers, until no new ones are produced. Each layer maps its offsets back to its parent's, so every
finding is reported as a span of the original text. Decoded bytes are stored as one character per byte (Latin-1).
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import html
import lzma
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from fitloom.functions.numeric import ColumnLike, as_column
from fitloom.llm.batches import apply_text_udf, to_list
from fitloom.llm.corpus import with_struct_fields

Span = tuple[int, int]

PLACEHOLDER = "[SECRET]"
DECODED_BUDGET = 32 * 2**20
_BUDGET_PER_CHARACTER = 16
_PROBE_LENGTH = 4096
_MIN_SEGMENT_LENGTH = 512

SCAN_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, encodings: array<string>, value_start: int>>, "
    "unscanned array<struct<start: int, end: int>>"
)
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_SECRET_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        *_SPAN_FIELDS,
        ("encodings", pa.list_(pa.string())),
        ("value_start", pa.int32()),
    ]
)
_SCAN_TYPE = pa.struct(
    [
        ("secrets", pa.list_(_SECRET_TYPE)),
        ("unscanned", pa.list_(pa.struct(_SPAN_FIELDS))),
    ]
)

# Secret kind -> (pattern, minimum value length). Each pattern ends with a group that captures the secret value.
RULES = {
    "assign": (
        re.compile(
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

_URL_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
# UTF-8 byte sequences of fullwidth ASCII and zero-width characters, read as Latin-1.
_OBFUSCATED_BYTES = r"\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe2\x80[\x8b-\x8d]"
_ZERO_WIDTH = "\u200b\u200c\u200d\u2060\ufeff"
_FULLWIDTH_SHIFT = 0xFEE0
# HTML entity names for the characters used by the rules and encodings.
_ENTITIES = "amp|apos|bsol|colon|equals|lowbar|num|percnt|period|plus|quot|semi|sol"
_UNICODE_ESCAPE = re.compile(
    r"[\\%]u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});"
    rf"""|(?P<entity>&(?:{_ENTITIES});)(?:(?<=amp;)amp;)*|(?<!\\)\\+(?P<quoted>["'/])"""
    rf"|(?P<bytes>{_OBFUSCATED_BYTES})|(?P<disguised>[\uff01-\uff5e{_ZERO_WIDTH}])"
)
# The space between two plain words is a safe split point, since no secret or escape sequence can span it.
_PLAIN_WORD = r"[A-Za-z\u0100-\u1fff]+"
_PLAIN_GAP = re.compile(rf" {_PLAIN_WORD}( ){_PLAIN_WORD} ")
_LAST_PLAIN_GAP = re.compile(rf"(?s).*{_PLAIN_GAP.pattern}")
# UTF-16 pads each ASCII character with a null byte. The shortest secret is 12 characters long.
_WIDE_RUN = re.compile(r"[ -~](?:\x00[ -~]){11}")
_WIDE_PADDING = re.compile(r"\x00")
# The shortest secret encodes to 16 base64 characters. Lines of 60 or more may wrap, as in MIME and PEM.
_BASE64_CHAR = "[A-Za-z0-9+/_-]"
_BASE64_RUN = re.compile(
    rf"{_BASE64_CHAR}{{16,}}(?:(?<={_BASE64_CHAR}{{60}})\r?\n{_BASE64_CHAR}+)*={{0,2}}"
)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")
_LINE_BREAK = re.compile(r"[\r\n]")
# Magic bytes of the supported compression formats.
_COMPRESSED = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_SCANNABLE_CONTENT = re.compile(
    rf"[ -~]{{12}}|{_WIDE_RUN.pattern}|{_OBFUSCATED_BYTES}|{_COMPRESSED.pattern}"
)
# Every rule and decoder requires one of these patterns, so texts without a match can skip the full scan.
_PREFILTER_PATTERN = rf"[:=%\\]|&[#\w]|{_BASE64_CHAR}{{16}}|[\x00\x01\x1f^\x9c\xda\xfd{_ZERO_WIDTH}\x{{ff01}}-\x{{ff5e}}]"


class Secret(NamedTuple):
    """A rule match with offsets into the original text. The sensitive value spans `value_start` to `end`."""

    kind: str
    start: int
    end: int
    encodings: list[str]
    value_start: int


class DecodedLayer(NamedTuple):
    """A layer of decoded text. `to_parent` maps a span in this layer to the encoded span in its parent."""

    text: str
    encoding: str = ""
    to_parent: Callable[[int, int], Span] | None = None
    parent: DecodedLayer | None = None

    def trace(self, start: int, end: int) -> tuple[Span, list[str]]:
        """Map a span back to the original text and return it with its encodings, outermost first."""
        layer, encodings = self, []
        while layer.parent is not None:
            encodings.append(layer.encoding)
            start, end = layer.to_parent(start, end)
            layer = layer.parent
        return (start, end), encodings[::-1]


def _unescape_layers(
    layer: DecodedLayer,
    encoding: str,
    pattern: re.Pattern,
    decode_fn: Callable[[re.Match], str],
) -> Iterator[DecodedLayer]:
    """Yield one layer per escaped segment, so deep nesting in one segment does not copy the entire text."""
    for start, end in _find_escaped_spans(layer.text, pattern):
        text, to_parent = _replace_escapes(
            layer.text[start:end], start, pattern, decode_fn
        )
        if text != layer.text[start:end]:
            yield DecodedLayer(text, encoding, to_parent, layer)


def _find_escaped_spans(text: str, pattern: re.Pattern) -> Iterator[Span]:
    """Yield spans covering all escapes, extended to safe split points because a secret may be only partly escaped."""
    end = 0
    while match := pattern.search(text, end):
        gap_before = _LAST_PLAIN_GAP.match(text, end, match.start())
        gap_after = _PLAIN_GAP.search(text, match.end() + _MIN_SEGMENT_LENGTH)
        start = gap_before.start(1) if gap_before else end
        end = gap_after.start(1) if gap_after else len(text)
        yield start, end


def _replace_escapes(
    text: str, offset: int, pattern: re.Pattern, decode_fn: Callable[[re.Match], str]
) -> tuple[str, Callable[[int, int], Span]]:
    """Return the unescaped text and a function that maps its spans back to the parent layer."""
    positions, shifts, escape_lengths = [0], [0], {}

    def replace(match: re.Match) -> str:
        char = decode_fn(match)
        if len(char) == 1:
            escape_lengths[match.start() - shifts[-1]] = len(match[0])
        shifts.append(shifts[-1] + len(match[0]) - len(char))
        positions.append(match.end() - shifts[-1])
        return char

    def to_parent(start: int, end: int) -> Span:
        first, last = (
            offset + pos + shifts[bisect_right(positions, pos) - 1]
            for pos in (start, end - 1)
        )
        return first, last + escape_lengths.get(end - 1, 1)

    return pattern.sub(replace, text), to_parent


def _decode_url_escape(match: re.Match) -> str:
    return chr(int(match[1], 16))


def _decode_unicode_escape(match: re.Match) -> str:
    if match.lastgroup in ("entity", "quoted"):
        return match["quoted"] or html.unescape(match["entity"])
    if match.lastgroup in ("bytes", "disguised"):
        char = match["disguised"] or match["bytes"].encode("latin-1").decode()
        return "" if char in _ZERO_WIDTH else chr(ord(char) - _FULLWIDTH_SHIFT)
    code_point = int(match[match.lastindex], 10 if match.lastgroup == "decimal" else 16)
    return chr(code_point) if code_point <= 0x10FFFF else match[0]


def _decode_base64_layers(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode each base64 run at all four alignments, since it may be prefixed by unrelated base64 characters."""
    for run in _BASE64_RUN.finditer(layer.text):
        encoded = run[0].translate(_TO_STANDARD_BASE64)
        for skipped in range(4):
            decodable_end = len(encoded) - ((len(encoded) - skipped) % 4 == 1)
            text = binascii.a2b_base64(encoded[skipped:decodable_end] + "==").decode(
                "latin-1"
            )
            if _SCANNABLE_CONTENT.search(text):
                breaks = [
                    match.start() - i
                    for i, match in enumerate(_LINE_BREAK.finditer(run[0]))
                ]
                yield DecodedLayer(
                    text,
                    "base64",
                    partial(_base64_span, run.span(), breaks, skipped, len(text)),
                    layer,
                )


def _base64_span(
    run: Span, breaks: list[int], skipped: int, length: int, start: int, end: int
) -> Span:
    encoded_positions = skipped + start * 4 // 3, skipped + (end * 4 - 1) // 3
    first, last = (
        run[0] + pos + bisect_right(breaks, pos) for pos in encoded_positions
    )
    return first, run[1] if end == length else last + 1


def _decompress_layer(
    layer: DecodedLayer, magic: re.Match, max_bytes: int
) -> Iterator[DecodedLayer]:
    """Yield a layer of up to `max_bytes` decompressed bytes. Every span in it maps to the entire compressed stream."""
    start, codec = magic.start(), magic.lastgroup
    try:
        # Ordinary text such as "x^2" can match the magic bytes. Probe a short prefix to avoid copying the rest.
        _decompress(codec, layer.text[start : start + _PROBE_LENGTH], _PROBE_LENGTH)
        decompressed, unused_data = _decompress(codec, layer.text[start:], max_bytes)
    except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        return
    span = start, len(layer.text) - len(unused_data)
    if decompressed:
        yield DecodedLayer(
            decompressed.decode("latin-1"), codec, lambda *_: span, layer
        )


def _decompress(codec: str, text: str, max_bytes: int) -> tuple[bytes, bytes]:
    """Return the decompressed bytes and any input known to follow the end of the stream."""
    data = text.encode("latin-1", "replace")
    if codec == "zstd":
        return zstandard.ZstdDecompressor().stream_reader(data).read(max_bytes), b""
    gzip_or_zlib = partial(zlib.decompressobj, zlib.MAX_WBITS | 32)
    decompressor = {"bzip2": bz2.BZ2Decompressor, "xz": lzma.LZMADecompressor}.get(
        codec, gzip_or_zlib
    )()
    return decompressor.decompress(data, max_bytes), decompressor.unused_data


class SecretScan:
    """Scan one text for secrets and record any spans skipped for exceeding the decoding budget."""

    def __init__(self, text: str, budget: int = DECODED_BUDGET):
        self._left = budget + _BUDGET_PER_CHARACTER * len(text)
        self._unscanned: set[Span] = set()
        findings: dict[tuple[int, int, int], Secret] = {}
        for layer in self._layers(text):
            for rule_idx, (kind, (pattern, min_length)) in enumerate(RULES.items()):
                for match in pattern.finditer(layer.text):
                    if len(match[1]) >= min_length:
                        (start, end), encodings = layer.trace(*match.span())
                        (value_start, _), _ = layer.trace(*match.span(1))
                        findings.setdefault(
                            (start, rule_idx, end),
                            Secret(kind, start, end, encodings, value_start),
                        )
        self.secrets = [findings[key] for key in sorted(findings)]
        self.unscanned = sorted(self._unscanned)

    def _layers(self, text: str) -> Iterator[DecodedLayer]:
        """Yield layers breadth-first, deduplicating by source span and content hash to break cycles."""
        worklist = deque([DecodedLayer(text)])
        seen = set()
        while worklist:
            yield (layer := worklist.popleft())
            for child in self._unwrapped(layer):
                source_span, _ = child.trace(0, len(child.text))
                dedup_key = (
                    source_span,
                    hashlib.sha256(child.text.encode(errors="surrogatepass")).digest(),
                )
                if dedup_key not in seen and self._afford(len(child.text), source_span):
                    seen.add(dedup_key)
                    worklist.append(child)

    def _unwrapped(self, layer: DecodedLayer) -> Iterator[DecodedLayer]:
        yield from _unescape_layers(layer, "url", _URL_ESCAPE, _decode_url_escape)
        yield from _unescape_layers(
            layer, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape
        )
        if "\0" in layer.text and _WIDE_RUN.search(layer.text):
            yield from _unescape_layers(layer, "utf16", _WIDE_PADDING, lambda _: "")
        yield from _decode_base64_layers(layer)
        for magic in _COMPRESSED.finditer(layer.text):
            yield from _decompress_layer(layer, magic, self._left + 1)

    def _afford(self, size: int, source_span: Span) -> bool:
        if size > self._left:
            self._unscanned.add(source_span)
            # Halving the budget leaves room for other layers while bounding the cost of repeated decompression bombs.
            self._left //= 2
            return False
        self._left -= size
        return True


def _iter_scans(texts: pa.Array, budget: int) -> Iterator[SecretScan]:
    empty_scan = SecretScan("")
    scan_mask = to_list(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return (
        SecretScan(text.as_py(), budget) if needs_scan else empty_scan
        for text, needs_scan in zip(texts, scan_mask)
    )


def _scan_texts(budget: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [(scan.secrets, scan.unscanned) for scan in _iter_scans(texts, budget)],
        _SCAN_TYPE,
    )


def _redact_texts(placeholder: str, budget: int, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null for unchanged ones to avoid serializing them back to the JVM."""
    results = []
    for text, scan in zip(texts, _iter_scans(texts, budget)):
        spans = sorted(
            [(secret.value_start, secret.end) for secret in scan.secrets]
            + scan.unscanned
        )
        results.append(
            _redact_spans(text.as_py(), spans, placeholder) if spans else None
        )
    return pa.array(results, pa.string())


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments, pos = [], 0
    for start, end in spans:
        if start > pos or not segments:
            segments.append(text[pos:start])
        pos = max(pos, end)
    return placeholder.join([*segments, text[pos:]])


def with_secrets(
    df: DataFrame, text: str = "text", budget: int = DECODED_BUDGET
) -> DataFrame:
    """Add `secrets` and `unscanned` columns without a shuffle. Both are empty for null or empty text.

    Each secret has a kind, an end-exclusive span in code points, and a list of encodings (empty for plaintext).
    The span of an assignment includes the key name, and `value_start` is the offset of the value. Secrets are sorted
    by start, then kind in `RULES` order, then end.

    The original text is always scanned in full. Nesting depth is unlimited, but to guard against decompression bombs
    the total decoded size is capped at `budget` characters plus 16 times the text length. `unscanned` lists the spans
    that exceed this limit.
    """
    return with_struct_fields(
        df, apply_text_udf(partial(_scan_texts, budget), SCAN_SCHEMA, text)
    )


def redacted(
    text: ColumnLike, placeholder: str = PLACEHOLDER, budget: int = DECODED_BUDGET
) -> Column:
    """Replace each contiguous range of secret values or unscanned spans with one placeholder, preserving nulls."""
    return coalesce(
        apply_text_udf(partial(_redact_texts, placeholder, budget), "string", text),
        as_column(text),
    )
