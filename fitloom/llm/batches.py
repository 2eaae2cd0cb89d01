"""Vectorized text processing on executors, in slices of a few megabytes and without per-word Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from fitloom.functions.numeric import ColumnLike, as_column

SLICE_BYTES = 4 * 2**20


def text_or_empty(text: ColumnLike) -> Column:
    return coalesce(as_column(text).cast("string"), lit(""))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: ColumnLike,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of about `slice_bytes`. It must return one value per text.

    Texts are never split: an oversized text gets its own slice. Nulls are replaced with the empty string, and
    invalid UTF-8 with U+FFFD.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slice_by_bytes(texts, slice_bytes))

    return arrow_udf(apply, return_type)(make_valid_utf8(text_or_empty(text)))


def slice_by_bytes(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    _, offsets = to_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + slice_bytes, side="right") - 1,
        )
        yield texts.slice(start, stop - start)
        start = stop


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets: the start of each string and the end of the last."""
    is_large = pa.types.is_large_string(strings.type) or pa.types.is_large_binary(
        strings.type
    )
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        strings.offset + len(strings) + 1,
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from concatenated bytes and offsets. This is the inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list(values: pa.Array) -> list:
    """Convert a flat Arrow array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def byte_class(members: bytes) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in members for value in range(256))


NON_ASCII = bytes(range(128, 256))
LETTERS = byte_class(b"abcdefghijklmnopqrstuvwxyz" + NON_ASCII)
LETTERS_AND_DIGITS = byte_class(b"abcdefghijklmnopqrstuvwxyz0123456789" + NON_ASCII)
NOT_SPACE = bytes(not bytes([value]).isspace() for value in range(256))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a text batch. Text i has the words `distinct[codes[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which holds one value per distinct word, over the words of each text."""
        return segment_sums(word_values.take(self.codes), self.offsets)


def split_words(texts: pa.Array, word_bytes: bytes) -> TokenizedTexts:
    """Tokenize texts into maximal runs of bytes in a `byte_class`, which must include all non-ASCII bytes or none."""
    data, text_offsets = to_bytes(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_data = data[is_word_byte]
    words = from_bytes(
        word_data,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_data)),
    )
    return TokenizedTexts.of(
        words, np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    )
