"""SentencePiece BPE encoding and decoding. The encoder uses dynamic programming over the last token of each prefix.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text yields the same two tokens. Each prefix therefore has a unique last token: the piece
ending at that position that is compatible with the last token of the preceding prefix. An Aho-Corasick automaton
enumerates the candidate pieces, a single forward pass fills the table, and backtracking recovers the token IDs.
Runtime is linear in the text length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fitloom.functions.numeric import ColumnLike, as_column
from fitloom.llm.batches import (
    TokenizedTexts,
    from_bytes,
    apply_text_udf,
    to_bytes,
    to_list,
    to_struct,
)
from fitloom.llm.vocabularies import (
    BYTE,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    Piece,
    PieceModel,
    Trie,
    read_piece_model,
)

_DECODE_BATCH_ROWS = 1024
_PAIR_CACHE_SIZE = 500_000
_NO_MERGE = -math.inf
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class SentencePieceTokenizer:
    """Tokenizer whose column expressions match the sentencepiece library's output, without BOS or EOS tokens.

    Null is treated as an empty string or list. Out-of-vocabulary characters fall back to byte pieces. Special token
    names in the input are encoded as ordinary text. No shuffle is required, and text length is unlimited.
    """

    def __init__(self, model: PieceModel):
        if model.unsupported:
            raise ValueError(
                f"cannot encode with this model, which has {' and '.join(model.unsupported)}"
            )
        self.encoder = Encoder(model)
        self.decoder = Decoder(model)

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceTokenizer:
        return cls(read_piece_model(path))

    def encode(self, text_col: ColumnLike) -> Column:
        return apply_text_udf(self.encoder.encode, "array<int>", text_col)

    def decode(self, ids_col: ColumnLike) -> Column:
        """The text of a list of ids. An id outside the vocabulary is an error."""
        decoder = self.decoder

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for start in range(0, len(id_lists), _DECODE_BATCH_ROWS):
                    yield decoder.decode(id_lists.slice(start, _DECODE_BATCH_ROWS))

        return arrow_udf(apply, "string")(as_column(ids_col).cast("array<int>"))

    def round_trip(self, text_col: ColumnLike) -> Column:
        """Encode and decode in a single Python UDF, returning a struct of token `ids` and `decoded` text."""
        return apply_text_udf(
            self._round_trip, "ids array<int>, decoded string", text_col
        )

    def _round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encoder.encode(texts)
        return to_struct(ids=ids, decoded=self.decoder.decode(ids))


class PairCompatibilityCache(dict):
    """Cache of whether BPE leaves a (left, right) pair unchanged. An empty `left` marks the start of a word."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._scores = scores
        self._histories: dict[str, list[tuple[str, str, float]]] = {}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        left, right = pair
        is_reachable = self._history(right)[-1][0] == right
        self[pair] = is_compatible = is_reachable and not (
            left and self._merge_across(left, right)
        )
        return is_compatible

    def _merge_across(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in order and check whether a merge across their boundary ever takes priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, tail, left_score), (head, _, right_score) = next(left_steps), next(
            right_steps
        )
        while True:
            boundary_score = self._scores.get(tail + head, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return True
            if left_score == right_score == _NO_MERGE:
                return False
            if left_score >= right_score:
                _, tail, left_score = next(left_steps)
            else:
                head, _, right_score = next(right_steps)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of encoding a piece in isolation."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while True:
                scores = [
                    self._scores.get(left + right, _NO_MERGE)
                    for left, right in pairwise(symbols)
                ]
                best_score = max(scores, default=_NO_MERGE)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == _NO_MERGE:
                    break
                merge_idx = scores.index(best_score)
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            self._histories[piece] = steps
        return self._histories[piece]


class Encoder:
    """Encode an Arrow array of texts into lists of token IDs."""

    def __init__(self, model: PieceModel):
        self._lead = " " if model.adds_space else ""
        self._ids = {
            piece.text: token_id
            for token_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece): token_id
            for token_id, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        self._compatible = PairCompatibilityCache(
            {text: model.pieces[token_id].score for text, token_id in self._ids.items()}
        )
        trie = Trie(text for text in self._ids if len(text) > 1)
        self._children = trie.children
        self._links = [0] * len(trie.children)
        self._endings: list[tuple[str, ...]] = [()] * len(trie.children)
        for parent, char, node in trie.edges():
            failure_link = self._links[parent]
            while failure_link and char not in trie.children[failure_link]:
                failure_link = self._links[failure_link]
            self._links[node] = failure_link = (
                trie.children[failure_link].get(char, 0) if parent else 0
            )
            self._endings[node] = (
                (trie.strings[node],) if node in trie.strings else ()
            ) + self._endings[failure_link]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self._words(texts)
        sort_indices = pc.sort_indices(words.distinct).to_numpy()
        encoded = self._encode_sorted(to_list(words.distinct.take(sort_indices)))
        inverse_indices = np.empty(len(sort_indices), np.int32)
        inverse_indices[sort_indices[::-1]] = np.arange(len(sort_indices))
        ids_by_word = encoded.take(inverse_indices.take(words.codes))
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _words(self, texts: pa.Array) -> TokenizedTexts:
        """Pre-tokenize by splitting before each run of spaces. No piece spans these boundaries."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, self._lead)
        )
        data, text_offsets = to_bytes(pc.replace_substring(prefixed, SPACE_MARKER, " "))
        is_space = data == ord(" ")
        is_word_start = np.append(is_space, True) & np.append(True, ~is_space)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return TokenizedTexts.of(
            from_bytes(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
        )

    def _encode_sorted(self, words: list[str]) -> pa.ListArray:
        """Return the token IDs of each word, with the words in reverse input order."""
        ids, byte_ids = self._ids, self._byte_ids
        reversed_ids, end_offsets = [], [0]
        for last_tokens in self._last_tokens(words):
            pos = len(last_tokens) - 1
            while pos:
                token = last_tokens[pos]
                if token in ids:
                    reversed_ids.append(ids[token])
                else:
                    reversed_ids.extend(
                        byte_ids[byte] for byte in reversed(token.encode())
                    )
                pos -= len(token)
            end_offsets.append(len(reversed_ids))
        offsets = len(reversed_ids) - np.array(end_offsets[::-1], np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.array(reversed_ids[::-1], pa.int32())
        )

    def _last_tokens(self, words: list[str]) -> Iterator[list[str]]:
        """Yield each word's last token per prefix, reusing entries for the prefix shared by adjacent sorted words."""
        children = self._children
        failure_links = self._links
        matches = self._endings
        compatible = self._compatible
        prev_word, nodes, last_tokens = "", [0], [""]
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del nodes[prefix_length + 1 :], last_tokens[prefix_length + 1 :]
            node = nodes[-1]
            for char in word[prefix_length:]:
                while node and char not in children[node]:
                    node = failure_links[node]
                node = children[node].get(char, 0)
                for token in matches[node]:
                    if compatible[last_tokens[-len(token)], token]:
                        break
                else:
                    token = char
                nodes.append(node)
                last_tokens.append(token)
            prev_word = word
            yield last_tokens


class Decoder:
    """Decode an Arrow array of token ID lists into texts."""

    def __init__(self, model: PieceModel):
        surfaces = [self._surface(piece, model) for piece in model.pieces]
        first_token_surfaces = [
            (
                surface.removeprefix(b" ")
                if model.adds_space and piece.kind == NORMAL
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._size = len(surfaces)
        self._surfaces = pa.array(surfaces + first_token_surfaces, pa.binary())
        self._is_visible = np.array([bool(surface) for surface in surfaces])

    @staticmethod
    def _surface(piece: Piece, model: PieceModel) -> bytes:
        if piece.kind == BYTE:
            return bytes([_parse_byte_piece(piece)])
        return (
            {NORMAL: piece.text, UNKNOWN: model.unknown_text}
            .get(piece.kind, "")
            .encode()
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().copy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError("an id is null or outside the vocabulary")
        row_offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        for start, stop in pairwise(row_offsets.tolist()):
            first_visible_pos = next(
                (pos for pos in range(start, stop) if self._is_visible[ids[pos]]), None
            )
            if first_visible_pos is not None:
                ids[first_visible_pos] += self._size
        surfaces = self._surfaces.take(ids)
        data, offsets = to_bytes(surfaces)
        # Control pieces emit no bytes, so a multi-byte character split by one would wrongly pass UTF-8 validation.
        control_offsets = offsets[1:][
            (np.diff(offsets) == 0) & (offsets[1:] < len(data))
        ]
        if not (data[control_offsets] & 0xC0 == 0x80).any():
            with suppress(pa.ArrowInvalid):
                return from_bytes(data, offsets[row_offsets], pa.binary()).cast(
                    pa.string()
                )
        rows = (
            zip(ids[start:stop], surfaces[start:stop].to_pylist())
            for start, stop in pairwise(row_offsets)
        )
        return pa.array(map(self._repaired, rows), pa.string())

    def _repaired(self, tokens: Iterator[tuple[int, bytes]]) -> str:
        """Decode tokens, replacing each invalid UTF-8 byte with U+FFFD. A character cannot span a control piece."""
        segments = [bytearray()]
        for token_id, surface in tokens:
            segments[-1] += surface
            if not self._is_visible[token_id % self._size]:
                segments.append(bytearray())
        return _ESCAPED_BYTE.sub(
            "\ufffd",
            "".join(segment.decode(errors="surrogateescape") for segment in segments),
        )


def _parse_byte_piece(piece: Piece) -> int:
    """Parse a byte piece such as <0x41> into its integer value."""
    return int(piece.text.strip("<>"), 16)
