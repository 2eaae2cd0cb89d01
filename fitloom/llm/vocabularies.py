"""Tokenizer file parsing and the trie used to build the matching automata.

Files are read on the driver. The data that executors need is serialized with the tasks.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Piece types and the BPE model type, as numbered in the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE_MODEL_TYPE = 2


class Piece(NamedTuple):
    """A vocabulary entry, with the space markers in its text replaced by plain spaces."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """A SentencePiece model. `unsupported` lists the features it uses beyond plain BPE with byte fallback."""

    pieces: list[Piece]
    adds_space: bool
    unknown_text: str
    unsupported: list[str]


def default_model_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL}"
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def read_piece_model(path: str | Path) -> PieceModel:
    """Parse a SentencePiece `.model` file. The integer keys below are its protobuf field numbers."""
    messages = [
        (field_number, dict(_iter_protobuf_fields(value)))
        for field_number, value in _iter_protobuf_fields(Path(path).read_bytes())
    ]
    pieces = [
        Piece(
            fields[1].decode().replace(SPACE_MARKER, " "),
            fields.get(2, 0.0),
            fields.get(3, NORMAL),
        )
        for field_number, fields in messages
        if field_number == 1
    ]
    trainer_spec = dict(messages).get(2, {})
    normalizer_spec = dict(messages).get(3, {})
    features = {
        "a model type other than BPE": trainer_spec.get(3) != _BPE_MODEL_TYPE,
        "no byte fallback": not trainer_spec.get(35),
        "spaces at the ends of pieces": trainer_spec.get(24),
        "character normalisation": normalizer_spec.get(2),
        "removal of extra spaces": normalizer_spec.get(4, True),
        "unescaped spaces": not normalizer_spec.get(5, True),
        "user-defined or unused pieces": any(
            piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
        ),
        "pieces that span words": any(
            " " in piece.text.lstrip(" ") for piece in pieces
        ),
    }
    unknown_text = trainer_spec.get(44, " ⁇ ".encode()).decode()
    unsupported = [name for name, is_present in features.items() if is_present]
    return PieceModel(
        pieces, bool(normalizer_spec.get(3, True)), unknown_text, unsupported
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        match tag & 7:
            case 0:
                value, offset = _read_varint(message, offset)
            case 2:
                length, offset = _read_varint(message, offset)
                value = message[offset : offset + length]
                offset = offset + length
            case 5:
                value = struct.unpack_from("<f", message, offset)[0]
                offset = offset + 4
            case _:
                raise ValueError("this is not a SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("this is not a SentencePiece model")


class Trie:
    """A prefix tree with one or more roots. Nodes are integer ids, and the roots have the lowest ids."""

    def __init__(self, *strings_by_root: Iterable[str]):
        self.roots = range(len(strings_by_root))
        self.children: list[dict[str, int]] = [{} for _ in self.roots]
        self.strings: dict[int, str] = {}
        for root, strings in enumerate(strings_by_root):
            for string in filter(None, strings):
                self.strings[self._insert(root, string)] = string

    def _insert(self, node: int, string: str) -> int:
        for char in string:
            node = self.children[node].setdefault(char, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def edges(self) -> Iterator[tuple[int, str, int]]:
        """Yield (parent, character, child) edges in breadth-first order."""
        queue = list(self.roots)
        for parent in queue:
            for char, child in self.children[parent].items():
                queue.append(child)
                yield parent, char, child
