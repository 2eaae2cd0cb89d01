"""WordPiece token counting with a linear-time longest-match automaton (Song et al., 2021).

Greedy WordPiece matching takes the longest piece at the start of a word, then the longest continuation, and so on.
A naive implementation backtracks. Here each trie node stores a failure link and the number of pieces emitted when
matching fails at that node, so every character is read once and no tokens are materialised.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fitloom.llm.batches import (
    NOT_SPACE,
    apply_text_udf,
    split_words,
    to_list,
    to_struct,
)
from fitloom.llm.corpus import with_struct_fields
from fitloom.llm.vocabularies import NORMAL, Trie, read_piece_model

# Split words on whitespace. Each Unicode punctuation character or ASCII symbol is a separate word.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\p{{White_Space}}{_PUNCTUATION}]+|[{_PUNCTUATION}]")
_START, _CONTINUATION, _NOWHERE = 0, 1, -1
_SLICE_BYTES = 8 * 2**20


class WordPieceCounter:
    """Token-counting automaton built from word-initial and continuation pieces."""

    def __init__(self, starts: Iterable[str], continuations: Iterable[str]):
        trie = Trie(starts, continuations)
        self._children = trie.children
        self._links = [_NOWHERE] * len(trie.children)
        self._popped = [0] * len(trie.children)
        for parent, char, node in trie.edges():
            if node in trie.strings:
                self._links[node], self._popped[node] = _CONTINUATION, 1
                continue
            link = self._links[parent]
            pop_count = self._popped[parent]
            while link != _NOWHERE and char not in trie.children[link]:
                link, pop_count = self._links[link], pop_count + self._popped[link]
            if link != _NOWHERE:
                self._links[node], self._popped[node] = (
                    trie.children[link][char],
                    pop_count,
                )

    @classmethod
    def load(cls, path: str | Path) -> WordPieceCounter:
        """Load a vocabulary file (one piece per line, continuations prefixed with `##`) or a SentencePiece `.model`.

        In a SentencePiece model, pieces with a leading space are word-initial and the rest are continuations. Single
        characters can be both.
        """
        if Path(path).suffix == ".model":
            pieces = [
                piece.text
                for piece in read_piece_model(path).pieces
                if piece.kind == NORMAL
            ]
            starts = [
                piece.lstrip(" ")
                for piece in pieces
                if piece.startswith(" ") or len(piece) == 1
            ]
            return cls(starts, [piece for piece in pieces if not piece.startswith(" ")])
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        return cls(pieces, [piece[2:] for piece in pieces if piece.startswith("##")])

    def pieces_in(self, word: str) -> int:
        """Return the number of pieces in a word under greedy matching, or 0 if it cannot be tokenised."""
        children = self._children
        failure_links = self._links
        pop_counts = self._popped
        node, count = _START, 0
        for char in word:
            while char not in children[node]:
                count += pop_counts[node]
                if (node := failure_links[node]) == _NOWHERE:
                    return 0
            node = children[node][char]
        while node != _CONTINUATION:
            count += pop_counts[node]
            if (node := failure_links[node]) == _NOWHERE:
                return 0
        return count

    def count(self, texts: pa.Array) -> pa.StructArray:
        runs = split_words(texts, NOT_SPACE)
        counts = chain.from_iterable(map(self._count_run, to_list(runs.distinct)))
        n_words, n_pieces, n_unknown = map(
            runs.totals, np.fromiter(counts, np.int64).reshape(-1, 3).T
        )
        return to_struct(
            n_words=n_words, n_tokens=n_pieces + n_unknown, n_unknown=n_unknown
        )

    def _count_run(self, run: str) -> tuple[int, int, int]:
        counts = (
            [self.pieces_in(run)]
            if run.isalnum()
            else [self.pieces_in(word) for word in _WORD.findall(run)]
        )
        return len(counts), sum(counts), counts.count(0)


def with_token_counts(
    docs: DataFrame, counter: WordPieceCounter, text: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown`, without a shuffle.

    A word that cannot be tokenised counts as one unknown token. There is no limit on word or text length, and case
    is preserved. All three counts are 0 for null, empty or blank text.
    """
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_struct_fields(
        docs, apply_text_udf(counter.count, schema, text, _SLICE_BYTES)
    )
