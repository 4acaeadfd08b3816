"""Count word pieces without building them.

Greedy longest-match-first pieces of a word are found in one pass over its
characters: a trie of the vocabulary has, for each node, a failure link to
where matching goes on once the longest pieces are taken off, and the number of pieces that takes.
A character that no piece begins with at its place counts as its UTF-8 bytes, each of which has a piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from revlens.llm.texts import Memo, slices

_BITS = 21  # of a code point


def _bytes(letter: int) -> int:
    """How many bytes a code point has in UTF-8."""
    return 1 + (letter > 0x7F) + (letter > 0x7FF) + (letter > 0xFFFF)


class PieceCounter:
    """``first`` holds the pieces that may begin a word, ``later`` those that may follow. An empty string in ``first`` is the
    mark of a word's beginning on its own, a piece that any of the later ones may follow."""

    def __init__(self, first: Iterable[str], later: Iterable[str]):
        first = set(first)
        self.go: dict[int, int] = {}
        self.fail, self.popped = [1, 1], [int("" in first), 0]  # 0: before a word, 1: after a piece
        whole: set[int] = set()
        order: list[tuple[int, int, int]] = []  # (depth, parent, node)
        for root, pieces in ((0, first), (1, later)):
            for piece in set(pieces) - {""}:
                node = root
                for depth, c in enumerate(piece):
                    key = node << _BITS | ord(c)
                    if key not in self.go:
                        self.go[key] = len(self.fail)
                        order.append((depth, node, len(self.fail)))
                        self.fail.append(1)
                        self.popped.append(0)
                    node = self.go[key]
                whole.add(node)
        letter = {node: key & (1 << _BITS) - 1 for key, node in self.go.items()}
        for _, parent, node in sorted(order):
            if node in whole:
                self.popped[node] = 1
            elif parent == 1:
                self.popped[node] = _bytes(letter[node])
            else:
                at, n = self._after(self.fail[parent], letter[node])
                self.fail[node], self.popped[node] = at, n + self.popped[parent]

    def _after(self, node: int, letter: int) -> tuple[int, int]:
        """Where matching stands after one more character, and the number of pieces taken off for that."""
        n = 0
        while (node << _BITS | letter) not in self.go:
            if node == 1:
                return 1, n + _bytes(letter)
            n += self.popped[node]
            node = self.fail[node]
        return self.go[node << _BITS | letter], n

    def count(self, word: str) -> int:
        """The number of pieces."""
        go, fail, popped, node, n = self.go, self.fail, self.popped, 0, 0
        for c in word:
            key = ord(c)
            while (node << _BITS | key) not in go:
                if node == 1:
                    n += _bytes(key)
                    break
                n += popped[node]
                node = fail[node]
            else:
                node = go[node << _BITS | key]
        while node != 1:
            n += popped[node]
            node = fail[node]
        return n


def sentence_piece_counter(folder: str | None = None, name: str = "piece_bpe_32k.model") -> PieceCounter:
    """A counter over the vocabulary of a SentencePiece model, whose pieces that
    begin a word carry a mark. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in usual]
    return PieceCounter([p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if p[0] != "▁"])


def piece_count(text: Column | str, counter: PieceCounter) -> Column:
    """The number of word pieces of a whole text, whose words are separated by white space; 0 for NULL and for no word."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        words = Memo(counter.count)
        n = [sum(map(words.__getitem__, (t or "").split())) for part in slices(texts) for t in part.to_pylist()]
        return pa.array(np.array(n, np.int64))

    return count(F.col(text) if isinstance(text, str) else text)
