"""Number of pieces of each text under a SentencePiece vocabulary, without the pieces themselves.

An Aho-Corasick automaton of the vocabulary lists every piece that ends at each character of
a word. A dynamic programme over these matches carries the best score, the piece it ends with
and the number of pieces so far, under the same rules that :mod:`tidemark.llm.pieces` describes.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.llm.pieces import _RUNS, SPACE, PieceModel, word_runs


class Counter(dict):
    """Piece count of each word, kept for words met before; the store starts anew when full."""

    def __init__(self, model: PieceModel, most_words: int = 400_000):
        super().__init__()
        self.model, self.most_words = model, most_words
        self.merges = model.merges
        self.unknown_score = np.float32(min(model.scores) - 10)
        self.scores = np.array(model.scores, np.float32)
        self.split_lines = not any("\n" in name for name in model.ids)
        self.automaton = ahocorasick.Automaton()
        for name, i in model.ids.items():
            self.automaton.add_word(name, (len(name), i))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most_words:
            self.clear()
        found = self[word] = self._count(word)
        return found

    def _count(self, word: str) -> int:
        ending: list[list[tuple[int, int]]] = [[] for _ in range(len(word) + 1)]
        for last, match in self.automaton.iter(word):
            ending[last + 1].append(match)
        best, piece, count = [np.float32(0)], [-1], [0]
        known = self.merges.known if self.merges else {}
        for end in range(1, len(word) + 1):
            options = ending[end]  # longest first
            if not options or options[-1][0] > 1:
                options.append((1, -1))
            size, own = options[-1]
            if not self.merges:
                scored = [(best[end - s] + (self.scores[i] if i >= 0 else self.unknown_score), s, i) for s, i in options]
                score, size, own = max(scored, key=lambda o: (o[0], o[1]))
                best.append(score)
            elif len(options) > 1:
                for size, own in options:
                    before = piece[end - size]
                    apart = known.get(before << 32 | own) if before >= 0 and own >= 0 else True
                    if self.merges.apart(before, own) if apart is None else apart:
                        break
            piece.append(own)
            pieces = 1 if own >= 0 or not self.model.byte_ids else len(word[end - 1].encode("utf-8", "replace"))
            count.append(count[end - size] + pieces)
        return count[-1]

    def text(self, text: str | None) -> int:
        text = (text or "").replace(" ", SPACE)
        text = SPACE + text if text and self.model.dummy_prefix else text
        return sum(map(self.__getitem__, word_runs(text) if self.split_lines else _RUNS.findall(text)))


def count_pieces(text: Column, model: PieceModel) -> Column:
    """Number of pieces of a text column, as its tokenizer would give; 0 for null and empty texts."""

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(model)
        for array in arrays:
            yield pa.array([counter.text(t.as_py()) for t in array], pa.int64())

    return F.arrow_udf(run, "long")(text)
