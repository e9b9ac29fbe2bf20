"""Words of UTF-8 texts as 64-bit keys, for vectorised work on word sequences."""

from __future__ import annotations

import numpy as np
import xxhash

_UPPER = bytes(range(65, 91))
# Keeps digits, letters and all non-ASCII bytes; A-Z become lower case, the rest white space.
WORD_BYTES = bytes(
    b + 32 if b in _UPPER else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_MIX = 0x9E3779B97F4A7C15


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(WORD_BYTES).split()


class WordKeys(dict):
    """Hash of each word, kept for words seen before; the store starts anew when full."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        key = self[word] = xxhash.xxh64_intdigest(word)
        return key

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joined_keys(keys: np.ndarray, size: int, gap: int = 1) -> np.ndarray:
    """One key for each run of ``size`` words that lie ``gap`` apart, in order."""
    n = len(keys) - (size - 1) * gap
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = keys[:n].copy()
    for i in range(1, size):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(_MIX) + keys[i * gap : i * gap + n]
    return (out ^ (out >> np.uint64(32))) * np.uint64(_MIX)
