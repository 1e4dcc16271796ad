"""Words of a text as hashes, and runs of words as shingles, in NumPy arrays."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")

#: Words whose hash a Python worker remembers before it starts anew.
CACHE_WORDS = 50_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8"))
        return value


_hashes = _Hashes()


def hash_words(words: list[str]) -> np.ndarray:
    """One 64-bit hash for each word, equal in every process."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the words of ``text`` in order, without case or punctuation."""
    return hash_words(WORD.findall(text.lower()))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, by its first word; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, size):
        out *= _STEP
        out ^= words[k : k + count]
    out ^= out >> np.uint64(32)
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def shingles(text: str, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; a shorter text is one run of all its words."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
