"""Words and word n-grams as 64-bit numbers, for operators that compare texts."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words remembered per task before the memory is emptied; results do not depend on it.
REMEMBERED_WORDS = 100_000

_STEPS = np.random.default_rng(20_240_607).integers(1, 2**63, 64, dtype=np.uint64) * 2 + 1


class WordHashes(dict):
    """A dictionary that computes the hash of a word the first time it is asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or b"").lower().split()


def shingle_set(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct ``size``-word shingles as sorted hashes. A shorter text is one shingle; a
    text without words has none."""
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed += codes[i:i + count] * _STEPS[i]
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)
