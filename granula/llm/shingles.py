"""Word hashes and shingle sets of whole texts, the common ground of the word-based operators."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words a task remembers the hash of; beyond that it starts afresh, so memory stays bounded.
REMEMBERED_WORDS = 150_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SHIFT = np.uint64(31)


class WordHashes(dict):
    """64-bit hash of each word (UTF-8 bytes), computed when first asked for."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: bytes) -> np.ndarray:
        """Hashes of the words of ``text`` in order, A-Z lower-cased.

        Words are runs of anything but space and the control characters 9 to 13,
        which is how ``bytes.split`` sees white space.
        """
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive word hashes."""
    count = len(hashes) - width + 1
    out = hashes[:count].copy()
    for i in range(1, width):
        out = out * _STEP + hashes[i:i + count]
    return scramble(out + np.uint64(width))


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words.

    A text with fewer words counts as one shingle, a text without words has none.
    """
    if len(hashes) == 0:
        return hashes
    return np.unique(joined(hashes, min(width, len(hashes))))
