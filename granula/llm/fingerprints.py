"""Document fingerprints by winnowing.

Every run of ``GRAM`` code points is hashed with a rolling polynomial. Of each window
of ``WINDOW`` neighbouring hashes the smallest is chosen, the rightmost on a tie, and
kept with its position. Two texts that share a passage of at least
``GRAM + WINDOW - 1`` code points therefore share a fingerprint from it, and no match
shorter than ``GRAM`` is ever reported.

In texts under ``2 * (GRAM + WINDOW - 1)`` code points the window is smaller, so that a passage of half
the text's length is enough, if it has ``GRAM`` code points. A smaller window chooses all that
a larger one does, so fingerprints of short and long texts can be compared.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM = 12
WINDOW = 32

_BASE = 0x01000193


def _rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hash of each run of ``length`` codes, put together from runs half as long."""
    if length == 1:
        return codes
    half = length // 2
    runs = _rolling(codes, half)
    count = len(codes) - 2 * half + 1
    runs = runs[:count] * np.uint32(pow(_BASE, half, 1 << 32)) + runs[half:half + count]
    if length % 2:
        runs = runs[:-1] * np.uint32(_BASE) + codes[length - 1:]
    return runs


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes (32 bits) and their positions, in order.

    A text shorter than ``gram`` has the hash of the whole text; an empty one has none. ``window`` is the
    largest window; a short text has a smaller one.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    if not len(codes):
        return codes, codes
    hashes = _rolling(codes, min(gram, len(codes)))
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    hashes ^= hashes >> np.uint32(13)
    # The hash in the upper half, and in the lower a number that falls from left to right.
    last = np.uint64(0xFFFFFFFF)
    least = hashes.astype(np.uint64) << np.uint64(32) | last - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    window = max(1, min(window, len(codes) // 2 - gram + 1))
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    chosen = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (chosen >> np.uint64(32)).astype(np.uint32), (last - (chosen & last)).astype(np.uint32)


def to_text(hashes: np.ndarray, positions: np.ndarray) -> str:
    """Base 64 of the hashes (4 bytes each, little-endian), then of the gaps between positions (2 bytes each)."""
    gaps = np.diff(positions, prepend=np.uint32(0)).astype("<u2")
    return base64.b64encode(hashes.astype("<u4").tobytes() + gaps.tobytes()).decode()


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a fingerprint written by :func:`to_text`."""
    raw = base64.b64decode(fingerprint)
    count = len(raw) // 6
    return np.frombuffer(raw, "<u4", count), np.cumsum(np.frombuffer(raw, "<u2", count, 4 * count), dtype=np.uint32)


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each whole text as text (see :func:`to_text`); a null text counts as empty."""
    return pd.Series([to_text(*winnow(t or "")) for t in texts], dtype=object)


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Jaccard similarity of two fingerprints' distinct hashes; two empty fingerprints are alike (1)."""
    out = []
    for a, b in zip(left, right, strict=True):
        if a == b:
            out.append(1.0)
            continue
        x, y = np.unique(from_text(a or "")[0]), np.unique(from_text(b or "")[0])
        shared = len(np.intersect1d(x, y, assume_unique=True))
        out.append(shared / (len(x) + len(y) - shared) if len(x) or len(y) else 1.0)
    return pd.Series(out, dtype=float)
