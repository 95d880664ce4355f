"""Periodic runs in texts: stretches of words that repeat with a fixed period.

Each text is read word by word. A lag is the distance to an earlier occurrence of a word. Every
word adds one to the match length of its lags; a lag that the next word doesn't continue has
ended, and if its match was long enough, the run is emitted at once.

What keeps this sparse: a word counts together with the words that follow it. A run of period
``q`` needs a context of at least ``q`` words, so in a run the nearest earlier occurrence of that context lies
exactly one period back, and no other occurrence needs to be tracked. With contexts of 16, 32, 64, ... words
a position has at most one lag for each, so the work grows with n log n even for one word repeated throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granula.llm.portions import portions
from granula.llm.shingles import WordHashes, scramble

#: A run has at least so many words, and at least so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words in the shortest context. Runs of a period up to this length match for at least as many words.
CONTEXT = 16

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _nearest_lags(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose value occurred before, and the distance to its last occurrence."""
    order = np.argsort(hashes, kind="stable")
    again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    return order[again + 1], order[again + 1] - order[again]


def _lags(hashes: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """For each position the lags that it continues, with the length of the context that they hold for."""
    found: dict[int, list[tuple[int, int]]] = {}
    context, width, shortest = hashes, 1, 1
    while len(context) > width:
        # Contexts of twice the length: each one's hash, then that of the context after it.
        context = scramble(context[:-width] * _STEP + context[width:])
        width *= 2
        if width < CONTEXT:
            continue
        at, lag = _nearest_lags(context)
        if not len(at):
            break
        own = (lag >= shortest) & (lag <= width)
        for i, q in zip(at[own].tolist(), lag[own].tolist(), strict=True):
            found.setdefault(i, []).append((q, width))
        shortest = width + 1
    return found


def find_runs(hashes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a text given as word hashes, by start, then period.

    A run can't be extended on either side, its period is its smallest, and it has at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods.
    """
    runs = []
    if len(hashes) < LEAST_WORDS:
        return runs
    lags = _lags(hashes)
    matches: dict[tuple[int, int], int] = {}

    def end(lag: tuple[int, int], at: int) -> None:
        period, width = lag
        matched = matches.pop(lag)
        length = matched + width - 1 + period
        if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
            runs.append((at - matched - period, length, period))

    last = -1
    for i in sorted(lags):
        for lag in [x for x in matches if i > last + 1 or x not in lags[i]]:
            end(lag, last + 1)
        for lag in lags[i]:
            matches[lag] = matches.get(lag, 0) + 1
        last = i
    for lag in list(matches):
        end(lag, last + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _kept_words(words: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words stay when every run is cut down to its first period."""
    change = np.zeros(words + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:-1]) == 0


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` (array of ``start, length, period``, by start, then period) and ``collapsed`` for each row.

    Words are runs of anything but space and the control characters 9 to 13, numbered from 0, and
    are told apart by 64-bit hashes. ``collapsed`` is the text with every run cut down to its first period, words
    joined by one space. Null and empty texts have no runs and collapse to an empty text. A repeated row
    gives a repeated result. Other columns are ignored. Texts may have any length; a task holds a few hundred.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in portions(batches):
            found, collapsed = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                runs = find_runs(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
                if runs:
                    words = [words[i] for i in np.flatnonzero(_kept_words(len(words), runs))]
                found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
                collapsed.append(b" ".join(words))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "runs": pa.array(found, kind),
                                              "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
