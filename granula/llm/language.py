"""Language identification as inference of a mixture of languages.

Every language has a distribution over hashed letter trigrams, counted on labelled
texts. A document is taken as a mixture of languages: expectation-maximisation
estimates the share of each from its trigrams, for growing sets of languages, and
the set with the best penalised likelihood wins.

Trigrams that speak alike for every language form one class (their likelihoods are
rounded to a quarter of a nat). A document is then a short row of class counts, and a batch of
documents is estimated at once by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granula.llm.folds import sampled
from granula.llm.names import free_name
from granula.llm.portions import portions

#: Counters for hashed trigrams.
BUCKETS = 1 << 16
#: Labelled rows to learn from; a fixed pseudo-random sample is taken of more.
TRAINING_ROWS = 20_000
#: Nats of likelihood that each further language must add, for each log of the trigram count.
PENALTY = 4.0

UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around each letter of the lower-cased texts, and the text each is from.

    Everything that isn't a letter counts as a space, before the first letter and after the last too.
    """
    parts = [f" {(t or '').lower()} ".encode("utf-32-le", "surrogatepass") for t in texts]
    codes = np.frombuffer(b"".join(parts), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    middle = np.nonzero(letter)[0]
    spread = codes * np.uint32(0x9E3779B1)
    hashed = spread[middle - 1] * np.uint32(5) + (spread[middle] ^ np.uint32(0x5BD1E995)) * np.uint32(25) + spread[middle + 1]
    hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(p) // 4 for p in parts])
    return (hashed >> np.uint32(16)).astype(np.int64), owner[middle]


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the class of each hashed trigram, and each class's likelihood by language."""

    languages: list[str]
    class_of: np.ndarray
    likelihood: np.ndarray

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Share of each language in each text; all zero for a text without letters."""
        classes = self.likelihood.shape[1]
        hashed, owner = trigrams(texts)
        counts = np.bincount(owner * classes + self.class_of[hashed], minlength=len(texts) * classes)
        counts = counts.reshape(len(texts), classes).astype(np.float32)
        size = counts.sum(1)
        full = np.nonzero(size)[0]
        out = np.zeros((len(texts), len(self.languages)), np.float32)
        if len(full):
            out[full] = self._select(counts[full], size[full])
        return out

    def _estimate(self, counts: np.ndarray, size: np.ndarray, start: np.ndarray, rounds: int
                  ) -> tuple[np.ndarray, np.ndarray]:
        shares = start / start.sum(1, keepdims=True)
        for _ in range(rounds):
            shares = shares * ((counts / (shares @ self.likelihood)) @ self.likelihood.T) / size[:, None]
        return shares, (counts * np.log(shares @ self.likelihood)).sum(1)

    def _select(self, counts: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Add languages in order of their share while the penalised likelihood grows."""
        everything, _ = self._estimate(counts, size, np.ones((len(size), len(self.languages)), np.float32), 12)
        rank = np.argsort(np.argsort(-everything, 1, kind="stable"), 1)
        alone = counts @ np.log(self.likelihood).T
        best = np.eye(len(self.languages), dtype=np.float32)[alone.argmax(1)]
        fit = alone.max(1)
        growing = np.arange(len(size))
        for many in range(2, len(self.languages) + 1):
            start = np.where(rank[growing] < many, everything[growing] + 1e-6, 0).astype(np.float32)
            shares, likely = self._estimate(counts[growing], size[growing], start, 12)
            better = likely - PENALTY * np.log(size[growing] + 1) > fit[growing]
            growing, shares, likely = growing[better], shares[better], likely[better]
            if not len(growing):
                break
            best[growing] = shares
            fit[growing] = likely
        return best


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language of ``(text, lang)``."""
    totals: dict[str, np.ndarray] = {}
    for batch in portions(batches):
        lang = np.array(batch.column("lang").to_pylist(), object)
        hashed, owner = trigrams(batch.column("text").to_pylist())
        for x in set(lang.tolist()):
            totals[x] = totals.get(x, 0) + np.bincount(hashed[(lang == x)[owner]], minlength=BUCKETS)
    for x, total in totals.items():
        at = np.nonzero(total)[0]
        yield pa.RecordBatch.from_pydict({"lang": pa.array([x] * len(at), pa.string()), "bucket": at, "times": total[at]})


def train_language_model(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         lang_col: str = "lang", most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the rows of ``labelled`` with a text and a language, about ``most_rows`` of them."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.where(sampled(id_col, rows.count(), most_rows))
    counts = (rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .mapInArrow(_count, "lang string, bucket long, times long")
              .groupBy("lang", "bucket").agg(F.sum("times").alias("times")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS, np.int64), np.ones((0, 1), np.float32))
    table = np.zeros((len(languages), BUCKETS))
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}), counts["bucket"]] = counts["times"]
    chance = np.log((table + 0.5) / (table.sum(1, keepdims=True) + 0.5 * BUCKETS))
    chance = np.round(4 * np.maximum(chance - chance.max(0), -6)) / 4
    likelihood, class_of = np.unique(chance, axis=1, return_inverse=True)
    return LanguageModel(languages, class_of.reshape(-1), np.exp(likelihood).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages``.

    ``languages`` maps each language of the selected set to its share, ``lang_pred`` is
    the one with the largest share (the first in alphabetical order on a tie) and
    ``score`` that share. A null text, a text without letters and any text under a model
    that saw no labelled rows give ``und``, 0 and an empty map. Columns of these names
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages map<string, double>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        names, rows = known.languages, []
        for start in range(0, len(texts), 250):
            part = texts.iloc[start:start + 250].tolist()
            for shares in known.shares(part) if names else np.zeros((len(part), 1)):
                top = int(shares.argmax())
                rows.append((names[top], min(1.0, float(shares[top])),
                             {n: float(s) for n, s in zip(names, shares, strict=True) if s > 0})
                            if shares[top] > 0 else (UNKNOWN, 0.0, {}))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages"])

    judged = free_name(docs, "_judged")
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "languages")]
    return docs.select(*[F.col(f"`{c}`") for c in kept], judge(F.col(text_col)).alias(judged)).select(
        *[F.col(f"`{c}`") for c in kept], f"{judged}.*")
