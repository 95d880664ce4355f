"""Quality classifier: supervised subword embeddings.

Words, pairs of neighbouring words and character trigrams are hashed to learned
vectors. A document is the average of its vectors, and a softmax over it gives the
probability of each label. Stochastic gradient descent in NumPy trains both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granula.llm.folds import sampled
from granula.llm.shingles import WordHashes, joined

#: Learned vectors.
BUCKETS_LOG2 = 16
#: Labelled rows to learn from; a fixed pseudo-random sample is taken of more.
TRAINING_ROWS = 4_000

_WORDS = WordHashes()
_REPEAT = 1


def features(text: bytes) -> np.ndarray:
    """Hashed features of a whole text (UTF-8), case kept.

    Each word counts, each pair of neighbours (one feature for all pairs of equal words)
    and each trigram of bytes that doesn't reach across white space.
    """
    split = text.split()
    words = np.fromiter(map(_WORDS.__getitem__, split), np.uint64, len(split))
    shift = np.uint64(64 - BUCKETS_LOG2)
    pairs = np.where(words[1:] == words[:-1], _REPEAT, joined(words, 2) >> shift) if len(words) > 1 else words[:0]
    codes = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    codes = np.where((codes >= 9) & (codes <= 13), np.uint32(32), codes)
    grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    grams = (grams[codes[1:-1] != 32] + np.uint32(1)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKETS_LOG2)
    return np.concatenate([(words >> shift).astype(np.uint32), pairs.astype(np.uint32), grams])


@dataclass(frozen=True)
class QualityModel:
    """``weight[f]`` is feature f's vector times the difference of the two output rows."""

    weight: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Probability of label 1: the softmax of the averaged vectors."""
        found = features(text)
        return float(1 / (1 + np.exp(-(self.weight[found].mean() if len(found) else 0.0) - self.bias)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct features of each text with their share, beside its label."""
    for batch in batches:
        for text, label in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("label").to_pylist(), strict=True):
            at, times = np.unique(features(text), return_counts=True)
            share = (times / max(times.sum(), 1)).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"label": pa.array([label], pa.int32()),
                                              "at": pa.array([at.astype(np.uint16).tobytes()], pa.binary()),
                                              "share": pa.array([share.tobytes()], pa.binary())})


def train_quality_model(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", most_rows: int = TRAINING_ROWS, dim: int = 8,
                        epochs: int = 12, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Learn from the rows of ``labelled`` with label 0 or 1, about ``most_rows`` of them.

    A null text counts as empty. Without labelled rows every score is 0.5.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    rows = rows.where(sampled(id_col, rows.count(), most_rows))
    texts = rows.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"))
    found = texts.mapInArrow(_count, "label int, at binary, share binary").toPandas()
    found = found.sort_values(["label", "at", "share"], ignore_index=True)
    rnd = np.random.default_rng(seed)
    vectors = rnd.uniform(-1 / dim, 1 / dim, (1 << BUCKETS_LOG2, dim)).astype(np.float32)
    output, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    docs = [(np.frombuffer(a, np.uint16), np.frombuffer(s, np.float32), y)
            for a, s, y in zip(found["at"], found["share"], found["label"], strict=True)]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rnd.permutation(len(docs)):
            at, share, label = docs[i]
            own = vectors[at]
            mean = share @ own
            z = output @ mean + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[label] -= 1
            back = p @ output
            output -= step * np.outer(p, mean)
            bias -= step * 0.1 * p
            # Rare features learn as fast as frequent ones: the share is scaled by the features present.
            vectors[at] = own - step * np.outer(share * len(share) ** 0.5, back)
    return QualityModel((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, *, text_col: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with ``out``: the probability of label 1, from the whole text.

    A null text counts as empty, and an empty text gets the score that the bias gives.
    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(bytes(t)) for t in texts], dtype=float)

    return docs.withColumn(out, judge(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
