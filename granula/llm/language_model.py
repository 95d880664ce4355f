"""Language-model scores from a log-frequency Bloom filter.

The model interpolates word probabilities with those of word pairs, and every pair of
neighbouring words in the training texts counts. Each pair's count is rounded to a level, the
logarithm of the count, and the filter holds the pair once for each level from its lowest up to
the pair's own. A worker reads a count back by probing level after level until a probe fails.

The filter is built in slices, each by the task that owns its pairs, and has at most
``FILTER_BITS`` bits. If all pairs need more than that, the rarest stay outside; only then is a pair that
the filter doesn't know looked up in the table of exact pair counts by a join, so no pair is lost at any size.
Word counts are exact: those of frequent words are broadcast, the rest are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granula.llm.portions import portions
from granula.llm.shingles import REMEMBERED_WORDS, scramble
from granula.operators.state import materialize

#: Most words whose counts are broadcast (16 bytes each).
FREQUENT_WORDS = 1 << 19
#: Most bits of the filter, and bits for each entry.
FILTER_BITS = 1 << 29
ENTRY_BITS = 10
PROBES = 5
SLICES = 64
#: Largest weight of the pair probabilities.
MOST_WEIGHT = 0.95

_END = xxhash.xxh3_64_intdigest(b" ")
_BATCH_TOKENS = 2_000_000


class Words(dict):
    """Numbers words in the order they are first met and keeps what is known of each."""

    def __init__(self, describe: Callable[[np.ndarray], np.ndarray]):
        super().__init__()
        self.describe = describe
        self.fresh: list[int] = []
        self.known: np.ndarray | None = None

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.fresh.append(_END if word == b" " else xxhash.xxh3_64_intdigest(word))
        return number

    def look_up(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """What is known of every token of the texts, and each text's number of tokens, its end included."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.known = None
        numbers, sizes = [], []
        for text in texts:
            tokens = (text or b"").lower().split()
            tokens.append(b" ")
            numbers.append(np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens)))
            sizes.append(len(tokens))
        if self.fresh:
            fresh = self.describe(np.array(self.fresh, np.uint64))
            self.known = fresh if self.known is None else np.concatenate([self.known, fresh])
            self.fresh = []
        return self.known[np.concatenate(numbers)], np.array(sizes)


def _tally(tokens: Callable[[list], np.ndarray], name: str):
    """A partition function that counts equal values of ``tokens(texts)``, a few million at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            values, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_pydict({name: values.view(np.int64), "times": times})

        for batch in portions(batches):
            held.append(tokens(batch.column("text").cast(pa.binary()).to_pylist()))
            if sum(map(len, held)) > _BATCH_TOKENS:
                yield counted()
        if held:
            yield counted()
    return run


def _top(counts: DataFrame, most: int) -> pd.DataFrame:
    """The words above the lowest count that leaves at most ``most`` of them, by falling count."""
    sizes = counts.groupBy("times").count().orderBy(F.desc("times")).toPandas()
    enough = sizes["times"][sizes["count"].cumsum() <= most]
    least = int(enough.min()) if len(enough) else int(sizes["times"].max() or 0) + 1 if len(sizes) else 1
    top = counts.where(F.col("times") >= least).toPandas()
    return top.sort_values(["times", "word"], ascending=[False, True], ignore_index=True)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words (sorted hashes) with their counts."""

    hashes: np.ndarray
    times: np.ndarray

    def describe(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of hash, count and group: 1 + log2 of the count. Both are 0 if the word is not a frequent one."""
        out = np.zeros((len(hashes), 3), np.int64)
        out[:, 0] = hashes.view(np.int64)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hit = self.hashes[at] == hashes
            out[hit, 1] = self.times[at[hit]]
            out[hit, 2] = np.frexp(out[hit, 1])[1]
        return out


def _before(sizes: np.ndarray) -> np.ndarray:
    """Place of the token before each token; before the first comes the end of the same text."""
    ends = np.cumsum(sizes)
    before = np.arange(-1, ends[-1] - 1)
    before[ends - sizes] = ends - 1
    return before


def _pairs(known: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Key of each token with the one before: 56 bits of hash, 6 for the first word's group, 1 if either word is rare."""
    before = known[_before(sizes)]
    mixed = scramble(before[:, 0].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + known[:, 0].astype(np.uint64))
    rare = (before[:, 2] == 0) | (known[:, 2] == 0)
    return (mixed >> np.uint64(8)).astype(np.int64) << 7 | before[:, 2] << 1 | rare


@dataclass(frozen=True)
class LanguageModel:
    """What scoring needs on every worker; see the module's text."""

    vocabulary: Vocabulary
    tokens: int
    distinct: int
    bits: np.ndarray
    level_times: np.ndarray
    weights: np.ndarray
    #: Whether the filter holds every pair of the training texts.
    complete: bool

    def pair_times(self, pairs: np.ndarray) -> np.ndarray:
        """Count of each pair as far as the filter tells: probe level after level until one fails."""
        level = np.zeros(len(pairs), np.int64)
        alive = np.arange(len(pairs))
        for probe in range(1, len(self.level_times)):
            at = _positions(pairs[alive], probe, len(self.bits) * 8)
            alive = alive[(self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(0)]
            if not len(alive):
                break
            level[alive] = probe
        return self.level_times[level]

    def factors(self, known: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What each pair's count is multiplied with in :func:`score_texts`, a rare word's count left out."""
        before = known[_before(sizes)]
        odds = self.weights / (1 - self.weights)
        return odds[before[:, 2]] / np.maximum(before[:, 1], 1) * (self.tokens + self.distinct + 1) / (known[:, 1] + 1)


def _positions(pairs: np.ndarray, level: np.ndarray | int, bits: int) -> np.ndarray:
    """Bits of a pair at a level, one row for each probe. A pair's bits lie in the slice that its upper bits name."""
    size = bits // SLICES
    first = scramble(pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1) * np.asarray(level, np.uint64))
    second = scramble(first) | np.uint64(1)
    probe = np.arange(PROBES, dtype=np.uint64)[:, None]
    return ((first + probe * second) >> np.uint64(20)).astype(np.int64) % size + (pairs >> 57) * size


def _build_filter(levels: DataFrame, bits: int) -> np.ndarray:
    """The filter of ``(pair, level)``: each slice is set by one task, the driver joins them."""
    size = bits // SLICES

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        pairs, top = rows["pair"].to_numpy(), rows["level"].to_numpy()
        mine = int(pairs[0] >> 57)
        slice_ = np.zeros(size, bool)
        for level in range(1, top.max() + 1):
            slice_[_positions(pairs[top >= level], level, bits).ravel() - mine * size] = True
        return pd.DataFrame({"slice": [mine], "bits": [np.packbits(slice_, bitorder="little").tobytes()]})

    found = levels.groupBy(F.shiftright("pair", 57).alias("slice")).applyInPandas(build, "slice int, bits binary").toPandas()
    out = np.zeros((SLICES, size // 8), np.uint8)
    for at, own in zip(found["slice"], found["bits"], strict=True):
        out[at] = np.frombuffer(own, np.uint8)
    return out.ravel()


def _weights(sizes: pd.DataFrame) -> np.ndarray:
    """Weight of the pair probabilities for each group of first words.

    It is the share of the group's tokens whose pair occurs more than once, so what remains
    is the chance that the next pair is a new one.
    """
    weights = np.zeros(64)
    for group, rows in sizes.groupby(sizes["kind"] // 2):
        weights[group] = min(1 - rows["pairs"][rows["level"] == 1].sum() / rows["times"].sum(), MOST_WEIGHT)
    return weights


@dataclass(frozen=True)
class TrainedModel:
    """The broadcast part of the model, all exact word counts ``(word, times)``, and ``(pair, times)`` of the
    pairs that the filter doesn't hold."""

    shared: LanguageModel
    counts: DataFrame
    pairs: DataFrame


def train(texts: DataFrame, *, text_col: str = "text", frequent_words: int = FREQUENT_WORDS,
          filter_bits: int = FILTER_BITS) -> TrainedModel:
    """Count words and pairs over all rows of ``texts``; a null text counts as empty."""
    texts = texts.select(F.col(text_col).alias("text"))
    hashed = Words(lambda hashes: hashes)
    counts = materialize(texts.mapInArrow(_tally(lambda x: hashed.look_up(x)[0], "word"), "word long, times long")
                         .groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    top = _top(counts, frequent_words)
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], top["times"].to_numpy(np.int64)[order])

    spread = texts.sparkSession.sparkContext.broadcast(vocabulary)
    words = Words(lambda hashes: spread.value.describe(hashes))
    pairs = materialize(texts.mapInArrow(_tally(lambda x: _pairs(*words.look_up(x)), "pair"), "pair long, times long")
                        .groupBy("pair").agg(F.sum("times").alias("times")), "pair-counts")
    levels = pairs.withColumn("level", F.floor(F.log2("times")).cast("int") + 1)
    sizes = levels.groupBy(F.col("pair").bitwiseAND(F.lit(127)).alias("kind"), "level").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("times").alias("times")).toPandas()
    common = sizes.groupby("level")[["pairs", "times"]].sum()
    least = 1
    entries = lambda: int((common["pairs"] * (common.index - least + 1))[common.index >= least].sum())
    while entries() * ENTRY_BITS > filter_bits:
        least += 1
    bits = max(SLICES * 64, min(filter_bits, 1 << (entries() * ENTRY_BITS).bit_length()))
    level_times = np.zeros(max([least, *common.index]) + 1)
    level_times[common.index.to_numpy(int)] = common["times"] / common["pairs"]
    level_times = np.append(0, level_times[least:])
    held = F.col("level") >= least
    in_filter = levels.where(held).select("pair", (F.col("level") - least + 1).alias("level"))
    return TrainedModel(LanguageModel(
        vocabulary, int(total[0]), int(total[1]), _build_filter(in_filter, bits), level_times,
        _weights(sizes), least == 1), counts, levels.where(~held).select("pair", "times"))


def score_texts(docs: DataFrame, model: TrainedModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    Tokens are the words, A-Z lower-cased, and the end of the text; a null text has the end
    alone. ``base_score`` sums log10((c + 1) / (N + V + 1)) over them: c is the token's count, N
    that of all and V that of distinct training tokens. ``score`` is the model's log10
    probability of the text: with p from ``base_score``, a token that follows a word of count h
    in a pair of count b has the probability w * b / h + (1 - w) * p, where the weight w depends on h.
    ``n_known`` tokens occur in the training texts. Words are told apart by 64-bit hashes, pairs by 56-bit ones.
    """
    # log10(w * b / h + (1 - w) * p) = log10(p) + log10(1 - w) + log10(1 + b * factor), so word counts,
    # weights and pair counts can be added up in different places.
    shared = docs.sparkSession.sparkContext.broadcast(model.shared)
    words = Words(lambda hashes: shared.value.vocabulary.describe(hashes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in portions(batches):
            known, sizes = words.look_up(batch.column("text").cast(pa.binary()).to_pylist())
            starts = np.cumsum(sizes) - sizes
            ends = lambda chosen: np.concatenate([[0], np.cumsum(np.add.reduceat(chosen, starts, dtype=np.int32))]).astype(np.int32)
            rare = known[:, 2] == 0
            # Rare words are numbered from 1 on in each text; 0 stands for a frequent word.
            place = np.where(rare, np.cumsum(rare) - np.repeat(ends(rare)[:-1], sizes), 0).astype(np.int32)
            pairs, factors = _pairs(known, sizes), own.factors(known, sizes)
            times = own.pair_times(pairs)
            # A pair with a rare word waits for that word's count; one that the filter doesn't know for its own, if that may exist.
            counts = (factors > 0) & ((times > 0) | (not own.complete))
            part = counts & (pairs & 1 == 1)
            whole = counts & ~part & (times == 0)
            gain = np.log10(1 - own.weights[known[:, 2]]) * ~rare + np.log10(1 + np.where(part, 0, times * factors))
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_tokens": sizes,
                "known": np.add.reduceat(~rare, starts, dtype=np.int64),
                "base": np.add.reduceat(np.log10(known[:, 1] + 1), starts),
                "gain": np.add.reduceat(gain, starts),
                "rare": pa.ListArray.from_arrays(ends(rare), known[rare, 0]),
                "whole": pa.ListArray.from_arrays(ends(whole), pa.StructArray.from_arrays(
                    [pairs[whole], factors[whole]], ["pair", "factor"])),
                "part": pa.ListArray.from_arrays(ends(part), pa.StructArray.from_arrays(
                    [pairs[part], times[part], factors[part], place[_before(sizes)][part], place[part]],
                    ["pair", "times", "factor", "first", "second"]))})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))
    rows = materialize(rows.mapInArrow(run, "row long, doc_id long, n_tokens long, known long, base double, gain double, "
                                            "rare array<long>, whole array<struct<pair: long, factor: double>>, part array<struct<pair: long, times: double, factor: double, first: int, second: int>>"),
                       "scored-texts")
    found = (rows.select("row", F.posexplode("rare").alias("place", "word")).join(model.counts, "word", "left")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", F.coalesce("times", F.lit(0)).alias("times")))).alias("found")))
    times = lambda place: F.get("found.times", F.col(place) - 1)
    rare = materialize(rows.where(F.size("rare") > 0).select("row", "part").join(found, "row"), "rare-words")
    pairs = rare.select("row", "found", F.inline("part")).select(
        "row", "pair", "times", (F.col("factor") / F.greatest(times("first"), F.lit(1)) / (F.coalesce(times("second"), F.lit(0)) + 1)).alias("factor"))
    if not model.shared.complete:
        missing = pairs.where("times = 0").drop("times").unionByName(rows.select("row", F.inline("whole")))
        pairs = pairs.where("times > 0").unionByName(missing.join(model.pairs, "pair"))
    pairs = pairs.groupBy("row").agg(F.sum(F.log10(1 + F.col("times") * F.col("factor"))).alias("pair_gain"))
    met = F.filter("found.times", lambda n: n > 0)
    rare = rare.select("row", F.size(met).alias("more"), F.aggregate(met, F.lit(0.0), lambda s, n: s + F.log10(n + 1)).alias("rest"))
    more = F.coalesce("more", F.lit(0))
    norm = F.log10(F.lit(float(model.shared.tokens + model.shared.distinct + 1)))
    base = F.col("base") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * norm
    gain = F.col("gain") + more * float(np.log10(1 - model.shared.weights[0])) + F.coalesce("pair_gain", F.lit(0.0))
    return rows.join(rare, "row", "left").join(pairs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + more).alias("n_known"),
        F.lit(model.shared.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + gain).alias("score"))
