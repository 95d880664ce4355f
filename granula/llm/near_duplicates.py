"""Near duplicates: documents linked by the Jaccard similarity of their word shingles.

Candidates come from prefix filters under several global token orders. Two sets
that are similar enough must share a token among the first few of each, in any
order that all sets follow. The first order puts tokens that repeat across
documents last, so passages that many documents share don't bring them together,
and before them those made of frequent words, which meet by chance; the others are
pseudo-random. Pairs that meet in the first order are kept if their
prefixes also meet in the other orders, and only then compared whole.

A group of n near copies has about n*n/2 similar pairs. To find what is connected,
each token first links its documents to one centre only, the document that has the
token earliest in its order (a text without edits of its own). Then only pairs that
are still in different components are compared, so no link between them is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granula.llm.names import free_name
from granula.llm.portions import portions
from granula.llm.shingles import WordHashes, joined, scramble, shingle_set
from granula.operators.graph import connected_components
from granula.operators.state import materialize
from granula.operators.tables import look_up

#: Counters of repeated tokens and frequent words, one byte each, sent to every worker. More
#: tokens than counters make the order less sharp, never the result less exact.
COUNTERS_LOG2 = 22

#: Keys (8 bytes each) that a join may broadcast.
BROADCAST_ROWS = 2_000_000

#: Occurrences in a partition from which a word is counted as frequent there.
FREQUENT = 8

_BLOCK = 1 << 16
_SEEDS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))


@dataclass(frozen=True)
class Similarity:
    """Sets are similar when ``of * intersection >= least * union``."""

    least: int = 85
    of: int = 100

    def prefix(self, n: int) -> int:
        """Tokens of a set of ``n`` of which one must be shared with any similar set."""
        return n + (-self.least * n) // self.of + 1

    def overlap(self, a: Column, b: Column) -> Column:
        """Fewest shared tokens of similar sets with ``a`` and ``b`` tokens."""
        return F.ceil(self.least * (a + b) / F.lit(self.least + self.of))


def _word_lists(batch: pa.RecordBatch, words: WordHashes) -> Iterator[np.ndarray]:
    for text in batch.column("text").cast(pa.binary()).to_pylist():
        yield words.of(text or b"")


def _digest(tokens: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(tokens.tobytes())


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)


def count_repeats(docs: DataFrame, width: int) -> np.ndarray:
    """For each counter, the rounded-up log2 of how often its tokens and words occur.

    Every partition counts each distinct set once. It reports the tokens that more than one
    of them has, and its frequent words. The result has ``2 ** COUNTERS_LOG2`` bytes at any scale.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS_LOG2, np.int64)
        seen: set[bytes] = set()
        words = WordHashes()
        held: list[np.ndarray] = []
        said: list[np.ndarray] = []

        def add() -> None:
            for values, least in ((held, 2), (said, FREQUENT)):
                found, times = np.unique(np.concatenate(values), return_counts=True)
                often = times >= least
                np.add.at(total, _cells(found[often]), times[often])
                values.clear()

        for batch in portions(batches):
            for own in _word_lists(batch, words):
                tokens = shingle_set(own, width)
                key = _digest(tokens)
                if len(tokens) and key not in seen:
                    seen.add(key)
                    held.append(tokens)
                    said.append(own)
            if sum(map(len, held)) > 2_000_000:
                add()
        if held:
            add()
        cells = np.nonzero(total)[0]
        yield pa.RecordBatch.from_pydict({"cell": cells, "times": total[cells]})

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        levels = np.zeros(_BLOCK, np.uint8)
        levels[rows["cell"] % _BLOCK] = np.ceil(np.log2(rows["times"] + 1))
        return pd.DataFrame({"block": rows["cell"][:1] // _BLOCK, "levels": [levels.tobytes()]})

    cells = docs.select("text").mapInArrow(count, "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times"))
    blocks = cells.groupBy(F.floor(F.col("cell") / _BLOCK)).applyInPandas(pack, "block long, levels binary").collect()
    levels = np.zeros((1 << COUNTERS_LOG2) // _BLOCK * _BLOCK, np.uint8)
    for row in blocks:
        levels[row["block"] * _BLOCK:(row["block"] + 1) * _BLOCK] = np.frombuffer(row["levels"], np.uint8)
    return levels


def _with_rarest_word(words: np.ndarray, common: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle set of ``words``, and for each shingle how common the rarest of its words is."""
    width = min(width, len(words))
    if not width:
        return words, common
    tokens, at = np.unique(joined(words, width), return_index=True)
    return tokens, np.lib.stride_tricks.sliding_window_view(common, width)[at].min(1)


def _signatures(levels, width: int, similar: Similarity):
    """A partition function that replaces ``text`` by the set's size, digest and prefixes.

    Of the tokens in the second and third order 16 bits are kept: enough to tell almost all pairs apart
    that share none, and pairs that share one always agree.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = levels.value
        words = WordHashes()
        for batch in portions(batches):
            sizes, digests, prefixes, others = [], [], [], [[] for _ in _SEEDS]
            for own in _word_lists(batch, words):
                tokens, common = _with_rarest_word(own, late[_cells(own)], width)
                n = len(tokens)
                first = similar.prefix(n) if n else 0
                sizes.append(n)
                digests.append(_digest(tokens))
                prefixes.append(tokens[np.lexsort((tokens, common, late[_cells(tokens)]))[:first]].view(np.int64))
                for seed, own in zip(_SEEDS, others, strict=True):
                    own.append(np.sort(scramble(tokens ^ seed))[:first].astype(np.uint16).view(np.int16))
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row"), "doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "prefix": _lists(prefixes), "second": _lists(others[0]), "third": _lists(others[1])})
    return run


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate(arrays))


def _whole_sets(width: int):
    """A partition function from ``text`` to whole sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for batch in portions(batches):
            sets = [shingle_set(own, width) for own in _word_lists(batch, words)]
            yield pa.RecordBatch.from_pydict({"set": pa.array(map(_digest, sets), pa.binary()),
                                              "tokens": pa.array([x.tobytes() for x in sets], pa.binary())})
    return run


def _compare(similar: Similarity):
    """A partition function that keeps the pairs whose whole sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            keep = []
            for a, b in zip(batch.column("tokens_a").to_pylist(), batch.column("tokens_b").to_pylist(), strict=True):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(similar.of * shared >= similar.least * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _sized(keys: DataFrame) -> DataFrame:
    """Mark a table of keys for broadcasting if it is small; otherwise Spark shuffles both sides."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    similar: Similarity = Similarity(80, 100)) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, n_shingles, component_id, representative``.

    A document's set holds its distinct shingles of ``width`` words (see
    :func:`granula.llm.shingles.shingle_set`). Documents link when their sets are
    ``similar``; ``component_id`` is the smallest id reachable by links, the
    document's own included. ``representative`` marks one row of each component.

    A document without words (null, empty or white space) links with nothing. Rows
    that repeat an id are documents of their own with equal ids. A null id counts as
    larger than any other. Other columns are ignored; an empty table gives an empty
    result.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    levels = spark.sparkContext.broadcast(count_repeats(texts, width))
    signed = materialize(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            _signatures(levels, width, similar), "row long, doc_id long, n long, digest binary, "
                                              "prefix array<long>, second array<smallint>, third array<smallint>"),
        "near-signatures")

    # Equal sets are one vertex, named after the row with the smallest id.
    ranked = F.struct(F.col("doc_id").isNull().alias("x"), F.col("doc_id").alias("i"), F.col("row").alias("r"))
    classes = materialize(signed.where("n > 0").groupBy("digest").agg(F.min(ranked).alias("first"), F.count("row").alias("times"))
                          .select(F.col("digest").alias("set"), F.col("first.r").alias("vertex"),
                                  F.col("first.i").alias("id"), "times"), "near-classes")

    postings = (signed.join(_sized(classes.select("vertex")), F.col("row") == F.col("vertex"), "left_semi")
                .select("row", "n", F.posexplode("prefix").alias("at", "token")))
    # Two documents that meet alone are worth a look only if their sizes are close enough.
    close = (F.col("rows") > 2) | (similar.of * F.col("lo") >= similar.least * F.col("hi"))
    tokens = materialize(
        postings.groupBy("token").agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("lo"), F.max("n").alias("hi"))
        .where((F.col("rows") > 1) & close).select("token"), "near-tokens")
    shared = materialize(postings.join(_sized(tokens), "token"), "near-postings")

    def with_both(pairs: DataFrame, table: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` with the columns of both rows in ``table``, which is keyed by ``of``."""
        side = lambda x: table.select(*[F.col(c).alias(f"{c}_{x}") for c in table.columns])
        return pairs.join(side("a"), F.col("a") == F.col("of_a")).join(side("b"), F.col("b") == F.col("of_b"))

    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("a", "b")).alias("vertex")).distinct()

    def similar_pairs(pairs: DataFrame, name: str) -> DataFrame:
        """The similar ones of the pairs ``(a, b)``: the other orders must agree before whole sets are compared."""
        prefixes = materialize(signed.select(F.col("row").alias("of"), "second", "third").join(
            _sized(materialize(ends(pairs), f"{name}-ends")), F.col("of") == F.col("vertex"), "left_semi"), f"{name}-prefixes")
        agreed = materialize(with_both(pairs, prefixes).where(
            F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")).select("a", "b"), f"{name}-agreed")
        owners = materialize(classes.join(ends(agreed), "vertex"), f"{name}-owners")
        found = texts.join(_sized(owners.select("id")), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
        sets = found.select("text").mapInArrow(_whole_sets(width), "set binary, tokens binary")
        sets = materialize(sets.join(_sized(owners.select("set", "vertex")), "set").select(F.col("vertex").alias("of"), "tokens"), f"{name}-sets")
        return materialize(with_both(agreed, sets).select("a", "b", "tokens_a", "tokens_b").mapInArrow(
            _compare(similar), "a long, b long"), f"{name}-links")

    def candidates(x: DataFrame, y: DataFrame, differ: Column) -> DataFrame:
        """Distinct pairs whose first shared token leaves room for the overlap they need."""
        room = similar.overlap(F.col("x.n"), F.col("y.n"))
        met = x.alias("x").join(y.alias("y"), F.col("x.token") == F.col("y.token")).where(
            differ & (F.col("x.n") - F.col("x.at") >= room) & (F.col("y.n") - F.col("y.at") >= room))
        return met.select(F.least("x.row", "y.row").alias("a"), F.greatest("x.row", "y.row").alias("b")).distinct()

    centres = (shared.groupBy("token").agg(F.min(F.struct("at", "row", "n")).alias("c"))
               .select("token", "c.at", "c.row", "c.n"))
    tried = materialize(candidates(shared, centres, F.col("x.row") != F.col("y.row")), "near-star-pairs")
    links = similar_pairs(tried, "near-star")
    components = lambda edges: connected_components(
        edges.select(F.explode(F.array("a", "b")).alias("vertex")), edges, id_col="vertex", src="a", dst="b")
    parts = materialize(components(links).select(F.col("vertex").alias("row"), "component"), "near-parts")

    # Tokens whose documents are not all connected yet, each with its component.
    placed = shared.join(parts, "row", "left").select("token", "at", "row", "n", F.coalesce("component", "row").alias("part"))
    split = (placed.groupBy("token").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.count("part").alias("rows"))
             .where("lo < hi and rows > 2").select("token"))
    open_ = materialize(placed.join(split, "token"), "near-open")
    rest = materialize(candidates(open_, open_, F.col("x.part") < F.col("y.part")).join(tried, ["a", "b"], "left_anti"),
                       "near-rest-pairs")
    linked = materialize(links.unionByName(similar_pairs(rest, "near-rest")), "near-links")
    parts = components(linked).select("vertex", F.col("component").alias("joined"))

    # A text or component may hold a large share of all rows: both lookups leave such rows where they are.
    joined = materialize(classes.join(parts, "vertex", "left").select(
        F.col("set").alias("digest"), "vertex", "id", "times", F.coalesce("joined", "vertex").alias("part")), "near-joined")
    first = F.min(F.struct(F.col("id").isNull().alias("x"), F.col("id").alias("i"), F.col("vertex").alias("r")))
    heads = materialize(joined.groupBy("part").agg(first.alias("first"), F.count("vertex").alias("members")), "near-heads")
    named = materialize(look_up(joined, heads, ["part"], "members").select("digest", "times", "first"), "near-named")
    rows = signed.select("row", "doc_id", F.col("n").alias("n_shingles"), "digest")
    placed = look_up(rows.where("n_shingles > 0"), named, ["digest"], "times").select(
        "doc_id", "n_shingles", F.col("first.i").alias("component_id"), (F.col("row") == F.col("first.r")).alias("representative"))
    return placed.unionByName(rows.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("representative")))


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                         similar: Similarity = Similarity(80, 100)) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` marks as representatives, with all their columns.

    Rows that share an id stay or go together.
    """
    kept_id = free_name(docs, "_kept_id")
    kept = near_duplicates(docs, id_col=id_col, text_col=text_col, width=width, similar=similar).where(
        "representative").select(F.col("doc_id").alias(kept_id)).distinct()
    kept = materialize(kept, "near-kept")
    return docs.join(_sized(kept), F.col(id_col).eqNullSafe(F.col(kept_id)), "left_semi")
