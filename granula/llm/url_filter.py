"""URL rules held in a cascade of Bloom filters.

A rule names a host and the start of a path. A page's candidate rules are its host and the
domains above it, each with the starts of its path that are as long as some rule's. To know which
candidates are listed, no join is needed: the first filter holds the listed keys, the second
the other candidates of the corpus that pass the first by mistake, the third the listed keys that
pass the second, and so on until nothing passes by mistake. Every candidate of the corpus
then gets an exact answer: it is listed if the first filter that rejects it is an even one.

There is one cascade for each verdict. All work on pages is done by column expressions. Lists
too long for that, or pages with too many keys, are joined with the candidates instead; the
verdicts are the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key of a level, and probes for each key.
KEY_BITS = 12
PROBES = 4
#: Most keys that a level may hold, since every level becomes part of the query; beyond it, keys are joined.
MOST_KEYS = 200_000

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path: what follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every rule that could fit the page, as host and start of path joined."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.char_length(path) >= n, F.substring(path, 1, n)) for n in path_lengths]),
                      lambda start: start.isNotNull())
    return F.when(host != "", F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s)))))


def _bits(key: Column, size: int, level: int) -> list[Column]:
    """Positions that a key sets in a level of ``size`` bits."""
    return [F.pmod(F.xxhash64(key, F.lit(PROBES * level + i)), F.lit(size)) for i in range(PROBES)]


@dataclass(frozen=True)
class Level:
    """One Bloom filter: 64 bits to a word."""

    number: int
    words: tuple[int, ...]

    @classmethod
    def of(cls, keys: DataFrame, number: int, most_keys: int = MOST_KEYS) -> Level | None:
        """The filter of the column ``key``, or None for more than ``most_keys``; its words are set on the executors."""
        count = keys.count()
        if count > most_keys:
            return None
        words = max(1, -(-count * KEY_BITS // 64))
        bit = keys.select(F.explode(F.array(*_bits(F.col("key"), 64 * words, number))).alias("bit"))
        rows = bit.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("bits"))
        found = {r["word"]: r["bits"] for r in rows.collect()}
        return cls(number, tuple(found.get(i, 0) for i in range(words)))

    def passes(self, key: Column) -> Column:
        words = F.lit(list(self.words)).cast("array<bigint>")
        hits = [F.getbit(F.get(words, F.floor(bit / 64).cast("int")), (bit % 64).cast("int")) == 1
                for bit in _bits(key, 64 * len(self.words), self.number)]
        return reduce(lambda a, b: a & b, hits)


@dataclass(frozen=True)
class Cascade:
    """Alternate levels hold listed keys and false positives."""

    levels: tuple[Level, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, most_keys: int = MOST_KEYS) -> Cascade | None:
        """``listed`` and ``universe`` have a column ``key``; the answer is exact for every key in either.

        None if a level would have more than ``most_keys``.
        """
        levels: list[Level] = []
        inside = listed.select("key").distinct()
        outside = universe.select("key").join(F.broadcast(inside), "key", "left_anti")
        while not inside.isEmpty():
            level = Level.of(inside, len(levels), most_keys)
            if level is None:
                return None
            levels.append(level)
            inside, outside = outside.where(level.passes(F.col("key"))).distinct(), inside
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        """Whether the key is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.passes(key), answer).otherwise(F.lit(level.number % 2 == 1))
        return answer


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _best_by_join(keyed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, best`` from a join of every page's ``keys`` with the rules."""
    verdicts: dict[str, str] = {}
    for rule in rules:
        key = rule.host.lower() + rule.path
        verdicts[key] = max(rule.verdict, verdicts.get(key, ALLOW))
    listed = keyed.sparkSession.createDataFrame(list(verdicts.items()), "rule string, verdict string")
    rows = keyed.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "page_id", "host", "path", F.explode_outer("keys").alias("key"))
    fitting = F.when(F.col("rule").isNotNull(), F.struct(F.char_length("rule").alias("size"), "rule", "verdict"))
    return (rows.join(listed, F.col("key") == F.col("rule"), "left")
            .groupBy("row", "page_id", "host", "path").agg(F.max(fitting).alias("best")).drop("row"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], *, id_col: str = "page_id", url_col: str = "url",
               default: str = ALLOW, most_keys: int = MOST_KEYS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    The longest rule that fits wins; of a rule listed with both verdicts, ``block``. ``rule`` is its
    host and path joined. Pages that no rule fits, those without a url or ``://`` included, get a
    null ``rule`` and the ``default`` verdict. Other columns are ignored.
    """
    spark = pages.sparkSession
    parts = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
    lengths = sorted({len(r.path) for r in rules}) or [0]
    keyed = parts.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode("keys").alias("key"))
    listed = lambda keys: spark.range(1).select(
        F.explode(F.array(*map(F.lit, keys)).cast("array<string>")).alias("key"))
    cascades = {}
    for verdict in (ALLOW, BLOCK):
        keys = [r.host.lower() + r.path for r in rules if r.verdict == verdict]
        cascades[verdict] = Cascade.build(listed(keys), universe, most_keys) if len(keys) <= most_keys else None
        if cascades[verdict] is None:
            best = _best_by_join(keyed, rules)
            break
    else:
        verdict = lambda key: F.when(cascades[BLOCK].holds(key), BLOCK).when(cascades[ALLOW].holds(key), ALLOW)
        fitting = F.filter(F.transform("keys", lambda k: F.struct(F.char_length(k).alias("size"), k.alias("rule"),
                                                                  verdict(k).alias("verdict"))),
                           lambda x: x["verdict"].isNotNull())
        best = keyed.select("page_id", "host", "path", F.array_max(fitting).alias("best"))
    return best.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
