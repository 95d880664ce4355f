"""Quality rules, periodic runs and whitening against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from granula.llm.periodic_runs import find_runs, periodic_runs
from granula.llm.quality_rules import RULES, Rule, judge_texts, measure_texts, order_rules
from granula.llm.queries import document_rules, embedding_components
from granula.llm.whitening import components, fit_whitening, rounded, usable_vectors, whiten

WORD = re.compile(r"[^ \t-\r]+")


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = period
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            own = words[i - period:end]
            smaller = any(own[p:] == own[:-p] for p in range(1, period))
            if len(own) >= max(24, 3 * period) and not smaller:
                found.append((i - period, len(own), period))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(rnd: random.Random) -> list[str]:
    """Made-up words with runs of many periods, nested, adjacent and cut short."""
    words: list[str] = []
    while len(words) < rnd.choice([20, 60, 200]):
        block = [rnd.choice("abcdefgh"[:rnd.choice([1, 2, 3, 8])]) for _ in range(rnd.randint(1, 25))]
        words += (block * 7)[:rnd.randint(1, 5 * len(block) + 3)]
    return words


def test_runs_equal_brute_force():
    rnd = random.Random(1)
    for _ in range(400):
        words = periodic_words(rnd)
        assert find_runs(np.array([hash(w) & (1 << 63) - 1 for w in words], np.uint64)) == brute_runs(words)


def test_one_word_throughout_a_very_long_text():
    assert find_runs(np.ones(300_000, np.uint64)) == [(0, 300_000, 1)]
    words = np.tile(np.arange(50_000, dtype=np.uint64), 3)
    assert find_runs(words) == [(0, 150_000, 50_000)]


def test_periodic_runs_of_odd_rows(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n", "x", *["  ".join(periodic_words(rnd)) for _ in range(60)]]
    docs = spark.createDataFrame([*enumerate(texts), (None, "a " * 30), (1, "")], "doc_id long, text string").withColumn("runs", F.lit(1))
    got = periodic_runs(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        words = ((texts[row["doc_id"]] if row["doc_id"] is not None else "a " * 30) or "").split()
        want = brute_runs(words)
        assert [tuple(r) for r in row["runs"]] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(docs.where("false")).count() == 0


def brute_measures(text: str | None) -> tuple[int, ...]:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}))


@pytest.fixture(scope="module")
def rule_texts():
    """Made-up texts: repeated words, passages and lines, symbols, odd white space, one very long text."""
    rnd = random.Random(3)
    texts = [None, "", " \n\t ", "\n", "x", "a b c d e", "a b c d e\x0ba b c d e", "é😀 ß\x1c日本 |", "a\na\n a\n\na", "w " * 40_000]
    for _ in range(150):
        texts.append(rnd.choice([" ", "  ", "\n"]).join(periodic_words(rnd)) + rnd.choice(["", "\n", " ###", "..."]))
    return texts


def test_measures_equal_brute_force(spark, rule_texts):
    docs = spark.createDataFrame([*enumerate(rule_texts), (None, "x")], "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    got = measure_texts(docs).collect()
    assert len(got) == len(rule_texts) + 1
    for row in got:
        assert tuple(row)[2:] == brute_measures("x" if row["doc_id"] is None else rule_texts[row["doc_id"]])


def test_rule_order_changes_no_verdict(spark, rule_texts):
    docs = spark.createDataFrame(list(enumerate(rule_texts)), "doc_id long, text string")
    want = {r["doc_id"] for r in measure_texts(docs).where(" or ".join(f"coalesce({r.rejects}, false)" for r in RULES)).collect()}
    for rules in (RULES, RULES[::-1]):
        assert {r["doc_id"] for r in judge_texts(docs, rules).where("rejected_by is not null").collect()} == want
    assert judge_texts(docs.where("false")).count() == 0


def test_rules_that_reject_most_for_their_cost_come_first(spark, rule_texts):
    docs = measure_texts(spark.createDataFrame(list(enumerate([t for t in rule_texts * 5 if len(t or "") < 2000])), "doc_id long, text string"))
    slow = "length(regexp_replace(text, '([a-z])(?=.*[0-9])', '')) >= 0"
    rules = [Rule("never", "n_words < 0"), Rule("slow", slow), Rule("quick", "n_words >= 0")]
    assert [r.name for r in order_rules(docs, rules)] == ["quick", "slow", "never"]


def test_rules_keep_good_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    good = document_rules(spark, sf001).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r["quality"]: r["kept"] for r in good.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1


@pytest.mark.parametrize("variances", [np.linspace(40, 1, 40), 2.0 ** -np.arange(30), np.repeat([5.0, 3, 1], 6), np.ones(5), np.zeros(4),
                                       np.append(np.ones(3), np.zeros(9)), np.ones(1)])
def test_components_equal_a_direct_solution(variances):
    turn, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((len(variances),) * 2))
    matrix = turn * variances @ turn.T
    values, vectors = components((matrix + matrix.T) / 2)
    scale = max(variances.max(), 1e-300)
    assert np.allclose(values / scale, variances / scale, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors / scale, vectors * values / scale, atol=1e-13)


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(5)
    good = [rng.standard_normal(6).tolist() for _ in range(80)]
    rows = [*good, *good[:1] * 60, None, [], [1.0], [None, *good[0][1:]], [float("nan"), *good[0][1:]], [float("inf"), *good[0][1:]]]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<float>").repartition(5)
    used = usable_vectors(vectors).withColumn("x", rounded("embedding"))
    model = fit_whitening(used)
    x = np.floor(np.array(good, np.float32).astype(float) * 256)
    assert model.rows == 80 and model.sums == tuple(x.sum(0).astype(int)) and model.identity_error < 1e-9
    got = whiten(used, model).orderBy("vec_id").toPandas()
    white = np.stack(got["whitened"])
    assert len(got) == 140 and np.allclose(np.cov(white[:80].T, bias=True), np.eye(6)) and np.allclose(white[80:], white[0])
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1])
    for none in (vectors.where("false"), vectors.where("vec_id = 0")):
        used = usable_vectors(none).withColumn("x", rounded("embedding"))
        model = fit_whitening(used)
        assert not len(model.variances) and whiten(used, model).count() == none.count()


def test_embedding_components(spark, sf001):
    got = embedding_components(spark, sf001).toPandas()
    x = np.floor(256 * np.stack(spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").toPandas()["embedding"]).astype(float))
    once = np.unique(x, axis=0)
    first = got[got["component"] == 1].sort_values("vec_id")
    assert first["deviation"].tolist() == [int(d) for d in ((len(once) * x - once.sum(0)) ** 2).sum(1)]
    assert len(got) == 4 * len(x) and set(got["n"]) == {len(once)}
