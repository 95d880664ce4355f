"""Exact and near copies against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from granula.llm.exact_dedup import drop_exact_copies, exact_copies
from granula.llm.near_duplicates import Similarity, near_duplicates

LAST = 2**63


def table(spark, rows, parts=3):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)


@pytest.mark.parametrize("table_bytes", [1, 5_000, 10**7])
def test_exact_copies(spark, copies, table_bytes):
    rows = copies + [(i + 2_000_000, copies[0][1]) for i in range(60)]
    got = exact_copies(table(spark, rows), table_bytes=table_bytes).collect()
    plain = lambda t: re.sub(r"[ \t-\r]+", " ", t or "")
    groups = defaultdict(list)
    for i, t in rows:
        groups[plain(t)].append(i)
    want = Counter()
    for i, t in rows:
        g = groups[plain(t)]
        want[i, min(g, key=lambda x: LAST if x is None else x), len(g), hashlib.sha256(plain(t).encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_dropping_keeps_columns(spark, copies):
    docs = table(spark, copies).selectExpr("*", "doc_id as kept", "text as row")
    got = drop_exact_copies(docs)
    assert got.columns == docs.columns
    assert got.count() == exact_copies(docs).where("kept").count()


def brute_force(rows, width, least, of):
    sets = []
    for _, text in rows:
        w = [x.lower() for x in re.findall(r"[^ \t-\r]+", text or "")]
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and of * len(a & sets[j]) >= least * len(a | sets[j]) and part[i] != part[j]:
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    first = {}
    for (i, _), p in zip(rows, part, strict=True):
        first[p] = min(first.get(p, LAST), LAST if i is None else i)
    return Counter((i, len(s), None if first[p] == LAST else first[p]) for (i, _), s, p in zip(rows, sets, part, strict=True))


@pytest.mark.parametrize(("width", "least"), [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates(spark, copies, width, least):
    got = near_duplicates(table(spark, copies), width=width, similar=Similarity(least, 100)).collect()
    want = brute_force(copies, width, least, 100)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_empty_tables(spark):
    empty = table(spark, [])
    assert exact_copies(empty).count() == 0
    assert near_duplicates(empty).count() == 0
