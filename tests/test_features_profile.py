"""Feature fitting, profiling statistics, strict parsing and CSV quoting on hand-checked inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from granula.functions.text import NUMBER_PATTERN, extract_year, parse_double
from granula.operators import profile as pr
from granula.operators.tables import look_up
from granula.plans import songs
from granula.sources.csv import csv_scan


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 4, 9, 3]], "x double")
    row = pr.describe(df, ["x"]).collect()[0]
    assert (row["q25"], row["q50"], row["q75"]) == (2.0, 2.5, 3.75)
    assert row["count"] == 6 and row["std"] == pytest.approx(np.std([1, 2, 2, 4, 9, 3], ddof=1))


def test_spearman_average_ranks(spark):
    a = [1, 2, 2, 4, 9, 3]
    b = [3, 1, 5, 5, 8, 0]
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): (r["n_pairs"], r["corr"]) for r in pr.spearman_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")][1] == pytest.approx(0.485294, abs=1e-6)
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == (6, 1.0)


def test_correlations_skip_non_finite_pairwise(spark):
    rows = [(1.0, 2.0), (2.0, 4.1), (3.0, float("nan")), (4.0, 8.3), (None, 1.0), (5.0, 9.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    for method in ("pearson", "spearman"):
        got = {(r["col_a"], r["col_b"]): (r["n_pairs"], r["corr"])
               for r in pr.correlation_matrix(df, ["a", "b"], method).collect()}
        assert got[("a", "b")][0] == 4
        assert got[("a", "a")] == (5, 1.0)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in pr.pearson_matrix(const, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None


def test_spearman_with_gaps_and_ties(spark):
    rnd = np.random.default_rng(8)
    x = np.column_stack([rnd.integers(0, 3, 3000), rnd.normal(size=3000), rnd.integers(0, 400, 3000), np.full(3000, 7)]).astype(float)
    x[:, 2] += 100 * x[:, 1]
    x[rnd.random(x.shape) < 0.2] = np.nan
    x[:, 0] *= np.where(rnd.random(3000) < 0.5, -0.0, 1)
    names = ["a", "b", "c", "d"]
    want = pd.DataFrame(x, columns=names).corr("spearman")
    got = pr.spearman_matrix(spark.createDataFrame(x.tolist(), names).repartition(7), names).toPandas()
    assert len(got) == 16
    for r in got.itertuples():
        assert r.n_pairs == np.isfinite(x[:, [names.index(r.col_a), names.index(r.col_b)]]).all(1).sum()
        if "d" in (r.col_a, r.col_b):
            assert np.isnan(r.corr)
        else:
            assert r.corr == pytest.approx(want.loc[r.col_a, r.col_b], abs=1e-12)
    empty = pr.spearman_matrix(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert [(r["n_pairs"], r["corr"]) for r in empty] == [(0, None)] * 4


def test_spearman_with_few_shared_ranks(spark):
    rnd = np.random.default_rng(9)
    x = np.column_stack([rnd.integers(0, 5, 2000), rnd.normal(size=2000), rnd.integers(0, 300, 2000)]).astype(float)
    x[:, 2] += x[:, 0]
    x[rnd.random(x.shape) < 0.1] = np.nan
    df = spark.createDataFrame(x.tolist(), ["a", "b", "c"]).repartition(5)
    want = pd.DataFrame(x, columns=["a", "b", "c"]).corr("spearman")
    for most in (0, 40):
        for r in pr.spearman_matrix(df, ["a", "b", "c"], shared_values=most).collect():
            assert r["corr"] == pytest.approx(want.loc[r["col_a"], r["col_b"]], abs=1e-12)


def test_look_up_of_frequent_and_rare_keys(spark):
    rows = spark.createDataFrame([(k, i) for k in range(3000) for i in range(5000 if k == 3 else 1)], "k int, i int")
    table = rows.groupBy("k").agg(F.count("i").alias("times")).withColumn("name", F.concat(F.lit("n"), "k"))
    got = look_up(rows, table, ["k"], "times")
    assert got.columns == ["k", "i", "name"]
    assert got.count() == 7999 and got.where("name = concat('n', k)").distinct().count() == 7999


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0, 1.0), (5.0, 1.0), (10.0, 1.0), (float("nan"), 1.0)], "x double, c double")
    rows = pr.histogram(df, ["x", "c"], bins=5).collect()
    x = sorted((r["bin"], r["n"]) for r in rows if r["measure"] == "x")
    assert x == [(0, 1), (1, 0), (2, 1), (3, 0), (4, 1)]
    c = [r for r in rows if r["measure"] == "c"]
    assert sum(r["n"] for r in c) == 4 and [r["n"] for r in c if r["bin"] == 0] == [4]


def test_parse_double_strict(spark):
    # Made-up text values covering the accepted and rejected forms.
    cases = {"-5.1": -5.1, "7": 7.0, "1e-05": 1e-05, ".5": 0.5, " 0.5 ": 0.5, "1e400": float("inf"),
             "-Infinity": float("-inf"), "inf": float("inf"), "NaN": "nan", "": None, "n/a": None,
             "0,731": None, "1.2.3": None, "-": None, "null": None, "1d": None, "0x10": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["x"] for r in df.select("s", parse_double("s").alias("x")).collect()}
    for k, want in cases.items():
        if want == "nan":
            assert got[k] != got[k]
        else:
            assert got[k] == want, k


def test_extract_year(spark):
    df = spark.createDataFrame([("2020-10-06",), ("1998",), ("2004-07",), ("Album",), (None,), (" 199",)], "d string")
    got = [r["y"] for r in df.select(extract_year("d").alias("y")).collect()]
    assert got == [2020, 1998, 2004, None, None, 199]


def test_csv_doubled_quotes(spark, scratch):
    path = scratch + "/x.csv"
    with open(path, "w") as f:
        f.write('a,b,c,d\n1,"Say ""Hi"", Bob",rock,7\n')
    rows = csv_scan(spark, path).collect()
    assert len(rows) == 1 and rows[0]["b"] == 'Say "Hi", Bob' and rows[0]["d"] == "7"


def test_key_cardinality(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    exact = pr.key_cardinality(df, ["k"]).collect()[0]
    approx = pr.key_cardinality(df, ["k"], approx=True).collect()[0]
    assert (exact["n_rows"], exact["n_null"], exact["n_distinct"]) == (4, 1, 2)
    assert approx["n_distinct_approx"] == 2
    assert pr.distinct_count(df, "k").collect()[0]["n_values"] == 3


def test_top_k_ties_by_key(spark):
    rows = [("b", 5.0), ("a", 5.0), ("c", 1.0), (None, 9.0), ("d", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double")
    got = [(r["rank"], r["k"]) for r in pr.top_k_groups(df, "k", "v", 2).collect()]
    assert got == [(1, "a"), (2, "b")]
    assert F is not None


def test_measures_are_parsed_once(spark, scratch):
    row = {c: "1" for c in songs.SONG_COLUMNS} | {"playlist_genre": "pop", "track_album_release_date": "2001-01-01", "tempo": " 7.5\n"}
    spark.createDataFrame([tuple(row.values())], songs.SONG_SCHEMA).write.parquet(f"{scratch}/data/songs.parquet")
    usable = songs.usable_rows(songs._clean(spark, f"{scratch}/data")).drop("release_year")
    assert usable.first()["tempo"] == 7.5
    assert NUMBER_PATTERN not in usable._jdf.queryExecution().toString()
