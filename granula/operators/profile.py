"""Profiling: shape, column information, summary statistics, histograms,
value counts, group means, rankings, correlations and key cardinality.

Each profile is one or two aggregate passes over the table; the wide
single-row aggregates are turned into long tables with ``stack``/``inline``.
At most one matrix with a cell for each pair of columns reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from granula.functions.text import is_finite
from granula.operators.moments import vectors_of
from granula.operators.state import materialize
from granula.operators.tables import running_before


QUARTILES = (0.25, 0.5, 0.75)
#: Values whose ranks every task holds.
SHARED_VALUES = 200_000


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def finite_or_null(c: str) -> Column:
    """The value when finite, else null (NaN and ±Infinity become null)."""
    return F.when(is_finite(c), F.col(c))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows and n_columns."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def column_info(df: DataFrame) -> DataFrame:
    """Per column, in table order: column, position, type, non_null, n_rows.

    One aggregate pass counts the non-null values of every column.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}")
                                                  for i, c in enumerate(cols)])
    types = [f.dataType.simpleString() for f in df.schema.fields]
    rows = ", ".join(
        f"named_struct('column', {_sql_str(c)}, 'position', {i + 1}, 'type', {_sql_str(t)}, "
        f"'non_null', CAST(_c{i} AS BIGINT), 'n_rows', CAST(_n AS BIGINT))"
        for i, (c, t) in enumerate(zip(cols, types)))
    return agg.select(F.expr(f"inline(array({rows}))"))


def describe(df: DataFrame, cols: Sequence[str], *, approx: bool = False,
             accuracy: int = 10_000) -> DataFrame:
    """Per column: count, mean, std (sample), min, q25, q50, q75, max of the finite values.

    Quartiles interpolate linearly between neighbouring sorted values. They come from
    the counts of distinct values and a distributed prefix sum (:func:`exact_quartiles`), so no task
    holds a column. ``approx=True`` takes them from ``percentile_approx`` in the same
    pass as the rest, with rank error about ``1 / accuracy``.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = finite_or_null(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if approx:
            aggs.append(F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    quartile = lambda i, k: f"CAST(q{i}[{k}] AS DOUBLE)" if approx else "CAST(NULL AS DOUBLE)"
    rows = ", ".join(
        f"named_struct('_m', {i}, 'measure', {_sql_str(c)}, 'count', CAST(n{i} AS BIGINT), 'mean', m{i}, "
        f"'std', IF(n{i} < 2, CAST(NULL AS DOUBLE), s{i}), 'min', lo{i}, "
        f"'q25', {quartile(i, 0)}, 'q50', {quartile(i, 1)}, 'q75', {quartile(i, 2)}, 'max', hi{i})"
        for i, c in enumerate(cols))
    out = wide.select(F.expr(f"inline(array({rows}))"))
    if not approx:
        # One row per column of the table.
        out = out.drop("q25", "q50", "q75").join(F.broadcast(exact_quartiles(df, cols)), "_m", "left")
    return out.select("measure", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def exact_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles of the finite values of each column: ``_m`` (its place in ``cols``), q25, q50, q75.

    A column without finite values has no row.
    """
    values = ", ".join(f"named_struct('_m', {i}, 'x', CAST({_finite_sql(c)} AS DOUBLE))" for i, c in enumerate(cols))
    counts = (df.select(F.expr(f"inline(array({values}))")).where(F.col("x").isNotNull())
              .groupBy("_m", "x").agg(F.count(F.lit(1)).alias("n")))
    ranked = running_before(counts, ["_m"], "x", "n")
    total = ranked.groupBy("_m").agg(F.sum("n").alias("total"))
    placed = ranked.join(F.broadcast(total), "_m")

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("before")) & (rank < F.col("before") + F.col("n")), F.col("x")))

    place = lambda q: (F.col("total") - 1) * F.lit(q)
    found = placed.groupBy("_m", "total").agg(
        *[at(F.floor(place(q))).alias(f"lo{k}") for k, q in enumerate(QUARTILES)],
        *[at(F.ceil(place(q))).alias(f"hi{k}") for k, q in enumerate(QUARTILES)])

    def between(k: int, q: float) -> Column:
        lo, hi, part = F.col(f"lo{k}"), F.col(f"hi{k}"), place(q) - F.floor(place(q))
        return F.when(lo == hi, lo).otherwise((1 - part) * lo + part * hi)

    return found.select("_m", *[between(k, q).alias(f"q{int(100 * q)}") for k, q in enumerate(QUARTILES)])


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bins of the finite values of each column, empty bins included.

    Bin b covers ``lo + b*w`` to ``lo + (b+1)*w`` with ``w = (hi - lo) / bins``;
    the maximum falls in the last bin; a constant column puts every value in
    bin 0 with ``w = 0``. Columns without finite values give no rows. The
    bounds are one aggregate; the counts a second pass with a small shuffle.
    """
    stacked = ", ".join(f"named_struct('measure', {_sql_str(c)}, 'x', "
                        f"IF(isnan({_q(c)}) OR abs({_q(c)}) = double('Infinity'), NULL, {_q(c)}))"
                        for c in cols)
    long = df.select(F.expr(f"inline(array({stacked}))")).where(F.col("x").isNotNull())
    bounds = long.groupBy("measure").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # One row per measure: broadcasting it is bounded by the number of columns.
    binned = long.join(F.broadcast(bounds), "measure").select(
        "measure",
        F.when(F.col("w") == 0, F.lit(0)).otherwise(
            F.least(F.lit(bins - 1), F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int"))
        ).alias("bin"))
    counts = binned.groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select("measure", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def distinct_values(df: DataFrame, col: str, count_col: str = "n_rows") -> DataFrame:
    """Each distinct value (null is one value) with its row count."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias(count_col))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row: the number of distinct values, null counted as one."""
    return df.agg((F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int")))
                  .cast("long").alias("n_values")).select(
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"))


def group_count(df: DataFrame, keys: Sequence[str], drop_null: bool = True) -> DataFrame:
    """Rows per key combination; rows with a null key are dropped unless told otherwise."""
    if drop_null:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def nested_shares(df: DataFrame, outer: str, inner: str) -> DataFrame:
    """Two-level counts with shares: level 'genre'-style outer rows and inner rows.

    ``rollup`` gives both levels in one aggregate; shares come from a window
    over the aggregated rows, which are few.
    """
    agg = (df.rollup(outer, inner)
           .agg(F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("_g"))
           .where(F.col("_g") < 3))
    total = df.agg(F.count(F.lit(1)).alias("_N"))
    outer_n = agg.where(F.col("_g") == 1).select(F.col(outer).alias("_o"), F.col("n_rows").alias("_on"))
    out = (agg.join(F.broadcast(outer_n), agg[outer].eqNullSafe(outer_n["_o"]), "left")
           .withColumn("_k", F.lit(1)).join(total.withColumn("_k", F.lit(1)), "_k"))
    return out.select(
        F.when(F.col("_g") == 1, F.lit("outer")).otherwise(F.lit("inner")).alias("level"),
        F.col(outer), F.col(inner), F.col("n_rows").cast("long"),
        (F.col("n_rows") / F.col("_N")).alias("share_total"),
        (F.col("n_rows") / F.col("_on")).alias("share_in_outer"))


def group_mean(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean and count of the finite values of ``value`` per key combination."""
    x = finite_or_null(value)
    return df.groupBy(*keys).agg(F.avg(x).alias("mean"), F.count(x).cast("long").alias("n_values"))


def rank_groups(means: DataFrame, key: str, mean: str = "mean") -> DataFrame:
    """Rank groups from 1 by descending mean (nulls last), ties by key ascending.

    The window runs over the aggregated groups, not the raw rows.
    """
    w = Window.orderBy(F.col(mean).desc_nulls_last(), F.col(key).asc_nulls_first())
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k_groups(df: DataFrame, key: str, value: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with the highest mean of the finite ``value``: rank, key, mean, n_values.

    Null keys and groups without finite values are left out; ties go by key.
    """
    means = group_mean(df.where(F.col(key).isNotNull()), [key], value).where(F.col("n_values") > 0)
    order = [F.col("mean").desc(), F.col(key).asc()]
    top = means.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      key, F.col("mean").alias("mean_popularity"), "n_values")


def _finite_sql(c: str) -> str:
    return f"IF(isnan({_q(c)}) OR abs({_q(c)}) = double('Infinity'), NULL, {_q(c)})"


def _pair_items(cols: Sequence[str]) -> tuple[list[tuple[int, int]], str]:
    """Unordered column pairs plus the diagonal, and the SQL that emits one
    ``(p, a, b)`` row per pair whose two values are both finite."""
    m = len(cols)
    pairs = [(i, j) for i in range(m) for j in range(i + 1, m)] + [(i, i) for i in range(m)]
    items = ", ".join(f"named_struct('p', {k}, 'a', x{i}, 'b', x{j})" for k, (i, j) in enumerate(pairs))
    return pairs, f"inline(filter(array({items}), e -> e.a IS NOT NULL AND e.b IS NOT NULL))"


def _pair_names(df: DataFrame, cols: Sequence[str], pairs: list[tuple[int, int]]) -> DataFrame:
    index = []
    for k, (i, j) in enumerate(pairs):
        index.append((k, cols[i], cols[j], i == j))
        if i != j:
            index.append((k, cols[j], cols[i], False))
    return df.sparkSession.createDataFrame(index, "p int, col_a string, col_b string, diag boolean")


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included.

    Each pair uses the rows where both values are finite. corr is null with
    fewer than two such rows or a constant side; the diagonal is exactly 1.0
    otherwise. Every row emits one record per pair; the moments are combined
    map-side, so the shuffle carries one partial row per pair and partition.
    """
    pairs, emit = _pair_items(cols)
    clean = df.select(*[F.expr(_finite_sql(c)).alias(f"x{i}") for i, c in enumerate(cols)])
    long = clean.select(F.expr(emit))
    stats = long.groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.covar_samp("a", "b").alias("c"),
                                  F.stddev_samp("a").alias("sa"), F.stddev_samp("b").alias("sb"))
    ok = (F.col("n") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0)
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("c") / (F.col("sa") * F.col("sb"))))
    out = _pair_names(df, cols, pairs).join(stats, "p", "left")
    return out.select("col_a", "col_b", F.coalesce("n", F.lit(0)).cast("long").alias("n_pairs"),
                      F.when(ok, F.when(F.col("diag"), F.lit(1.0)).otherwise(corr)).alias("corr"))


def _places(known: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``x`` are among the ascending ``known`` values, and where those stand."""
    at = np.searchsorted(known, x)
    found = at < len(known)
    found[found] = known[at[found]] == x[found]
    return found, at[found]


def _numbers(batch: pa.RecordBatch, i: int) -> np.ndarray:
    """Column ``x<i>`` with NaN for null."""
    return batch.column(f"x{i}").to_numpy(zero_copy_only=False).astype(float, copy=False)


def _rare_cells(shared):
    """A partition function: ``row, i, v`` of the values that are not among the ``shared`` ones of their column."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for i, (known, _) in enumerate(shared.value):
                x = _numbers(batch, i)
                rare = ~np.isnan(x) & ~_places(known, x)[0]
                yield pa.RecordBatch.from_pydict({"row": rows[rare], "i": np.full(np.count_nonzero(rare), i, np.int32), "v": x[rare]})
    return pick


def _rank_products(shared, centres: np.ndarray):
    """A partition function from rows of values to sums of products of centred ranks.

    ``ranks[j]`` is the rank of column ``i``'s value among the rows that have column ``j`` too. It comes from the ``shared`` values of each
    column, or from the row's ``cells`` of ``(i, ranks)``. Cells ``0 .. m*m-1`` of the result are the products of both columns' ranks,
    the following ones the squares of the first column's.
    """
    m = len(centres)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, m, m))
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                x, seen = np.zeros((len(part), m, m)), np.zeros((len(part), 1, m))
                for i, (known, ranks) in enumerate(shared.value):
                    values = _numbers(part, i)
                    seen[:, 0, i] = ~np.isnan(values)
                    found, at = _places(known, values)
                    x[found, i] = ranks[at] - centres[i]
                cells = part.column("cells")
                row = np.repeat(np.arange(len(cells)), cells.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                column, ranks = cells.flatten().flatten()
                column = column.to_numpy()
                x[row, column] = vectors_of(ranks, m) - centres[column]
                x *= seen
                total += np.einsum("rij,rji->ij", x, x), np.einsum("rij,rij->ij", x, x)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})
    return add_up


def _shared_ranks(placed: DataFrame, m: int, most: int) -> tuple[int, list[tuple[np.ndarray, np.ndarray]]]:
    """The ``most`` frequent values at most: each column's in ascending order with their ranks, and how often the others occur at most."""
    times = np.array(placed.groupBy("times").count().orderBy(F.desc("times")).collect(), np.int64).reshape(-1, 2)
    beyond = np.flatnonzero(np.cumsum(times[:, 1]) > most)
    least = int(times[beyond[0], 0]) if len(beyond) else 0
    table = placed.where(F.col("times") > least).select("i", "v", "ranks").toArrow().combine_chunks()
    column, value = (table.column(c).to_numpy() for c in "iv")
    ranks = vectors_of(pa.concat_arrays(table.column("ranks").chunks), m) if len(table) else np.zeros((0, m))
    order = np.lexsort((value, column))
    ends = np.searchsorted(column[order], np.arange(m + 1))
    return least, [(value[order[a:b]], ranks[order[a:b]]) for a, b in zip(ends, ends[1:])]


def spearman_matrix(df: DataFrame, cols: Sequence[str], *, shared_values: int = SHARED_VALUES) -> DataFrame:
    """Spearman rank correlation of every ordered pair of columns, diagonal included.

    For each pair, the rows where both values are finite are ranked per
    column, ties sharing their average rank, and corr is the Pearson
    correlation of the ranks. Values are compared as doubles.

    A distributed prefix sum over the distinct values of a column
    ranks them for all its partners at once. Every task holds the ranks of the ``shared_values`` most frequent values, so only
    rarer ones are shuffled to return to their rows. Each partition then adds up one matrix of products.
    """
    m = len(cols)
    # Adding zero makes -0.0 and 0.0 the same value.
    values = [(F.expr(_finite_sql(c)).cast("double") + F.lit(0.0)).alias(f"x{i}") for i, c in enumerate(cols)]
    rows = materialize(df.select(F.monotonically_increasing_id().alias("row"), *values), "measures")
    items = ", ".join(f"named_struct('i', {i}, 'v', x{i})" for i in range(m))
    cells = F.expr(f"inline(filter(array({items}), e -> e.v IS NOT NULL))")
    levels = rows.select(*[F.col(f"x{j}").isNotNull().alias(f"has{j}") for j in range(m)], cells).groupBy("i", "v").agg(
        F.count(F.lit(1)).alias("times"), *[F.count_if(f"has{j}").alias(f"n{j}") for j in range(m)])
    placed = running_before(levels, ["i"], "v", {f"before{j}": f"n{j}" for j in range(m)})
    ranks = F.array(*[F.col(f"before{j}") + (F.col(f"n{j}") + 1) / 2.0 for j in range(m)])
    placed = materialize(placed.select("i", "v", "times", *[f"n{j}" for j in range(m)], ranks.alias("ranks")), "ranks")

    n = np.zeros((m, m), np.int64)
    for r in placed.groupBy("i").agg(*[F.sum(f"n{j}") for j in range(m)]).collect():
        n[r["i"]] = r[1:]
    least, table = _shared_ranks(placed, m, shared_values)
    shared = df.sparkSession.sparkContext.broadcast(table)
    # None of these occurs often, so a plain join spreads them well.
    rare = rows.mapInArrow(_rare_cells(shared), "row long, i int, v double").join(placed.where(F.col("times") <= least), ["i", "v"])
    whole = rows.join(rare.groupBy("row").agg(F.collect_list(F.struct("i", "ranks")).alias("cells")), "row", "left")
    sums = whole.mapInArrow(_rank_products(shared, (n + 1) / 2), "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).collect()
    total = np.zeros(2 * m * m)
    for r in sums:
        total[r["cell"]] = r["value"]
    products, squares = total.reshape(2, m, m)

    def corr(i: int, j: int) -> float | None:
        if n[i, j] < 2 or squares[i, j] == 0 or squares[j, i] == 0:
            return None
        # The same order for both directions gives the same double.
        i, j = min(i, j), max(i, j)
        return 1.0 if i == j else float(np.clip(products[i, j] / np.sqrt(squares[i, j] * squares[j, i]), -1, 1))

    out = [(cols[i], cols[j], int(n[i, j]), corr(i, j)) for i in range(m) for j in range(m)]
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, n_pairs long, corr double")


def correlation_matrix(df: DataFrame, cols: Sequence[str], method: str = "spearman") -> DataFrame:
    """Long-form correlation matrix by ``method`` ('spearman' or 'pearson')."""
    if method == "pearson":
        return pearson_matrix(df, cols)
    if method == "spearman":
        return spearman_matrix(df, cols)
    raise ValueError(f"method must be 'spearman' or 'pearson', got {method!r}")


def key_cardinality(df: DataFrame, cols: Sequence[str], *, approx: bool = False,
                    lg_k: int = 16) -> DataFrame:
    """Per column: n_rows, n_null and the number of distinct non-null values.

    Exact counts use ``count(DISTINCT)``, which Spark plans as a de-duplicating
    shuffle per column. ``approx=True`` uses HLL sketches with ``2^lg_k``
    registers (relative standard error about ``1.04 / sqrt(2^lg_k)``, 0.4% at
    the default): one pass, fixed memory per partition, and the same estimate
    under any partitioning because sketches merge exactly.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"z{i}"))
        aggs.append((F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)) if approx
                     else F.count_distinct(c)).alias(f"d{i}"))
    wide = df.agg(*aggs)
    name = "n_distinct_approx" if approx else "n_distinct"
    rows = ", ".join(f"named_struct('column', {_sql_str(c)}, 'n_rows', CAST(_n AS BIGINT), "
                     f"'n_null', CAST(z{i} AS BIGINT), '{name}', CAST(d{i} AS BIGINT))"
                     for i, c in enumerate(cols))
    return wide.select(F.expr(f"inline(array({rows}))"))
