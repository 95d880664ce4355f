"""Point validation and the exact distance self-join.

The join turns "every pair closer than eps" into an equi-join: each point is
keyed by a grid cell over a few coordinates, cells of width eps, so any pair
within eps lies in the same or in adjacent cells. One side stays in its home
cell, the other is copied to its own cell and to half of the adjacent ones
(the lexicographically positive offsets), so every candidate pair meets in
exactly one task and is measured once. A cell that holds or is sent more points
than ``tile_rows`` is split into hashed blocks and joined block against block,
which bounds the work of each task however dense one region is, also that of a
sparse cell beside it.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granula.functions.vectors import euclidean_distance_sql

#: Cells with more points than this on either side of the join are split into blocks of about this size.
DEFAULT_TILE_ROWS = 5_000
#: Hot cells are broadcast to both join sides only up to this many.
MAX_BROADCAST_HOT_CELLS = 100_000
#: Cells are widened by this relative amount so floating-point rounding can
#: never place two points closer than eps in non-adjacent cells.
CELL_SLACK = 1e-9
#: Cell coordinates are clamped to this magnitude so the cast to bigint cannot overflow.
CELL_CLAMP = 1e15

STATUS_OK = "ok"


def point_status_sql(vec_col: str, dim: int) -> str:
    """SQL text of the validation status of a vector: the first problem that applies, else 'ok'."""
    v = vec_col
    return (f"CASE WHEN {v} IS NULL THEN 'null_vector' "
            f"WHEN size({v}) != {int(dim)} THEN 'wrong_width' "
            f"WHEN exists({v}, x -> x IS NULL) THEN 'null_element' "
            f"WHEN exists({v}, x -> isnan(x) OR abs(x) = double('Infinity')) THEN 'non_finite' "
            f"ELSE '{STATUS_OK}' END")


def point_status(vec_col: str, dim: int) -> Column:
    """Validation status of a vector: the first problem that applies, else 'ok'."""
    return F.expr(point_status_sql(vec_col, dim))


def validate_points(df: DataFrame, *, id_col: str, vec_col: str, dim: int) -> DataFrame:
    """One row per id: id, width, status and copies (input rows with that id).

    Rows sharing an id are copies of one point, so any of them stands for it.
    """
    return (
        df.groupBy(id_col)
        .agg(F.first(vec_col).alias("_v"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.col(id_col),
            F.size("_v").cast("int").alias("width"),
            point_status("_v", dim).alias("status"),
            F.col("copies"),
        )
        .withColumn("width", F.when(F.col("width") >= 0, F.col("width")))
    )


def valid_points(df: DataFrame, *, id_col: str, vec_col: str, dim: int,
                 keep: Sequence[str] = ()) -> DataFrame:
    """The distinct points with a valid vector: non-null, ``dim`` wide, all finite.

    Repeated rows with one id are copies and collapse to one row. Ids must be
    non-null; the validity filter runs before the de-duplicating shuffle.
    """
    cols = [id_col, vec_col, *keep]
    return (
        df.select(*cols)
        .where(F.col(id_col).isNotNull() & (point_status(vec_col, dim) == STATUS_OK))
        .dropDuplicates([id_col])
    )


def half_offsets(k: int) -> list[tuple[int, ...]]:
    """The zero offset followed by the lexicographically positive offsets of {-1, 0, 1}^k."""
    zero = (0,) * k
    return [zero] + [o for o in itertools.product((-1, 0, 1), repeat=k) if o > zero]


def grid_plan(points: DataFrame, vec_col: str, dim: int, k: int = 3) -> tuple[list[int], int]:
    """The ``k`` coordinates with the largest spread, used as grid keys, and the row count.

    One aggregate pass; with no data the first ``k`` coordinates are used.
    """
    k = min(k, dim)
    v = F.col(vec_col)
    row = points.agg(F.count(F.lit(1)).alias("n"),
                     *[F.stddev_samp(v[i]).alias(f"s{i}") for i in range(dim)]).collect()[0]
    spreads = [(row[f"s{i}"] if row[f"s{i}"] is not None and not math.isnan(row[f"s{i}"]) else -1.0, i)
               for i in range(dim)]
    spreads.sort(key=lambda t: (-t[0], t[1]))
    return sorted(i for _, i in spreads[:k]), int(row["n"])


def widest_dims(points: DataFrame, vec_col: str, dim: int, k: int) -> list[int]:
    """The ``k`` coordinates with the largest spread (see :func:`grid_plan`)."""
    return grid_plan(points, vec_col, dim, k)[0]


def _cell_exprs(vec_col: str, dims: Sequence[int], eps: float) -> list[Column]:
    width = float(eps) * (1.0 + CELL_SLACK)
    return [F.expr(f"CAST(floor(least(greatest({vec_col}[{d}] / {width!r}D, {-CELL_CLAMP!r}D), "
                   f"{CELL_CLAMP!r}D)) AS BIGINT) AS _c{j}") for j, d in enumerate(dims)]


def epsilon_join(points: DataFrame, eps: float, *, dim: int, id_col: str = "id",
                 vec_col: str = "features", carry: Sequence[str] = (),
                 bucket_dims: Sequence[int] | None = None, n_bucket_dims: int = 3,
                 tile_rows: int | None = DEFAULT_TILE_ROWS,
                 n_rows: int | None = None) -> DataFrame:
    """Every unordered pair of distinct points strictly closer than ``eps``.

    Returns ``src`` (the smaller id), ``dst`` and ``distance``, plus
    ``src_<c>`` and ``dst_<c>`` for each carried column. Ids must be unique.
    The distance is the square root of the summed squared differences, in
    double, and a pair at exactly ``eps`` is out. The result equals the
    filtered all-pairs product, with no Cartesian product in the plan.
    ``n_rows``, when known, lets small inputs skip the search for hot cells:
    no cell can exceed ``tile_rows`` points when the whole input does not.
    """
    if not (eps > 0 and math.isfinite(eps)):
        raise ValueError(f"eps must be a positive finite number, got {eps!r}")
    spark = points.sparkSession
    if bucket_dims is None:
        bucket_dims, n_rows = grid_plan(points, vec_col, dim, n_bucket_dims)
    k = len(bucket_dims)
    cells = [f"_c{j}" for j in range(k)]
    carried = [F.col(c).alias(f"_k_{c}") for c in carry]
    base = points.select(F.col(id_col).alias("_id"), F.col(vec_col).alias("_v"), *carried,
                         *_cell_exprs(vec_col, bucket_dims, eps))

    offsets = half_offsets(k)
    structs = ", ".join(
        "named_struct(" + ", ".join([f"'{c}', {c} - {o[j]}" for j, c in enumerate(cells)]
                                    + [f"'_same', {str(all(x == 0 for x in o)).lower()}"]) + ")"
        for o in offsets)
    right = base.select("_id", "_v", *[f"_k_{c}" for c in carry],
                        F.expr(f"inline(array({structs}))"))

    hot = None
    if tile_rows and (n_rows is None or n_rows > tile_rows):
        hot = _shared_counts(_hot_cells(base, cells, structs, tile_rows, spark), cells)
    left = base
    keys = list(cells)
    if hot is not None:
        # Hot cells: the home side picks its block by id and is copied to every
        # block of the other side, and vice versa, so each block pair meets once.
        def blocks(side: DataFrame, own: str, other: str) -> DataFrame:
            count = lambda x: F.coalesce(F.col(f"_n{x}"), F.lit(1).cast("long"))
            return (_with_counts(side, hot, cells)
                    .withColumn(f"_b{own}", F.pmod(F.xxhash64("_id"), count(own)))
                    .withColumn(f"_b{other}", F.explode(F.sequence(F.lit(0).cast("long"), count(other) - 1)))
                    .drop("_nl", "_nr"))

        left, right = blocks(left, "l", "r"), blocks(right, "r", "l")
        keys += ["_bl", "_br"]

    # Explicit hash partitioning on the join keys: the input is small next to
    # the pair work it generates, and adaptive coalescing would otherwise pack
    # the whole search into a few tasks.
    parts = join_partitions(spark)
    left = left.repartition(parts, *keys)
    right = right.repartition(parts, *keys)
    l, r = left.alias("l"), right.alias("r")
    dist = euclidean_distance_sql("l._v", "r._v", dim)
    cond = " AND ".join([f"l.{c} = r.{c}" for c in keys]
                        + ["(NOT r._same OR l._id < r._id)", f"{dist} < {float(eps)!r}D"])
    # The output distance adds the same terms in the same order, starting from
    # 0.0, so it equals the filter's value bit for bit; its compact form keeps
    # the generated code of the join stage small enough for the JIT compiler.
    compact = (f"sqrt(aggregate(slice(zip_with(l._v, r._v, (x, y) -> (x - y) * (x - y)), 1, {dim}), "
               f"0D, (acc, x) -> acc + x))")
    out = ["least(l._id, r._id) AS src", "greatest(l._id, r._id) AS dst", f"{compact} AS distance"]
    for c in carry:
        out.append(f"IF(l._id < r._id, l._k_{c}, r._k_{c}) AS src_{c}")
        out.append(f"IF(l._id < r._id, r._k_{c}, l._k_{c}) AS dst_{c}")
    return l.join(r, on=F.expr(cond), how="inner").selectExpr(*out)


#: Spark conf key that fixes the partitions of a distance join, for timing runs on part of a cluster.
JOIN_PARTITIONS_CONF = "spark.granula.join.partitions"


def join_partitions(spark) -> int:
    """Partitions for pair-generating joins: the shuffle setting, and at least
    four per core so heavy cells spread over every core."""
    fixed = spark.conf.get(JOIN_PARTITIONS_CONF, None)
    if fixed:
        return int(fixed)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 4 * spark.sparkContext.defaultParallelism)


def _hot_cells(base: DataFrame, cells: list[str], copies: str, tile_rows: int, spark) -> DataFrame:
    """Cells with more than ``tile_rows`` points on a side of the join.

    ``_nl`` and ``_nr`` are the numbers of blocks for the cell's own points and for those that
    ``copies`` (the target cells of a point, as SQL structs) sends there.
    """
    own = base.groupBy(*cells).agg(F.count(F.lit(1)).alias("_own"))
    sent = (own.select("_own", F.expr(f"inline(array({copies}))"))
            .groupBy(*cells).agg(F.sum("_own").alias("_sent")))
    in_blocks = lambda c: F.ceil(F.col(c) / F.lit(tile_rows)).cast("long")
    # The cell's own points are among those sent to it.
    return own.join(sent, cells).where(F.col("_sent") > tile_rows).select(
        *cells, in_blocks("_own").alias("_nl"), in_blocks("_sent").alias("_nr"))


def _shared_counts(hot: DataFrame, cells: list[str]) -> tuple[DataFrame, DataFrame | None] | None:
    """The largest hot cells, to be sent to every task, and the others if there are more than fit; None without any."""
    rows = hot.orderBy(F.desc("_nr"), *cells).limit(MAX_BROADCAST_HOT_CELLS + 1).collect()
    if not rows:
        return None
    schema = T.StructType([T.StructField(c, T.LongType()) for c in [*cells, "_nl", "_nr"]])
    largest = F.broadcast(hot.sparkSession.createDataFrame([tuple(r) for r in rows[:MAX_BROADCAST_HOT_CELLS]], schema))
    return largest, hot.join(largest, cells, "left_anti") if len(rows) > MAX_BROADCAST_HOT_CELLS else None


def _with_counts(side: DataFrame, hot: tuple[DataFrame, DataFrame | None], cells: list[str]) -> DataFrame:
    """``side`` with the block counts of its cells; only rows outside the largest cells meet by cell."""
    largest, others = hot
    found = side.join(largest, cells, "left")
    if others is None:
        return found
    missing = found.where("_nr is null").drop("_nl", "_nr").join(others, cells, "left")
    return found.where("_nr is not null").unionByName(missing)


def neighbor_counts(pairs: DataFrame) -> DataFrame:
    """Per point: ``n_neighbors`` (all pairs) and ``n_forward`` (pairs where it is the smaller id).

    Points without pairs have no row. Each pair adds to both ends, and the
    counts are combined map-side before the shuffle.
    """
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("fwd")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("fwd")),
    )).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("n_neighbors"),
                                  F.sum("fwd").cast("long").alias("n_forward"))


def neighbor_lists(pairs: DataFrame) -> DataFrame:
    """Per point with neighbours: the ascending array of neighbour ids and its length."""
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("id"), F.col("src").alias("other")),
    )).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.array_sort(F.collect_list("other")).alias("neighbors"),
                                  F.count(F.lit(1)).alias("n_neighbors"))


def pivot_rings(points: DataFrame, eps: float, *, id_col: str, vec_col: str,
                dim: int) -> DataFrame:
    """Distance of every point to the pivot (the point with the smallest id) and its ring.

    ``ring = floor(pivot_distance / eps)``; by the triangle inequality two
    points within eps lie in the same or adjacent rings. The pivot row is
    found by one aggregate and inlined as literals.
    """
    if not (eps > 0 and math.isfinite(eps)):
        raise ValueError(f"eps must be a positive finite number, got {eps!r}")
    row = points.agg(F.min_by(F.col(vec_col), F.col(id_col)).alias("p")).collect()[0]
    pivot = row["p"]
    if pivot is None:
        return points.select(F.col(id_col), F.lit(None).cast("double").alias("pivot_distance"),
                             F.lit(None).cast("long").alias("ring")).limit(0)
    from granula.functions.vectors import pivot_distance

    d = pivot_distance(vec_col, pivot[:dim])
    return points.select(F.col(id_col), d.alias("pivot_distance"),
                         F.floor(d / F.lit(float(eps))).cast("long").alias("ring"))
