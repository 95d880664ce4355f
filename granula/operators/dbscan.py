"""Exact, deterministic DBSCAN on Spark.

Two neighbourhood modes are offered:

- ``symmetric``: the usual definition. A point's neighbours are all other
  points strictly closer than eps; it is core when it has at least
  ``min_pts - 1`` of them.
- ``forward``: only neighbours with a larger id count, and a point needs at
  least one of them to be core; a non-core point can only be reached by a core
  point with a smaller id. This reproduces clusterings made by forward-only
  neighbour counting, and its cores are a subset of the symmetric ones.

In both modes clusters are the connected components of core points joined
when within eps, each named after its smallest core id; a border point joins
the smallest-named cluster among its core neighbours and never links
clusters; everything else is noise, cluster -1.

Plan: one pass over cells of near points counts neighbours; a second one, over
points that now carry their core flags, links core points and finds border
candidates (:mod:`granula.operators.nearby`). Pairs of neighbours never become rows
of a table, except those of points that aren't core points. Vectors too wide for such
cells are joined by pivots, and each partition shrinks its core-core pairs to a spanning
forest before anything is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granula.functions.vectors import UNROLL_MAX_DIM, vector_elements
from granula.operators.graph import ForestBuilder, connected_components
from granula.operators.nearby import count_neighbors, count_until, link_neighbors
from granula.operators.neighbors import neighbor_counts
from granula.operators.pivots import pivot_join
from granula.operators.state import RunState

MODES = ("symmetric", "forward")
NOISE = -1

_REDUCED_SCHEMA = T.StructType([
    T.StructField("kind", T.ByteType(), False),
    T.StructField("a", T.LongType(), False),
    T.StructField("b", T.LongType(), False),
])
KIND_EDGE = 0
KIND_BORDER = 1


def check_params(eps: float, min_pts: int, mode: str = "symmetric") -> None:
    if not (isinstance(eps, (int, float)) and eps > 0 and math.isfinite(eps)):
        raise ValueError(f"eps must be a positive finite number, got {eps!r}")
    if not (isinstance(min_pts, int) and min_pts >= 1):
        raise ValueError(f"min_pts must be an integer >= 1, got {min_pts!r}")
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def core_flag(n_neighbors, n_forward, min_pts: int, mode: str):
    """Core test of a point from its neighbour counts."""
    if mode == "symmetric":
        return (n_neighbors + 1) >= min_pts
    return (n_forward >= 1) & ((n_forward + 1) >= min_pts)


def _edge_reducer(mode: str):
    """Per partition: spanning forest of core-core pairs, plus border candidates.

    Rows are ``(kind, a, b)``: kind 0 is a forest edge ``a -> b``; kind 1 says
    non-core point ``a`` lies within eps of core point ``b``.
    """

    schema = pa.schema([("kind", pa.int8(), False), ("a", pa.int64(), False),
                        ("b", pa.int64(), False)])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = ForestBuilder()
        for batch in batches:
            src = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            dst = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            sc = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            dc = batch.column(3).to_numpy(zero_copy_only=False).astype(bool)
            both = sc & dc
            forest.add(src[both], dst[both])
            fwd = sc & ~dc
            pts = [dst[fwd]]
            cores = [src[fwd]]
            if mode == "symmetric":
                back = dc & ~sc
                pts.append(src[back])
                cores.append(dst[back])
            p = np.concatenate(pts)
            c = np.concatenate(cores)
            if len(p):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(p), KIND_BORDER, dtype=np.int8)), pa.array(p), pa.array(c)],
                    schema=schema)
        xs, roots = forest.result()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(xs), KIND_EDGE, dtype=np.int8)), pa.array(xs), pa.array(roots)],
            schema=schema)

    return reduce


def neighbor_flags(points: DataFrame, eps: float, *, dim: int, id_col: str = "id",
                   vec_col: str = "features", tile_rows: int | None = None,
                   min_pts: int | None = None, mode: str = "symmetric") -> DataFrame:
    """Per point, zeros included: ``id``, ``n_neighbors`` (others within eps) and
    ``n_forward`` (those with a larger id). With ``min_pts``, counting may end
    once a point is known to be a core point in this mode."""
    pts = points.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("features"))
    if dim <= UNROLL_MAX_DIM:
        if min_pts is not None:
            forward = mode == "forward"
            return count_until(pts, eps, max(min_pts - 1, int(forward)), dim=dim, forward=forward, home_rows=tile_rows).select(
                "id", F.col("n_0").alias("n_neighbors"), F.col("f_0").alias("n_forward"))
        return count_neighbors(pts, [eps], dim=dim, home_rows=tile_rows).select(
            "id", F.col("n_0").alias("n_neighbors"), F.col("f_0").alias("n_forward"))
    counts = neighbor_counts(pivot_join(pts, eps, dim=dim))
    return (pts.select("id").join(counts, "id", "left")
            .select("id", F.coalesce("n_neighbors", F.lit(0)).cast("long").alias("n_neighbors"),
                    F.coalesce("n_forward", F.lit(0)).cast("long").alias("n_forward")))


@dataclass
class DbscanResult:
    """The stages of one clustering, all lazily defined over materialised tables.

    - ``flags``: ``id, n_neighbors, n_forward, is_core`` for every point; core points may have more neighbours than are counted.
    - ``components``: ``id, component`` for every core point.
    - ``border_pairs``: ``id, core`` for non-core points within eps of a core
      point that may claim them in this mode.
    - ``labels``: ``id, cluster, is_core, role`` for every point.
    """

    flags: DataFrame
    components: DataFrame
    border_pairs: DataFrame
    labels: DataFrame
    mode: str

    def border_candidates(self) -> DataFrame:
        """Per border point: the distinct clusters it touches, ascending, and the one it joins."""
        comp = self.components.select(F.col("id").alias("core"), F.col("component"))
        return (self.border_pairs.join(comp, "core")
                .groupBy("id")
                .agg(F.array_sort(F.collect_set("component")).alias("candidates"))
                .select("id", "candidates", F.size("candidates").cast("int").alias("n_candidates"),
                        F.element_at("candidates", 1).alias("cluster")))


def dbscan(points: DataFrame, eps: float, min_pts: int, *, dim: int | None = None, id_col: str = "id",
           vec_col: str = "features", mode: str = "symmetric", state_dir: str | None = None,
           job_dir: str | None = None, tile_rows: int | None = None,
           counts: DataFrame | None = None) -> DbscanResult:
    """Cluster ``points`` (unique non-null ids, valid vectors, ``dim`` wide or as wide as the first one).

    Vectors are arrays or ML vectors, dense or sparse.

    Validate and de-duplicate first with
    :func:`granula.operators.neighbors.valid_points`. With ``state_dir`` each
    finished stage and component round is written there and a restarted call
    with the same folder and input resumes after it. ``job_dir`` does so for stopped runs only: a run
    that ended leaves nothing behind. ``counts`` may pass in
    the neighbour counts of :func:`neighbor_flags` when several clusterings
    share one radius. ``tile_rows`` bounds the points that a task holds at a time.
    """
    check_params(eps, min_pts, mode)
    spark = points.sparkSession
    state = RunState.resuming(spark, job_dir) if job_dir else RunState.at(spark, state_dir)
    pts = state.load("points")
    if pts is None:
        pts = state.save("points", points.select(F.col(id_col).cast("long").alias("id"),
                                                 vector_elements(points, vec_col).alias("features")))
    dim = dim or (pts.select(F.size("features")).first() or [1])[0]

    flags = state.load("flags")
    if flags is None:
        if counts is None:
            counts = neighbor_flags(pts, eps, dim=dim, tile_rows=tile_rows, min_pts=min_pts, mode=mode)
        flags = counts.select("id", "n_neighbors", "n_forward").withColumn("is_core", core_flag(F.col("n_neighbors"), F.col("n_forward"),
                                                      min_pts, mode))
        flags = state.save("flags", flags)

    reduced = state.load("reduced")
    if reduced is None:
        flagged = pts.join(flags.select("id", "is_core"), "id")
        if dim <= UNROLL_MAX_DIM:
            found = link_neighbors(flagged.select("id", "features", F.col("is_core").cast("long").alias("cores")), [eps], dim=dim,
                                   forward=mode == "forward", home_rows=tile_rows).drop("setting")
        else:
            pairs = pivot_join(flagged, eps, dim=dim, carry=["is_core"])
            found = pairs.where(F.col("src_is_core") | F.col("dst_is_core")).select(
                "src", "dst", "src_is_core", "dst_is_core").mapInArrow(_edge_reducer(mode), _REDUCED_SCHEMA)
        reduced = state.save("reduced", found)

    result = _clusters_of(flags, reduced, mode, state)
    state.finish()
    return result


def _clusters_of(flags: DataFrame, reduced: DataFrame, mode: str, state: RunState) -> DbscanResult:
    """The clustering that follows from core flags and the reduced pairs ``kind, a, b``."""
    components = state.load("components")
    if components is None:
        forest = reduced.where(F.col("kind") == KIND_EDGE).select(F.col("a").alias("src"),
                                                                   F.col("b").alias("dst"))
        cores = flags.where("is_core").select("id")
        components = connected_components(cores, forest, state=state.scoped("cc"), forest=False)
        components = state.save("components", components)

    border_pairs = reduced.where(F.col("kind") == KIND_BORDER).select(
        F.col("a").alias("id"), F.col("b").alias("core"))
    comp = components.select(F.col("id").alias("core"), "component")
    border = (border_pairs.join(comp, "core").groupBy("id")
              .agg(F.min("component").alias("border_cluster")))
    labels = (flags.select("id", "is_core").join(components, "id", "left")
              .join(border, "id", "left")
              .select("id",
                      F.coalesce("component", "border_cluster", F.lit(NOISE)).cast("long").alias("cluster"),
                      F.col("is_core"),
                      F.when(F.col("is_core"), F.lit("core"))
                      .when(F.col("border_cluster").isNotNull(), F.lit("border"))
                      .otherwise(F.lit("noise")).alias("role")))
    return DbscanResult(flags=flags, components=components, border_pairs=border_pairs,
                        labels=labels, mode=mode)


def dbscan_sweep(points: DataFrame, settings: Sequence[tuple[float, int]], *, dim: int, id_col: str = "id",
                 vec_col: str = "features") -> list[DbscanResult]:
    """Symmetric clusterings of the same points for several ``(eps, min_pts)``, each equal to that of :func:`dbscan`.

    All share two passes over the cells of the largest radius: one counts neighbours, the other finds what each setting connects.
    At most 63 settings.
    """
    for eps, min_pts in settings:
        check_params(eps, min_pts)
    if len(settings) > 63:
        raise ValueError(f"at most 63 settings, got {len(settings)}")
    state = RunState.checkpointing(points.sparkSession)
    pts = state.save("points", points.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("features")))
    radii = sorted({float(eps) for eps, _ in settings}, reverse=True)
    counts = count_neighbors(pts, radii, dim=dim)
    place = [radii.index(float(eps)) for eps, _ in settings]
    core = [core_flag(F.col(f"n_{i}"), None, min_pts, "symmetric") for i, (_, min_pts) in zip(place, settings, strict=True)]
    bits = sum((F.when(c, F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, c in enumerate(core)), F.lit(0).cast("long"))
    counts = state.save("counts", counts.withColumn("cores", bits))

    reduced = state.save("reduced", link_neighbors(pts.join(counts.select("id", "cores"), "id"), [eps for eps, _ in settings], dim=dim))
    found = []
    for k, i in enumerate(place):
        flags = counts.select("id", F.col(f"n_{i}").alias("n_neighbors"), F.col(f"f_{i}").alias("n_forward"),
                              (F.col("cores").bitwiseAND(F.lit(1 << k)) != 0).alias("is_core"))
        found.append(_clusters_of(flags, reduced.where(F.col("setting") == k).drop("setting"), "symmetric", state.scoped(f"setting-{k}")))
    return found


def attach_clusters(points: DataFrame, labels: DataFrame, *, id_col: str = "id") -> DataFrame:
    """Every point with its cluster; points without a label are noise (-1)."""
    lab = labels.select(F.col("id").alias(id_col), "cluster", "is_core")
    return (points.join(lab, id_col, "left")
            .withColumn("cluster", F.coalesce("cluster", F.lit(NOISE)).cast("long"))
            .withColumn("is_core", F.coalesce("is_core", F.lit(False))))


def point_roles(labels: DataFrame, mode: str | None = None) -> DataFrame:
    """Counts of core, border and noise points, all three present, zeros included."""
    spark = labels.sparkSession
    roles = spark.createDataFrame([("core",), ("border",), ("noise",)], "role string")
    counts = labels.groupBy("role").agg(F.count(F.lit(1)).alias("n_points"))
    out = roles.join(counts, "role", "left").select(
        "role", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"))
    if mode is not None:
        out = out.select(F.lit(mode).alias("mode"), "role", "n_points")
    return out


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Points per cluster, split into core and border; noise left out."""
    return (labels.where(F.col("cluster") != NOISE).groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n_points"),
                 F.count_if(F.col("is_core")).alias("n_core"),
                 F.count_if(~F.col("is_core")).alias("n_border"))
            .select("cluster", *[F.col(c).cast("long") for c in ("n_points", "n_core", "n_border")]))


def outliers(points: DataFrame, labels: DataFrame, *, id_col: str = "id") -> DataFrame:
    """The input rows whose point is noise."""
    noise = labels.where(F.col("cluster") == NOISE).select(F.col("id").alias(id_col))
    return points.join(noise, id_col, "left_semi")


def clustering_summary(labels: DataFrame) -> DataFrame:
    """One row: clusters, core, border and noise counts and the largest cluster's size."""
    per = labels.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("role") == "core").alias("c"),
        F.count_if(F.col("role") == "border").alias("b"),
        F.count_if(F.col("role") == "noise").alias("z"))
    clustered = F.col("cluster") != NOISE
    out = per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_points"),
        F.count_if(clustered).alias("n_clusters"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("n_core"),
        F.coalesce(F.sum("b"), F.lit(0)).alias("n_border"),
        F.coalesce(F.sum("z"), F.lit(0)).alias("n_noise"),
        F.coalesce(F.max(F.when(clustered, F.col("n"))), F.lit(0)).alias("largest_cluster"))
    return out.select(*[F.col(c).cast("long") for c in ("n_points", "n_clusters", "n_core",
                                                        "n_border", "n_noise", "largest_cluster")])
