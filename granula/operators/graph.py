"""Connected components of an undirected graph held as DataFrames.

Each component is named after its smallest vertex id. The rounds alternate
large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014), which need O(log^2 n) rounds even on long
chains, where plain label propagation needs as many rounds as the diameter.
Before the first round each partition shrinks its own edges to a spanning
forest, so dense graphs shuffle at most one edge per vertex and partition.

Every round is cut from its lineage, either by a reliable checkpoint or, when
``state_dir`` is given, by a table written there; a restarted job resumes from
the last finished round. The loop stops at the exact fixpoint, a forest of
stars whose centres are component minima, and raises rather than return an
unconverged result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granula.operators.state import RunState

EDGE_SCHEMA = T.StructType([T.StructField("u", T.LongType(), False),
                            T.StructField("v", T.LongType(), False)])

DEFAULT_MAX_ROUNDS = 100


def forest_of(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the edges ``(u, v)``: ``(x, root)`` for every vertex
    that is not the smallest of its component, root being that smallest id.

    Vectorised hook-and-compress: each round lowers both ends of every edge,
    and the roots they point to, to the smaller label, then follows label
    pointers until they are stable. Labels only fall and always name a member
    of the component, so at the fixpoint every component carries its minimum.
    """
    if len(u) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    verts, inv = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = inv[: len(u)], inv[len(u):]
    lab = np.arange(len(verts))
    while True:
        la, lb = lab[a], lab[b]
        m = np.minimum(la, lb)
        new = lab.copy()
        np.minimum.at(new, a, m)
        np.minimum.at(new, b, m)
        np.minimum.at(new, la, m)
        np.minimum.at(new, lb, m)
        while True:
            jumped = new[new]
            if np.array_equal(jumped, new):
                break
            new = jumped
        if np.array_equal(new, lab):
            break
        lab = new
    keep = lab != np.arange(len(verts))
    return verts[keep], verts[lab[keep]]


class ForestBuilder:
    """Accumulates edges batch by batch, keeping only a spanning forest.

    Memory stays bounded by the vertices seen plus one batch, however many
    edges a partition holds.
    """

    def __init__(self, flush_at: int = 1_000_000):
        self.u = np.zeros(0, np.int64)
        self.v = np.zeros(0, np.int64)
        self.pending_u: list[np.ndarray] = []
        self.pending_v: list[np.ndarray] = []
        self.pending = 0
        self.flush_at = flush_at

    def add(self, u: np.ndarray, v: np.ndarray) -> None:
        if len(u) == 0:
            return
        self.pending_u.append(np.asarray(u, np.int64))
        self.pending_v.append(np.asarray(v, np.int64))
        self.pending += len(u)
        if self.pending >= self.flush_at:
            self._flush()

    def _flush(self) -> None:
        if not self.pending:
            return
        self.u, self.v = forest_of(np.concatenate([self.u, *self.pending_u]),
                                   np.concatenate([self.v, *self.pending_v]))
        self.pending_u, self.pending_v, self.pending = [], [], 0

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        self._flush()
        return self.u, self.v


def local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partition's edges ``(u, v)`` shrunk to a spanning forest ``(x, root)``.

    Keeps connectivity while bounding the edges by the partition's vertex count.
    """
    fb = ForestBuilder()
    for batch in batches:
        fb.add(batch.column(0).to_numpy(zero_copy_only=False),
               batch.column(1).to_numpy(zero_copy_only=False))
    xs, roots = fb.result()
    yield pa.RecordBatch.from_arrays([pa.array(xs, pa.int64()), pa.array(roots, pa.int64())],
                                     names=["u", "v"])


def to_forest(edges: DataFrame) -> DataFrame:
    """Shrink each partition's ``(u, v)`` edges to a spanning forest, without a shuffle."""
    return edges.select(F.col("u").cast("long"), F.col("v").cast("long")).mapInArrow(
        local_forest, EDGE_SCHEMA)


def with_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``m``, the smallest ``b`` of each ``a``.

    The minimum is combined before the shuffle and joined back, so the rows of
    a vertex with very many neighbours need not meet in one task.
    """
    smallest = pairs.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("m"))
    return pairs.join(smallest, pairs["a"] == smallest["_a"]).select("a", "b", "m")


def large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the vertex's smallest neighbour (or itself)."""
    both = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("a"), F.col("v").alias("b")),
        F.struct(F.col("v").alias("a"), F.col("u").alias("b")),
    )).alias("e")).select("e.*")
    return (with_smallest(both).where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("u"), F.least("a", "m").alias("v")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("a"), F.least("u", "v").alias("b"))
    out = with_smallest(oriented).select(F.explode(F.array(
        F.struct(F.col("b").alias("u"), F.col("m").alias("v")),
        F.struct(F.col("a").alias("u"), F.col("m").alias("v")),
    )).alias("e")).select("e.*")
    return out.where(F.col("u") != F.col("v")).distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """True when every edge ``(child, parent)`` has ``child > parent``, each child one
    parent, and no parent is itself a child: the fixpoint of the rounds."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("x"), F.lit(1).alias("child"), F.lit(0).alias("par")),
        F.struct(F.col("v").alias("x"), F.lit(0).alias("child"), F.lit(1).alias("par")),
    )).alias("e")).select("e.*")
    bad = (ends.groupBy("x").agg(F.sum("child").alias("nc"), F.max("par").alias("isp"))
           .where((F.col("nc") > 1) | ((F.col("nc") >= 1) & (F.col("isp") == 1))))
    wrong_way = edges.where(F.col("u") <= F.col("v")).select(F.col("u").alias("x"))
    return bad.select("x").unionByName(wrong_way).limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, *, id_col: str = "id",
                         src: str = "src", dst: str = "dst", state: RunState | None = None,
                         max_rounds: int = DEFAULT_MAX_ROUNDS, forest: bool = True) -> DataFrame:
    """``(id, component)`` for every vertex; a component is named after its smallest id.

    ``vertices`` holds ``id_col``; ``edges`` hold ``src`` and ``dst``, both
    vertex ids, in any orientation, duplicates and self-loops allowed.
    Vertices without edges form their own component. Edge ends that are not
    vertices are treated as vertices too but are not returned.
    """
    spark = vertices.sparkSession
    state = state or RunState.checkpointing(spark)
    start = state.last_round("cc")
    if start is None:
        e = edges.select(F.col(src).cast("long").alias("u"), F.col(dst).cast("long").alias("v"))
        e = e.where(F.col("u") != F.col("v"))
        if forest:
            e = to_forest(e)
        e = state.save_round("cc", 0, e.distinct())
        rnd = 0
    else:
        rnd, e = start
    converged = state.is_done("cc") or is_star_forest(e)
    if converged:
        state.mark_done("cc")
    while not converged:
        if rnd >= max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        rnd += 1
        e = state.save_round("cc", rnd, small_star(large_star(e)))
        state.drop_round("cc", rnd - 1)
        converged = is_star_forest(e)
        if converged:
            state.mark_done("cc")
    labels = e.select(F.col("u").alias("_cid"), F.col("v").alias("component"))
    v = vertices.select(F.col(id_col).cast("long").alias(id_col)).distinct()
    return (v.join(labels, v[id_col] == labels["_cid"], "left")
            .select(F.col(id_col), F.coalesce(F.col("component"), F.col(id_col)).alias("component")))
