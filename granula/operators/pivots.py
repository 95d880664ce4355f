"""Distance joins by pivots, for vectors of any width.

A bounded number of points serve as pivots, and every point belongs to the cell of its nearest pivot. Another
point only needs to visit the cells that can hold something within its reach. Two bounds decide that: the cell's
radius, by the triangle inequality, and the plane halfway between two pivots, which a cell never crosses. Unlike a grid over a few
coordinates, this also separates points that differ in many coordinates by a little, such as encoded categories.

Cells are cut into blocks of a fixed size. A task holds one block at a time and measures its visitors in portions
as they stream past, so its memory doesn't depend on how crowded a cell is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granula.operators.moments import vectors_of
from granula.operators.state import materialize

#: One pivot for so many points, but no more than so many pivots.
POINTS_PER_PIVOT = 200
MOST_PIVOTS = 4096
#: Points in a block, and visitors measured against it at a time.
BLOCK_ROWS = 2048
_VISITORS = 256
#: Bounds are loosened by this share of the lengths involved, so that rounding never hides a pair.
_SLACK = 1e-9


def distances_within(a: np.ndarray, b: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(i, j, distance)`` for every row ``i`` of ``a`` and ``j`` of ``b`` closer than ``reach[i]``.

    The distance adds the squared differences from the first coordinate to the last, in double, so it equals
    that of :func:`granula.operators.neighbors.epsilon_join`.
    """
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)
    far = squares * (1 - _SLACK) - 2 * (a @ b.T) > (reach * reach)[:, None]
    i, j = np.nonzero(~far)
    total = np.zeros(len(i))
    for k in range(a.shape[1]):
        gap = a[i, k] - b[j, k]
        total += gap * gap
    distance = np.sqrt(total)
    near = distance < reach[i]
    return i[near], j[near], distance[near]


#: Columns of a result from visitors, the block's points, and the pairs ``(i, j, distance)`` between them.
Emit = Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], dict]


def measure_blocks(homes: DataFrame, visitors: DataFrame, dim: int, emit: Emit, schema: str | T.StructType) -> DataFrame:
    """Measure visitors against the points of the blocks they visit.

    Both frames have ``cell, block, v`` and the columns that ``emit`` reads; visitors also have ``reach``. A block must fit in memory.
    """
    keys = ["cell", "block"]
    both = homes.withColumn("reach", F.lit(None).cast("double")).unionByName(visitors, allowMissingColumns=True)
    both = both.withColumn("_visits", F.col("reach").isNotNull())
    parts = max(int(both.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * both.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block, points = None, [], None
        for batch in batches:
            marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (*keys, "_visits")])
            cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                cell, number, visits = marks[:, start].tolist()
                if at != (cell, number):
                    at, block, points = (cell, number), [], None
                if not visits:
                    block.append(batch.slice(start, end - start))
                    continue
                if not block:
                    continue
                if points is None:
                    block = [pa.Table.from_batches(block).combine_chunks().to_batches()[0]]
                    points = vectors_of(block[0].column("v"), dim)
                for first in range(start, end, _VISITORS):
                    own = batch.slice(first, min(_VISITORS, end - first))
                    found = distances_within(vectors_of(own.column("v"), dim), points, own.column("reach").to_numpy(zero_copy_only=False))
                    if len(found[0]):
                        yield pa.RecordBatch.from_pydict(emit(own, block[0], *found))

    return both.repartition(parts, *keys).sortWithinPartitions(*keys, "_visits").mapInArrow(run, schema)


@dataclass(frozen=True)
class Cells:
    """Pivots with the number of points and the largest distance to the pivot in each cell (-inf without points)."""

    pivots: np.ndarray
    rows: np.ndarray
    radii: np.ndarray

    def gaps(self, x: np.ndarray) -> np.ndarray:
        """Distances to every pivot."""
        squares = (x * x).sum(1)[:, None] + (self.pivots * self.pivots).sum(1) - 2 * x @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def least(self, x: np.ndarray, gaps: np.ndarray, home: np.ndarray) -> np.ndarray:
        """A distance that nothing in each cell falls short of, for points of the cells ``home``; NaN where lengths are too large to tell."""
        between = np.maximum(self.gaps(self.pivots[home]), 1e-300)
        nearest = gaps[np.arange(len(gaps)), home][:, None]
        plane = np.where(np.arange(len(self.pivots)) == home[:, None], 0, (gaps - nearest) * (gaps + nearest) / (2 * between))
        size = gaps + nearest + np.sqrt((x * x).sum(1))[:, None]
        return np.fmax(gaps - self.radii, plane) - 1e-6 * size

    def reach_of(self, gaps: np.ndarray, rows: int) -> np.ndarray:
        """A distance within which each point surely has ``rows`` others or itself; infinite if there are fewer."""
        most = np.where(self.rows > 0, gaps + self.radii, np.inf)
        order = np.argsort(most, axis=1)
        enough = np.cumsum(self.rows[order], axis=1) >= rows
        first = np.take_along_axis(order, enough.argmax(1)[:, None], 1)
        return np.where(enough.any(1), np.take_along_axis(most, first, 1)[:, 0] * (1 + 1e-6) + 1e-9, np.inf)


def place_points(points: DataFrame, dim: int, *, weight: str | None = None, per_pivot: int = POINTS_PER_PIVOT,
                 most_pivots: int = MOST_PIVOTS) -> tuple[Cells, DataFrame]:
    """Pivots for ``points`` (``id, v`` and any other columns), and the points with their ``cell``, written once.

    ``weight`` names a column that says for how many points a row stands. There is a pivot for each ``per_pivot`` points, up to ``most_pivots``.
    """
    points = materialize(points, "join-points")
    count = points.count()
    most = max(1, min(most_pivots, count // per_pivot))
    chosen = points.orderBy(F.xxhash64("id"), "id").limit(most).select("v").toPandas()["v"]
    pivots = np.unique(np.stack(chosen).astype(float), axis=0) if count else np.zeros((1, dim))
    shared = points.sparkSession.sparkContext.broadcast(Cells(pivots, np.zeros(0), np.zeros(0)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _VISITORS):
                own = batch.slice(start, _VISITORS)
                gaps = shared.value.gaps(vectors_of(own.column("v"), dim))
                yield own.append_column("cell", pa.array(gaps.argmin(1))).append_column("gap", pa.array(gaps.min(1)))

    schema = T.StructType([*points.schema.fields, T.StructField("cell", T.LongType()), T.StructField("gap", T.DoubleType())])
    placed = materialize(points.mapInArrow(assign, schema), "placed-points")
    stats = placed.groupBy("cell").agg(F.sum(weight or F.lit(1)).alias("rows"), F.max("gap").alias("radius")).toPandas()
    rows, radii = np.zeros(len(pivots), np.int64), np.full(len(pivots), -np.inf)
    rows[stats["cell"]], radii[stats["cell"]] = stats["rows"], stats["radius"]
    return Cells(pivots, rows, radii), placed.drop("gap")


def _in_blocks(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The points with their block, and the number of blocks of each cell."""
    blocks = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("long").alias("blocks"))
    blocks = F.broadcast(blocks)  # at most MOST_PIVOTS rows
    return placed.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks"), blocks


def visits(points: DataFrame, cells: Cells, dim: int, choose: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """One row for each point and cell that it visits, the cell in ``cell``.

    ``points`` have ``v`` and ``reach``, and their own ``cell`` if they were placed. ``choose(near, home, cells)`` says which visits to make,
    from the cells within reach, each point's own cell and the numbers of all cells.
    """
    shared = points.sparkSession.sparkContext.broadcast(cells)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(len(cells.pivots))
        for batch in batches:
            for start in range(0, batch.num_rows, _VISITORS):
                own = batch.slice(start, _VISITORS)
                x = vectors_of(own.column("v"), dim)
                gaps = shared.value.gaps(x)
                # Of equally near pivots, rounding may choose another one than when the point was placed.
                home = own.column("cell").to_numpy() if placed else gaps.argmin(1)
                far = shared.value.least(x, gaps, home) >= own.column("reach").to_numpy(zero_copy_only=False)[:, None]
                i, j = np.nonzero(choose(~far & (shared.value.rows > 0), home[:, None], numbers))
                yield own.select(names).take(pa.array(i)).append_column("cell", pa.array(j))

    placed = "cell" in points.columns
    fields = [f for f in points.schema.fields if f.name != "cell"]
    names = [f.name for f in fields]
    return points.mapInArrow(spread, T.StructType([*fields, T.StructField("cell", T.LongType())]))


def _to_blocks(visitors: DataFrame, blocks: DataFrame) -> DataFrame:
    return visitors.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")


def pivot_join(points: DataFrame, eps: float, *, dim: int, id_col: str = "id", vec_col: str = "features",
               carry: Sequence[str] = ()) -> DataFrame:
    """Every unordered pair of distinct points strictly closer than ``eps``, like :func:`granula.operators.neighbors.epsilon_join`.

    ``src`` (the smaller id), ``dst``, ``distance`` and ``src_<c>``, ``dst_<c>`` for each carried column. Ids are unique.
    """
    base = points.select(F.col(id_col).alias("id"), F.col(vec_col).alias("v"), *carry)
    cells, placed = place_points(base, dim)
    homes, blocks = _in_blocks(placed)
    # Of two cells, the points of the later one visit the earlier. Within a cell all visit each other.
    visitors = visits(placed.withColumns({"reach": F.lit(float(eps)), "home": F.col("cell")}), cells, dim,
                      lambda near, home, cell: near & (cell < home) | (cell == home))

    def emit(guests: pa.RecordBatch, block: pa.RecordBatch, i: np.ndarray, j: np.ndarray, distance: np.ndarray) -> dict:
        column = lambda batch, name: batch.column(name).to_numpy(zero_copy_only=False)
        once = (column(guests, "home") != column(guests, "cell"))[i] | (column(guests, "id")[i] < column(block, "id")[j])
        i, j, distance = i[once], j[once], distance[once]
        forward = column(guests, "id")[i] < column(block, "id")[j]
        out = {"distance": distance}
        for name in ("id", *carry):
            a, b = column(guests, name)[i], column(block, name)[j]
            first, second = ("src", "dst") if name == "id" else (f"src_{name}", f"dst_{name}")
            out[first], out[second] = np.where(forward, a, b), np.where(forward, b, a)
        return out

    kinds = {f.name: f.dataType.simpleString() for f in base.schema.fields}
    columns = "".join(f", `{end}_{c}` {kinds[c]}" for c in carry for end in ("src", "dst"))
    return measure_blocks(homes, _to_blocks(visitors, blocks), dim, emit, "distance double, src long, dst long" + columns).select(
        "src", "dst", "distance", *[f"{end}_{c}" for c in carry for end in ("src", "dst")])


def nearest_within(queries: DataFrame, points: DataFrame, eps: float, *, dim: int, id_col: str = "id",
                   vec_col: str = "features") -> DataFrame:
    """For each row of ``queries`` with a point closer than ``eps``: ``id``, ``nearest`` (the point's id, the smaller of equally
    near ones) and ``distance``. Ids are unique in each frame; the two frames needn't share a space of ids."""
    base = lambda df: df.select(F.col(id_col).alias("id"), F.col(vec_col).alias("v"))
    cells, placed = place_points(base(points), dim)
    homes, blocks = _in_blocks(placed)
    visitors = visits(base(queries).withColumn("reach", F.lit(float(eps))), cells, dim, lambda near, home, cell: near)

    def emit(guests: pa.RecordBatch, block: pa.RecordBatch, i: np.ndarray, j: np.ndarray, distance: np.ndarray) -> dict:
        other = block.column("id").to_numpy()[j]
        order = np.lexsort((other, distance, i))
        first = order[np.append(True, np.diff(i[order]) > 0)]
        return {"id": guests.column("id").to_numpy()[i[first]], "nearest": other[first], "distance": distance[first]}

    found = measure_blocks(homes, _to_blocks(visitors, blocks), dim, emit, "id long, nearest long, distance double")
    best = found.groupBy("id").agg(F.min(F.struct("distance", "nearest")).alias("best"))
    return best.select("id", "best.nearest", "best.distance")


def kth_distances(points: DataFrame, k: int, *, dim: int, id_col: str = "id", vec_col: str = "features") -> DataFrame:
    """``id, k_distance``: each point's distance to its ``k``-th nearest other point, null if there are fewer than ``k``.

    Ids are unique. Points with equal coordinates are at distance 0 of each other and are searched for once. Each point first looks
    in its own cell; only then do those visit other cells that may still have a nearer point there, so remote points
    search widely and the others don't.
    """
    base = points.select(F.col(id_col).alias("id"), F.col(vec_col).alias("v"))
    cells, placed = place_points(base.groupBy("v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")), dim, weight="weight")
    homes, blocks = _in_blocks(placed)
    shared = placed.sparkSession.sparkContext.broadcast(cells)

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _VISITORS):
                own = batch.slice(start, _VISITORS)
                reach = shared.value.reach_of(shared.value.gaps(vectors_of(own.column("v"), dim)), k + 1)
                yield own.append_column("reach", pa.array(reach))

    def emit(guests: pa.RecordBatch, block: pa.RecordBatch, i: np.ndarray, j: np.ndarray, distance: np.ndarray) -> dict:
        order = np.lexsort((distance, i))
        begin = np.searchsorted(i[order], i[order])
        order = order[np.arange(len(order)) - begin <= k]
        return {"id": guests.column("id").to_numpy()[i[order]], "distance": distance[order],
                "weight": block.column("weight").to_numpy()[j[order]]}

    def search(guests: DataFrame, choose: Callable) -> DataFrame:
        return measure_blocks(homes, _to_blocks(visits(guests, cells, dim, choose), blocks), dim, emit, "id long, distance double, weight long")

    def kth(found: DataFrame) -> DataFrame:
        start = F.struct(F.lit(0).cast("long").alias("rows"), F.lit(None).cast("double").alias("distance"))
        step = lambda a, x: F.when(a["rows"] > k, a).otherwise(F.struct((a["rows"] + x["weight"]).alias("rows"), x["distance"].alias("distance")))
        last = F.aggregate(F.sort_array(F.collect_list(F.struct("distance", "weight"))), start, step)
        return found.groupBy("id").agg(last.alias("last")).select("id", F.when(F.col("last.rows") > k, F.col("last.distance")).alias("k_distance"))

    start = materialize(placed.mapInArrow(bounded, T.StructType([*placed.schema.fields, T.StructField("reach", T.DoubleType())])), "reach")
    at_home = materialize(search(start, lambda near, home, cell: cell == home), "own-cell")
    closer = start.join(kth(at_home), "id", "left").withColumn("reach", F.coalesce("k_distance", "reach")).drop("k_distance")
    elsewhere = search(closer, lambda near, home, cell: near & (cell != home))
    result = placed.select("id", "v").join(kth(at_home.unionByName(elsewhere)), "id", "left").select("v", "k_distance")
    return base.join(result, "v").select("id", "k_distance")
