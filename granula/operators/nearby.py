"""Neighbour counts and links between near points, without a table of pairs.

Each point is at home in the cell of its nearest pivot (:mod:`granula.operators.pivots`) and visits those earlier cells that may hold
something within the radius, so every pair of neighbours meets in one cell. There, both sides are put into small blocks of near points. Boxes around the blocks decide most pairs at once: too far apart, or neighbours altogether. Only
the others are measured. What leaves a task is a few numbers or links per point, however many neighbours it has.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granula.operators.graph import ForestBuilder, forest_of
from granula.operators.moments import vectors_of
from granula.operators.neighbors import join_partitions
from granula.operators.pivots import Cells, place_points, visits
from granula.operators.state import materialize

#: Points of a cell that a task holds at a time; visitors stream past them.
HOME_ROWS = 20_000
#: Points in a block, and blocks measured at a time.
_BLOCK_ROWS, _BLOCKS = 128, 16
#: Points for each cell, and most cells. Each point is compared with all pivots, and small cells have more visitors.
_CELL_ROWS, _MOST_CELLS = 1_000, 1_024
#: Bounds are loosened by this share of the lengths involved, so that rounding never decides about a pair. Products in single precision
#: need the second one for each coordinate.
_SLACK, _SINGLE_SLACK = 1e-12, 2.0 ** -22
#: Blocks are cut along one coordinate after the other until they are this many radii wide there.
_BLOCK_WIDTH = 2.0

HOME, RESIDENT, VISITOR = 0, 1, 2


class Blocks:
    """Points dealt into blocks of near ones, each with the box around it."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, eps: float):
        blocks, parts = [], [np.arange(len(x))] if len(x) else []
        while parts:
            part = parts.pop()
            if len(part) <= _BLOCK_ROWS:
                blocks.append(part)
                continue
            own = x[part]
            widths = own.max(0) - own.min(0)
            # Scattered points are cut narrow along few coordinates: a single cut along each would leave no block out of another's reach.
            wide = widths > _BLOCK_WIDTH * eps
            order = np.argpartition(own[:, wide.argmax() if wide.any() else widths.argmax()], len(part) // 2)
            parts += [part[order[len(part) // 2:]], part[order[:len(part) // 2]]]
        order = np.concatenate(blocks) if blocks else np.zeros(0, np.int64)
        self.order, self.ids, self.x = order, ids[order], x[order]
        self.ends = np.cumsum([0, *map(len, blocks)])
        self.squares = (self.x * self.x).sum(1)
        if blocks:
            self.low, self.high = (f.reduceat(self.x, self.ends[:-1]) for f in (np.minimum, np.maximum))
            self.factors = {}

    def __len__(self) -> int:
        return len(self.ids)

    def _factors(self, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """The product of one side's first matrix and the other's second one are the squared distances."""
        if kind not in self.factors:
            one = np.ones(len(self))
            with np.errstate(over="ignore"):
                self.factors[kind] = (np.column_stack([-2 * self.x, self.squares, one]).astype(kind),
                                      np.column_stack([self.x, one, self.squares]).astype(kind))
        return self.factors[kind]

    def _close(self, rows: slice, others: Blocks, columns: np.ndarray, eps: float) -> np.ndarray:
        """Which of the points in ``rows`` and the others' ``columns`` are closer than ``eps``.

        Where the fast product may be wrong by rounding, the squared differences are added from the first coordinate to the last.
        """
        lengths = self.squares[rows].max() + others.squares[columns].max() + eps * eps
        # Single precision is faster, and decides nearly all pairs unless the radius is small for these lengths.
        single = _SINGLE_SLACK * (self.x.shape[1] + 4)
        kind, slack = (np.float32, single) if single * lengths < eps * eps / 16 else (np.float64, _SLACK)
        room = slack * lengths
        if math.isfinite(room):
            squares = self._factors(kind)[0][rows] @ others._factors(kind)[1][columns].T
            near, maybe = squares < kind(eps * eps - room), squares <= kind(eps * eps + room)
        else:
            near, maybe = (np.full((rows.stop - rows.start, len(columns)), x) for x in (False, True))
        if np.count_nonzero(near) != np.count_nonzero(maybe):
            i, j = np.divmod(np.flatnonzero(near != maybe), len(columns))
            gaps = self.x[rows][i] - others.x[columns[j]]
            total = np.zeros(len(i))
            for k in range(gaps.shape[1]):
                total += gaps[:, k] * gaps[:, k]
            near[i, j] = np.sqrt(total) < eps
        return near

    def meet(self, others: Blocks, eps: float, known: Callable[[slice, np.ndarray], bool] | None = None
             ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """``(rows, columns, near)``: for points of this side and the others', which are closer than ``eps``. Left out are far ones,
        and those of which ``known(rows, columns)`` says so."""
        if not len(self) or not len(others):
            return
        for b in range(len(self.ends) - 1):
            rows = slice(self.ends[b], self.ends[b + 1])
            gap = np.maximum(np.maximum(others.low - self.high[b], self.low[b] - others.high), 0)
            span = np.maximum(others.high - self.low[b], self.high[b] - others.low)
            span = np.sqrt((span * span).sum(1))
            sure = span * (1 + _SLACK) < eps
            maybe = np.flatnonzero((np.sqrt((gap * gap).sum(1)) * (1 - _SLACK) < eps) & ~sure)
            # The most promising blocks come first, so that the others may be known by then.
            for certain, chosen in ((True, np.flatnonzero(sure)), (False, maybe[np.argsort(span[maybe], kind="stable")])):
                first = _BLOCKS if known is None else 2
                for part in np.split(chosen, range(first, len(chosen), _BLOCKS)) if len(chosen) else ():
                    columns = np.concatenate([np.arange(others.ends[c], others.ends[c + 1]) for c in part])
                    if known is None or not known(rows, columns):
                        yield rows, columns, (np.ones((rows.stop - rows.start, len(columns)), bool) if certain
                                              else self._close(rows, others, columns, eps))


def _in_rows(marks: np.ndarray) -> np.ndarray:
    return np.array([np.count_nonzero(row) for row in marks])


def _in_columns(marks: np.ndarray) -> np.ndarray:
    return np.add.reduce(marks.view(np.uint8), axis=0, dtype=np.uint8)  # at most _BLOCK_ROWS each


class _Counting:
    """Neighbours of the points in one cell and of its visitors."""

    def __init__(self, homes: pa.RecordBatch, dim: int, radii: Sequence[float]):
        self.radii = radii
        self.homes = Blocks(homes.column("id").to_numpy(), vectors_of(homes.column("v"), dim), radii[0])
        self.counts = np.zeros((2 * len(radii), len(homes)), np.int64)

    def _rows(self, ids: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = counts[0] > 0  # the first radius is the largest
        yield pa.RecordBatch.from_pydict({"id": ids[found]} | {f"c{i}": c[found] for i, c in enumerate(counts)})

    def visit(self, guests: pa.RecordBatch, x: np.ndarray, resident: bool) -> Iterator[pa.RecordBatch]:
        guests = Blocks(guests.column("id").to_numpy(), x, self.radii[0])
        counts = np.zeros((len(self.counts), len(guests)), np.int64)
        for i, eps in enumerate(self.radii):
            for rows, columns, near in guests.meet(self.homes, eps):
                found = np.count_nonzero(near)
                if not found:
                    continue
                if found * 16 < near.size:
                    a, b = np.divmod(np.flatnonzero(near), len(columns))
                    forward = guests.ids[rows][a] < self.homes.ids[columns[b]]
                    of_guests = [np.bincount(at, minlength=len(near)) for at in (a, a[forward])]
                    of_homes = [np.bincount(at, minlength=len(columns)) for at in (b, b[~forward])]
                else:
                    forward = near & (guests.ids[rows, None] < self.homes.ids[columns])
                    of_guests = [_in_rows(near), _in_rows(forward)]
                    of_homes = [_in_columns(near), _in_columns(near) - _in_columns(forward)]
                counts[2 * i:2 * i + 2, rows] += of_guests
                # The cell's own points all come by, so each of them counts only its own neighbours.
                if not resident:
                    self.counts[2 * i:2 * i + 2, columns] += np.array(of_homes, np.int64)
        yield from self._rows(guests.ids, counts)

    def leave(self) -> Iterator[pa.RecordBatch]:
        yield from self._rows(self.homes.ids, self.counts)


class _Reaching:
    """Neighbours of the visitors of one cell, counted until there are ``enough``, with a larger id if ``forward``."""

    def __init__(self, homes: pa.RecordBatch, dim: int, eps: float, enough: int, forward: bool):
        self.homes = Blocks(homes.column("id").to_numpy(), vectors_of(homes.column("v"), dim), eps)
        self.eps, self.enough, self.forward = eps, enough, forward

    def visit(self, guests: pa.RecordBatch, x: np.ndarray, resident: bool) -> Iterator[pa.RecordBatch]:
        # Among its own cell's points, a point meets itself.
        enough = self.enough + (resident and not self.forward)
        ids, counts = self._count(guests.column("id").to_numpy(), x, 0)
        # Most have enough beside them. The others are searched for again, now without those.
        few = counts[int(self.forward)] < enough
        yield pa.RecordBatch.from_pydict({"id": ids[~few], "n": counts[0, ~few], "f": counts[1, ~few]})
        few = np.isin(guests.column("id").to_numpy(), ids[few])
        ids, counts = self._count(guests.column("id").to_numpy()[few], x[few], enough)
        yield pa.RecordBatch.from_pydict({"id": ids, "n": counts[0], "f": counts[1]})

    def _count(self, ids: np.ndarray, x: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Neighbours of each point, until all of its block have ``enough``; at 0, only those in the nearest blocks."""
        guests = Blocks(ids, x, self.eps)
        counts, met = np.zeros((2, len(guests)), np.int64), np.zeros(len(guests), bool)
        for rows, columns, near in guests.meet(self.homes, self.eps, lambda rows, columns: met[rows.start] and counts[int(self.forward), rows].min() >= enough):
            met[rows] = True
            counts[0, rows] += _in_rows(near)
            counts[1, rows] += _in_rows(near & (guests.ids[rows, None] < self.homes.ids[columns]))
        return guests.ids, counts

    def leave(self) -> Iterator[pa.RecordBatch]:
        yield from ()


class _Linking:
    """Links between core points of one cell and its visitors, as few as keep them connected, and all pairs of a core point
    and another one."""

    def __init__(self, homes: pa.RecordBatch, dim: int, settings: Sequence[float], forward: bool, forests: list[ForestBuilder]):
        self.settings, self.forward, self.forests = settings, forward, forests
        ids, x, bits = homes.column("id").to_numpy(), vectors_of(homes.column("v"), dim), homes.column("cores").to_numpy()
        self.homes = [self._sides(ids, x, bits, k) for k in range(len(settings))]
        # The group of each core point, named after one of its members.
        self.groups = [np.arange(len(cores)) for cores, _ in self.homes]

    def _sides(self, ids: np.ndarray, x: np.ndarray, bits: np.ndarray, k: int) -> tuple[Blocks, Blocks]:
        core = bits >> k & 1 == 1
        return Blocks(ids[core], x[core], self.settings[k]), Blocks(ids[~core], x[~core], self.settings[k])

    def _join(self, guests: Blocks, k: int) -> None:
        """Link each visiting core point to the groups that it touches, which become one."""
        own = self._touch(guests, k, np.full(len(guests), -1), True)
        # Points that touch a group beside them needn't be measured against the rest of it, so they are kept apart from the others.
        for side in (own >= 0, own < 0):
            part = Blocks(guests.ids[side], guests.x[side], self.settings[k])
            found = self._touch(part, k, own[side][part.order], False)
            linked = found >= 0
            self.forests[k].add(part.ids[linked], self.homes[k][0].ids[found[linked]])

    def _touch(self, guests: Blocks, k: int, own: np.ndarray, once: bool) -> np.ndarray:
        """The group of each visiting core point (-1: none), given those known so far. With ``once``, only the nearest blocks are looked at."""
        homes, count = self.homes[k][0], len(self.homes[k][0])
        own, met = np.where(own >= 0, self.groups[k][own], -1) if count else own, np.zeros(len(guests), bool)

        def known(rows: slice, columns: np.ndarray) -> bool:
            if once and met[rows.start]:
                return True
            groups = self.groups[k][columns]
            return own[rows.start] == groups[0] and (own[rows] == groups[0]).all() and (groups == groups[0]).all()

        for rows, columns, near in guests.meet(homes, self.settings[k], known):
            met[rows] = True
            groups, at = np.unique(self.groups[k][columns], return_inverse=True)
            if len(groups) == 1:
                i = np.flatnonzero(near.any(1))
                touched = groups[np.zeros(len(i), np.int64)]
            else:
                order = np.argsort(at, kind="stable")
                i, j = np.nonzero(np.logical_or.reduceat(near[:, order], np.searchsorted(at[order], np.arange(len(groups))), axis=1))
                touched = groups[j]
            if not len(i):
                continue
            before = np.flatnonzero(own[rows] >= 0)
            member, group = forest_of(np.concatenate([own[rows][before], touched]), np.concatenate([before, i]) + count)
            merged = np.arange(count + rows.stop - rows.start)
            merged[member] = group
            self.groups[k] = merged[self.groups[k]]
            linked = own >= 0
            own[linked] = merged[own[linked]]
            own[rows] = np.where(merged[count:] < count, merged[count:], -1)
        return own

    def _borders(self, k: int, others: Blocks, cores: Blocks) -> Iterator[pa.RecordBatch]:
        for rows, columns, near in others.meet(cores, self.settings[k]):
            if self.forward:
                near &= cores.ids[columns] < others.ids[rows, None]
            i, j = np.nonzero(near)
            if len(i):
                yield link_rows(k, 1, others.ids[rows][i], cores.ids[columns[j]])

    def visit(self, guests: pa.RecordBatch, x: np.ndarray, resident: bool) -> Iterator[pa.RecordBatch]:
        for k in range(len(self.settings)):
            cores, others = self._sides(guests.column("id").to_numpy(), x, guests.column("cores").to_numpy(), k)
            self._join(cores, k)
            yield from self._borders(k, others, self.homes[k][0])
            if not resident:
                yield from self._borders(k, self.homes[k][1], cores)

    def leave(self) -> Iterator[pa.RecordBatch]:
        for (cores, _), groups, forest in zip(self.homes, self.groups, self.forests):
            forest.add(cores.ids, cores.ids[groups])
        yield from ()


def link_rows(setting: int, kind: int, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"setting": pa.array(np.full(len(a), setting, np.int32)), "kind": pa.array(np.full(len(a), kind, np.int8)),
                                       "a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _cells(points: DataFrame, eps: float, dim: int, home_rows: int) -> tuple[DataFrame, list[str]]:
    """``points`` (``id, v`` and others) at home and as visitors, grouped and ordered by cell, and the columns that name a cell."""
    cells, placed = place_points(points, dim, per_pivot=_CELL_ROWS, most_pivots=_MOST_CELLS)
    visitors = visits(placed.withColumns({"reach": F.lit(float(eps)), "_home": F.col("cell")}), cells, dim,
                      lambda near, home, cell: near & (cell < home) | (cell == home))
    part = F.when(F.col("cell") == F.col("_home"), RESIDENT).otherwise(VISITOR)
    return _meeting(placed, visitors.withColumn("_part", part).drop("reach", "_home"), cells, home_rows)


def _meeting(placed: DataFrame, visitors: DataFrame, cells: Cells, home_rows: int) -> tuple[DataFrame, list[str]]:
    """``placed`` points at home and ``visitors`` with their ``_part``, as :func:`_cells` returns them."""
    # Cells with too many points for one task.
    spark, full = placed.sparkSession, [(i, -(-n // home_rows)) for i, n in enumerate(cells.rows.tolist()) if n > home_rows]
    full = F.broadcast(spark.createDataFrame(full, "cell long, _blocks long"))
    blocks = F.coalesce("_blocks", F.lit(1).cast("long"))
    homes = placed.join(full, "cell", "left").withColumns({"_part": F.lit(HOME), "_block": F.pmod(F.xxhash64("id"), blocks)})
    visitors = visitors.join(full, "cell", "left").withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    keys = ["cell", "_block"]
    both = homes.unionByName(visitors).drop("_blocks")
    return both.repartition(join_partitions(spark), *keys).sortWithinPartitions(*keys, "_part"), keys


def _walk(batches: Iterator[pa.RecordBatch], keys: Sequence[str], dim: int, enter: Callable) -> Iterator[pa.RecordBatch]:
    """Let the visitors of each cell pass its points, held by what ``enter`` makes of them."""
    at, homes, cell = None, [], None
    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in (*keys, "_part")])
        cuts = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if start == end:
                continue
            *place, part = marks[:, start].tolist()
            if place != at:
                if cell is not None:
                    yield from cell.leave()
                at, homes, cell = place, [], None
            rows = batch.slice(start, end - start)
            if part == HOME:
                homes.append(rows)
            elif homes:
                if cell is None:
                    cell = enter(pa.Table.from_batches(homes).combine_chunks().to_batches()[0])
                yield from cell.visit(rows, vectors_of(rows.column("v"), dim), part == RESIDENT)
    if cell is not None:
        yield from cell.leave()


def count_neighbors(points: DataFrame, radii: Sequence[float], *, dim: int, home_rows: int | None = None) -> DataFrame:
    """``id`` and, for radius ``radii[i]``, ``n_<i>`` other points that are closer and ``f_<i>`` of them with a larger id.

    ``points`` have unique ``id`` and finite ``features``. Every point has a row.
    """
    order = sorted(range(len(radii)), key=lambda i: -radii[i])
    sizes = [float(radii[i]) for i in order]
    cells, keys = _cells(points.select("id", F.col("features").alias("v")), sizes[0], dim, home_rows or HOME_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _walk(batches, keys, dim, lambda homes: _Counting(homes, dim, sizes))

    names = [f"{c}_{i}" for i in order for c in "nf"]
    found = cells.mapInArrow(run, "id long" + "".join(f", c{i} long" for i in range(len(names))))
    # Each point also met itself.
    return found.groupBy("id").agg(*[(F.sum(f"c{i}") - (1 if name[0] == "n" else 0)).alias(name) for i, name in enumerate(names)])


def count_until(points: DataFrame, eps: float, enough: int, *, dim: int, forward: bool = False, home_rows: int | None = None) -> DataFrame:
    """``id, n_0, f_0`` like :func:`count_neighbors`, but a point with ``enough`` neighbours may have more than are counted.

    With ``forward``, it takes ``enough`` neighbours with a larger id. Most points find them in their own cell; only the others search further.
    """
    cells, placed = place_points(points.select("id", F.col("features").alias("v")), dim, per_pivot=_CELL_ROWS, most_pivots=_MOST_CELLS)

    def search(visitors: DataFrame, part: int) -> DataFrame:
        both, keys = _meeting(placed, visitors.withColumn("_part", F.lit(part)), cells, home_rows or HOME_ROWS)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _walk(batches, keys, dim, lambda homes: _Reaching(homes, dim, float(eps), enough, forward))

        return both.mapInArrow(run, "id long, n long, f long")

    def total(found: DataFrame) -> DataFrame:
        return found.groupBy("id").agg(F.sum("n").alias("n_0"), F.sum("f").alias("f_0"))

    at_home = materialize(total(search(placed, RESIDENT)).withColumn("n_0", F.col("n_0") - 1), "own-cell")
    few = at_home.where(F.col("f_0" if forward else "n_0") < enough).select("id")
    guests = visits(placed.join(few, "id").withColumn("reach", F.lit(float(eps))), cells, dim, lambda near, home, cell: near & (cell != home))
    return total(at_home.toDF("id", "n", "f").unionByName(search(guests.drop("reach"), VISITOR)))


def link_neighbors(points: DataFrame, radii: Sequence[float], *, dim: int, forward: bool = False, home_rows: int | None = None) -> DataFrame:
    """``setting, kind, a, b``: what connects core points for each of ``radii``; bit ``k`` of ``cores`` marks the core points of the ``k``-th.

    Kind 0 links core points, with no more links than connect those that neighbours connect. Kind 1 is every pair of a point ``a`` that isn't a core
    point and a core point ``b`` closer than the radius, with ``forward`` only if ``b`` is the smaller id.
    """
    sizes = [float(r) for r in radii]
    cells, keys = _cells(points.select("id", F.col("features").alias("v"), "cores"), max(sizes), dim, home_rows or HOME_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests = [ForestBuilder() for _ in sizes]
        yield from _walk(batches, keys, dim, lambda homes: _Linking(homes, dim, sizes, forward, forests))
        for k, forest in enumerate(forests):
            yield link_rows(k, 0, *forest.result())

    return cells.mapInArrow(run, "setting int, kind byte, a long, b long")
