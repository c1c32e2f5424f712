"""Exact top-k inner-product search with two cover trees.

Vectors are grouped into cells around centres, and cells are cut into blocks of bounded size. Every
query searches its own cell first, which gives it a kth score. Of the other cells it visits only those
whose centre and radius leave room for a better one. For each pair of blocks a cover tree is built over
either side, and pairs of nodes are visited together: a pair is skipped when its centres and covering
radii prove that no query of the group can improve its worst kth score.

Vectors without any clusters leave nothing to skip: then all pairs are scored, and only the result is
the same.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrearspark.llm.textblocks import extended
from arrearspark.session import checkpoint_dir

SAMPLE_ROWS = 20_000  # about as many rows place the centres, which matter for the speed alone
MOST_CELLS = 256
ROUNDS = 4
DATA_BLOCK = 4096
QUERY_BLOCK = 1024
LEAF = 64
FANOUT = 12


@dataclass
class Node:
    """Points that lie within ``radius`` of ``center``."""

    center: np.ndarray
    norm: float
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Cover points by separated centres, each farthest from those before, until radii halve."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    center = own[0]
    nearest = np.linalg.norm(own - center, axis=1)
    node = Node(center, float(np.linalg.norm(center)), float(nearest.max()), rows)
    if len(rows) <= LEAF or not node.radius:
        return node
    cover = np.zeros(len(rows), dtype=np.int64)
    for child in range(1, FANOUT):
        if nearest.max() <= node.radius / 2:
            break
        distance = np.linalg.norm(own - own[nearest.argmax()], axis=1)
        cover[distance < nearest] = child
        nearest = np.minimum(nearest, distance)
    # Points without clusters are not covered by a few balls of half the size: they stay together.
    if nearest.max() <= node.radius / 2:
        node.children = [cover_tree(points, rows[cover == c]) for c in np.unique(cover)]
    return node


def _upwards(bound: np.ndarray | float) -> np.ndarray | float:
    """A bound with room for the rounding of its sums."""
    return bound + 1e-9 * np.abs(bound) + 1e-6


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each line, ties to smaller ids."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def dual_tree_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray,
                     k: int, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best points other than itself; -inf where there are fewer.

    Points that score below ``least``, a bound for each query, may be left out.
    """
    least = np.full(len(queries), -np.inf) if least is None else least
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)

    def bound(one: Node, other: Node) -> float:
        return (one.center @ other.center + one.norm * other.radius + other.norm * one.radius
                + one.radius * other.radius)

    open_pairs = [(cover_tree(queries), cover_tree(points))]
    while open_pairs:
        one, other = open_pairs.pop()
        most = bound(one, other)
        if _upwards(most) < np.maximum(best[one.rows, -1], least[one.rows]).min():
            continue
        if one.children and (one.radius >= other.radius or not other.children):
            open_pairs += [(child, other) for child in one.children]
        elif other.children:  # the most promising pair is taken first
            open_pairs += sorted(((one, child) for child in other.children), key=lambda p: bound(*p))
        else:
            scores = queries[one.rows] @ points[other.rows].T
            near = np.broadcast_to(ids[other.rows], scores.shape)
            scores[query_ids[one.rows][:, None] == near] = -np.inf
            floor = np.maximum(best[one.rows, -1], least[one.rows])
            good = scores >= floor[:, None]
            rows, columns = one.rows[good.any(axis=1)], good.any(axis=0)
            best_ids[rows], best[rows] = _best(
                np.hstack([best_ids[rows], near[good.any(axis=1)][:, columns]]),
                np.hstack([best[rows], scores[good.any(axis=1)][:, columns]]), k)
    return best_ids, best


@dataclass(frozen=True)
class Cells:
    """Centres of the vectors of one length, with the radius and number of rows of each cell."""

    centers: np.ndarray
    radii: np.ndarray
    rows: np.ndarray

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's cell and its distance from the centre."""
        squares = (self.centers ** 2).sum(axis=1) - 2 * points @ self.centers.T
        cell = squares.argmin(axis=1)
        return cell, np.linalg.norm(points - self.centers[cell], axis=1)

    def promising(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Whether each cell (column) may hold a point that scores ``least`` or more for each query."""
        norms = np.linalg.norm(queries, axis=1)[:, None]
        bounds = queries @ self.centers.T + norms * self.radii
        return (_upwards(bounds) >= least[:, None]) & (self.rows > 0)


def place_centers(points: np.ndarray, count: int) -> np.ndarray:
    """Centres far from one another, moved to the means of their points a few times."""
    centers = points[:1]
    nearest = np.linalg.norm(points - centers[0], axis=1)
    while len(centers) < count and nearest.max() > 0:
        centers = np.vstack([centers, points[nearest.argmax()]])
        nearest = np.minimum(nearest, np.linalg.norm(points - centers[-1], axis=1))
    for _ in range(ROUNDS):
        cell, _ = Cells(centers, *np.zeros((2, len(centers)))).nearest(points)
        centers = np.stack([points[cell == c].mean(axis=0) if (cell == c).any() else centers[c]
                            for c in range(len(centers))])
    return centers


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def into_cells(vectors: DataFrame, rows: int) -> tuple[DataFrame, dict[int, Cells]]:
    """Store the vectors with their ``width``, ``cell`` and ``part`` of the cell; and the cells by width."""
    share = 1_000_000 * SAMPLE_ROWS / max(rows, 1)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).limit(2 * SAMPLE_ROWS)
    by_width: dict[int, list] = {}
    for row in sample.select("vector").collect():
        by_width.setdefault(len(row.vector), []).append(row.vector)
    count = min(MOST_CELLS, max(1, 4 * math.ceil(rows / DATA_BLOCK)))
    centers = {width: place_centers(np.array(points), count) for width, points in by_width.items()}
    shared = vectors.sparkSession.sparkContext.broadcast(centers)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            cell, distance = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                points = _matrix(batch.column("vector").take(pa.array(own)), width)
                around = shared.value.get(int(width), np.zeros((1, width)))
                cell[own], distance[own] = Cells(around, *np.zeros((2, len(around)))).nearest(points)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(distance)],
                                             names=[*batch.schema.names, "cell", "distance"])

    checkpoint_dir(vectors.sparkSession)
    placed = vectors.withColumn("width", F.size("vector"))
    placed = placed.mapInArrow(assign, extended(placed, "cell long, distance double")).checkpoint()
    cells: dict[int, Cells] = {}
    for row in placed.groupBy("width", "cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect():
        around = centers.get(row.width, np.zeros((1, row.width)))
        found = cells.setdefault(row.width, Cells(around, *np.zeros((2, len(around)))))
        found.radii[row.cell], found.rows[row.cell] = row.radius, row.n
    return placed, cells


def cells_to_visit(queries: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """A row of (vec_id, vector, width, least) per ``cell``, other than its own, that a query has to search."""
    shared = queries.sparkSession.sparkContext.broadcast(cells)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths, own = batch.column("width").to_numpy(), batch.column("cell").to_numpy()
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                part = batch.take(pa.array(rows))
                open_cells = shared.value[int(width)].promising(
                    _matrix(part.column("vector"), width), part.column("least").to_numpy())
                open_cells[np.arange(len(rows)), own[rows]] = False
                query, cell = np.nonzero(open_cells)
                found = part.take(pa.array(query))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell) if name == "cell" else found.column(name) for name in batch.schema.names],
                    names=batch.schema.names)

    return queries.mapInArrow(choose, queries.schema)


def _search(queries: DataFrame, data: DataFrame, cells: dict[int, Cells], k: int) -> DataFrame:
    """The k best points that each query finds in each block of the cell given with it."""
    parts = F.create_map(*(F.lit(v) for width, of in cells.items() for cell, n in enumerate(of.rows)
                           for v in (f"{width} {cell}", max(1, math.ceil(n / DATA_BLOCK)))))
    count = parts[F.concat_ws(" ", "width", "cell")].cast("long")

    def packed(table: DataFrame, name: str, columns: list[str], by: Column) -> DataFrame:
        return table.groupBy("width", "cell", by.alias(name)).agg(
            F.collect_list(F.struct(*columns)).alias(f"{name}_rows"))

    in_cell = queries.groupBy("width", "cell").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks"))
    asked = packed(queries.join(in_cell, ["width", "cell"]), "asked", ["vec_id", "vector", "least"],
                   F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    blocks = packed(data, "part", ["vec_id", "vector"], F.pmod(F.xxhash64("vec_id"), count))
    pairs = blocks.join(asked, ["width", "cell", "part"]).select("width", "asked_rows", "part_rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, asking, block in zip(*batch.columns, strict=True):
                asking, block = asking.values, block.values
                query_ids, ids = asking.field("vec_id").to_numpy(), block.field("vec_id").to_numpy()
                least = asking.field("least").to_numpy()
                points = _matrix(block.field("vector"), width.as_py())
                found_ids, scores = dual_tree_search(
                    query_ids, _matrix(asking.field("vector"), width.as_py()), ids, points, k, least)
                found = np.isfinite(scores) & (scores >= least[:, None])
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(query_ids, k)[found.ravel()],
                    "vec_id": found_ids[found], "score": scores[found]})

    return pairs.mapInArrow(search, "query_id long, vec_id long, score double")


def top_k_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The k highest inner products of each query with all other rows of (vec_id, vector).

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and a query
    with fewer candidates has fewer rows. Rows take no part if their id or vector is NULL or a
    component is NULL or not finite, and only vectors of one length are compared. Rows that share an
    id count once, with the least vector. ``vector`` is an array of doubles; sums are exact for whole
    numbers below 2**53.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound).where(
        F.size("vector") > 0).select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query"))
    if not usable.groupBy("vec_id").count().where("count > 1").isEmpty():
        usable = usable.groupBy("vec_id").agg(
            F.min("vector").alias("vector"), F.bool_or("is_query").alias("is_query"))
    placed, cells = into_cells(usable, usable.count())
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def first(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    queries = placed.where("is_query").select("vec_id", "vector", "width", "cell", F.lit(-math.inf).alias("least"))
    if not cells:
        return placed.selectExpr("vec_id query_id", "int(cell) rank", "vec_id", "distance score").limit(0)
    near = first(_search(queries, placed, cells, k)).checkpoint()
    kth = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    others = queries.drop("least").join(kth, "vec_id", "left").fillna(-math.inf, ["least"]).select(queries.columns)
    far = _search(cells_to_visit(others, cells), placed, cells, k)
    return first(near.drop("rank").unionByName(far)).select("query_id", "rank", "vec_id", "score")
