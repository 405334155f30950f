"""Exact top-k inner products by a dual-tree search over cover trees.

Candidates are dealt to cells around sampled points, and neighbouring cells
form regions. The scores of the sampled points give each query a floor under
its k-th best score, so it is sent only to regions with a cell whose radius
allows as much. There both sides are indexed by cover trees: a node holds a
centre, the radius that covers all points below it, and child nodes around
points that lie apart. For a query node (centre q, radius s) and a candidate
node (centre c, radius r) no inner product below them exceeds
``<q, c> + s |c| + r |q| + r s``. The pair is dropped when that is under the
worst k-th best score among the node's queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schemadrift.llm.common import int64s, map_batches, materialize, ship_package

LEAF = 32
TREE = 2048
#: Points sampled as centres of cells, about, and vectors compared with them at once.
CENTRES = 2048
TOGETHER = 2048


class CoverTrees:
    """Cover trees over consecutive runs of at most ``TREE`` points."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float64)
        self.squares = np.einsum("ij,ij->i", self.points, self.points)
        self.centre: list[int] = []
        self.radius: list[float] = []
        self.below: list[np.ndarray] = []  # child nodes, or points of a leaf
        self.leaf: list[bool] = []
        self.roots = np.array([self._grow(np.arange(i, min(i + TREE, len(points)))) for i in range(0, len(points), TREE)], np.int64)
        self.centres = self.points[self.centre]
        self.norms = np.sqrt(self.squares[self.centre])
        self.radii = np.array(self.radius)
        self.leaves = np.array(self.leaf, bool)

    def _distances(self, rows: np.ndarray, to: int) -> np.ndarray:
        squares = self.squares[rows] + self.squares[to] - 2 * self.points[rows] @ self.points[to]
        return np.sqrt(np.maximum(squares, 0))

    def _grow(self, rows: np.ndarray, centre: int | None = None) -> int:
        centre = int(rows[0]) if centre is None else centre
        near = self._distances(rows, centre)
        node, radius = len(self.centre), float(near.max())
        self.centre.append(centre)
        self.radius.append(radius)
        self.below.append(rows)
        self.leaf.append(len(rows) <= LEAF or radius == 0)
        if self.leaf[node]:
            return node
        # Child centres: always the point farthest from all so far, until half
        # the radius covers everything. Points without structure would give
        # one child each; there the children stop at leaf size.
        owner, centres = np.zeros(len(rows), np.int64), [centre]
        while near.max() > radius / 2 and len(centres) < max(2, 2 * len(rows) // LEAF):
            centres.append(int(rows[near.argmax()]))
            d = self._distances(rows, centres[-1])
            closer = d < near
            near[closer], owner[closer] = d[closer], len(centres) - 1
        parts = [(c, rows[owner == i]) for i, c in enumerate(centres)]
        self.below[node] = np.array([self._grow(part, c) for c, part in parts if len(part)], np.int64)
        return node


def search(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
    """Per query the k best ``(scores, ids)``, best first; unused places have id -1 and score -inf.

    Scores under a query's floor may be left out.
    """
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), -1, np.int64)
    asked, trees = CoverTrees(queries), CoverTrees(points)

    def bounds(node: int, among: np.ndarray) -> np.ndarray:
        s, size = asked.radii[node], asked.norms[node]
        top = trees.centres[among] @ asked.centres[node] + s * trees.norms[among] + trees.radii[among] * (size + s)
        return top + 1e-9 * (size + s) * (trees.norms[among] + trees.radii[among]) + 1e-9

    def worst(rows: np.ndarray) -> float:
        return np.maximum(best[rows, -1], floors[rows]).min()

    def score(rows: np.ndarray, found: np.ndarray) -> None:
        new = asked.points[rows] @ trees.points[found].T
        new[query_ids[rows, None] == ids[found][None, :]] = -np.inf
        all_ids = np.concatenate([best_ids[rows], np.broadcast_to(ids[found], new.shape)], axis=1)
        new = np.concatenate([best[rows], new], axis=1)
        order = np.lexsort((all_ids, -new), axis=-1)[:, :k]
        best[rows], best_ids[rows] = np.take_along_axis(new, order, 1), np.take_along_axis(all_ids, order, 1)

    def visit(node: int, among: np.ndarray) -> None:
        if not asked.leaf[node]:
            # Candidate nodes wider than the query node are opened first.
            wide = (trees.radii[among] > asked.radii[node]) & ~trees.leaves[among]
            if wide.any():
                among = np.concatenate([among[~wide], *[trees.below[i] for i in among[wide]]])
            for child in asked.below[node]:
                visit(child, among[bounds(child, among) >= worst(_rows(asked, child))])
            return
        rows, top = asked.below[node], bounds(node, among)
        while len(among):
            order = np.argsort(-top, kind="stable")
            among, top = among[order], top[order]
            first, among, top = among[:16], among[16:], top[16:]
            if (leaves := first[trees.leaves[first]]).size:
                score(rows, np.concatenate([trees.below[i] for i in leaves]))
            if (inner := first[~trees.leaves[first]]).size:
                opened = np.concatenate([trees.below[i] for i in inner])
                among, top = np.concatenate([among, opened]), np.concatenate([top, bounds(node, opened)])
            open_ = top >= worst(rows)
            among, top = among[open_], top[open_]

    for root in asked.roots:
        visit(root, trees.roots[bounds(root, trees.roots) >= worst(_rows(asked, root))])
    return best, best_ids


def _rows(trees: CoverTrees, node: int) -> np.ndarray:
    """All points below a node."""
    if trees.leaf[node]:
        return trees.below[node]
    return np.concatenate([_rows(trees, i) for i in trees.below[node]])


class Cells:
    """Sampled points of one length; every point belongs to the cell of the nearest."""

    def __init__(self, centres: np.ndarray, ids: np.ndarray, regions: int):
        self.centres, self.ids = centres.astype(np.float64), ids
        self.squares = np.einsum("ij,ij->i", self.centres, self.centres)
        self.region = self.distances(self.centres)[:, :regions].argmin(axis=1).astype(np.int32)
        self.radii = np.full(len(centres), -1.0)  # no point yet

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = np.einsum("ij,ij->i", points, points)[:, None] + self.squares - 2 * points @ self.centres.T
        return np.sqrt(np.maximum(squares, 0))

    def reach(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each query's floor, and the regions that can hold a score of that size."""
        scores = queries @ self.centres.T
        floors = np.full(len(queries), -np.inf)
        if len(self.ids) >= k:
            others = np.where(query_ids[:, None] == self.ids, -np.inf, scores[:, : len(self.ids)])
            floors = np.partition(others, -k, axis=1)[:, -k]
        sizes = np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None]
        top = scores + sizes * self.radii + 1e-9 * sizes * (np.sqrt(self.squares) + self.radii) + 1e-9
        return floors, [np.unique(self.region[can]) for can in (top >= floors[:, None]) & (self.radii >= 0)]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Rows with vectors of one length, some at a time, and their vectors."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False)
        for dim in np.unique(lengths).tolist():
            rows = batch.filter(pa.array(lengths == dim))
            for part in (rows.slice(i, TOGETHER) for i in range(0, len(rows), TOGETHER)):
                yield dim, part, _matrix(part.column(1)).astype(np.float64)


def _fit_cells(points: DataFrame, block: int) -> tuple[dict[int, Cells], dict[tuple[int, int], int]]:
    """The cells for each length of vector, and how many points each region holds."""
    n = max(points.count(), 1)
    sampled = points.sample(min(1.0, CENTRES / n), seed=7).limit(2 * CENTRES).collect()
    cells = {}
    for dim in {len(r.vector) for r in sampled}:
        of_dim = [r for r in sampled if len(r.vector) == dim]
        cells[dim] = Cells(np.array([r.vector for r in of_dim]), np.array([r.id for r in of_dim]), -(-n // block))

    def origin(dim: int) -> Cells:
        """One cell for a length so rare that no vector of it was sampled."""
        return Cells(np.zeros((1, dim)), np.empty(0, np.int64), 1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, _, vectors in _by_length(batches):
            apart = (cells.get(dim) or origin(dim)).distances(vectors)
            cell, radius = apart.argmin(axis=1), np.full(apart.shape[1], -1.0)
            np.maximum.at(radius, cell, apart.min(axis=1))
            held = np.flatnonzero(radius >= 0)
            columns = [np.full(len(held), dim), held, radius[held], np.bincount(cell)[held]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dim", "cell", "radius", "n"])

    held = {}
    measured = map_batches(points, measure, "dim long, cell long, radius double, n long")
    for r in measured.groupBy("dim", "cell").agg(F.max("radius").alias("radius"), F.sum("n").alias("n")).collect():  # one row for each cell
        of_dim = cells.setdefault(r.dim, origin(r.dim))
        of_dim.radii[r.cell] = r.radius
        region = r.dim, int(of_dim.region[r.cell])
        held[region] = held.get(region, 0) + r.n
    return cells, held


def _into_regions(cells: dict[int, Cells]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows, vectors in _by_length(batches):
            region = cells[dim].region[cells[dim].distances(vectors).argmin(axis=1)]
            columns = [*rows.columns, pa.array(np.full(len(rows), dim)), pa.array(region)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "dim", "region"])

    return run


def _asking(cells: dict[int, Cells], k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows, vectors in _by_length(batches):
            if dim in cells:
                floors, regions = cells[dim].reach(vectors, int64s(rows.column(0)), k)
                columns = [*rows.columns, pa.array(np.full(len(rows), dim)), pa.array(floors), pa.array(regions, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "dim", "floor", "regions"])

    return run


def _best_of_group(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        queries, points = (_matrix(side["vector"].combine_chunks()) for side in (left, right))
        query_ids, ids = int64s(left["id"]), int64s(right["id"])
        score, found = search(queries, query_ids, left["floor"].to_numpy(), points, ids, k)
        at, _ = used = np.nonzero(np.isfinite(score))
        return pa.table([query_ids[at], found[used], score[used].astype(np.int64)], names)

    return run


def scaled_integers(vector: str, scale: int) -> Column:
    """Each component as floor(scale * x); null if any is null or not finite."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v))
    return F.when(finite & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v.cast("double") * scale)))


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector", block: int = 8192
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products of each query row.

    Both inputs hold an integer id and an array of integers. A query never
    meets rows of its own id; ties go to the smaller id; a query with fewer
    than k candidates returns them all. Rows with a null id, vector or component take no
    part, and only vectors of equal length meet. Inner products are exact
    below 2^52 in size. Every group of work holds about ``block`` rows of each
    side at most.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def side(df: DataFrame) -> DataFrame:
        rows = df.where(F.col(id_col).isNotNull() & F.forall(vector_col, lambda v: v.isNotNull()))
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))

    cells, held = _fit_cells(side(vectors), block)
    points = map_batches(side(vectors), _into_regions(cells), "id long, vector array<long>, dim long, region int")
    asked = materialize(map_batches(side(queries), _asking(cells, k), "id long, vector array<long>, dim long, floor double, regions array<int>"))
    asked = asked.withColumn("region", F.explode("regions")).drop("regions")
    blocks = [(r.dim, r.region, -(-held[r.dim, r.region] // block), -(-r["count"] // block)) for r in asked.groupBy("dim", "region").count().collect()]
    # At most one row for each cell, so this is safe to broadcast.
    sizes = F.broadcast(spark.createDataFrame(blocks, "dim long, region int, stored int, asking int"))
    # A row's own block is by hash of all it holds, so copies of one id spread.
    own = lambda n: F.pmod(F.xxhash64("id", "vector"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys = ["dim", "region", "p", "q"]
    points = points.join(sizes, ["dim", "region"]).select("id", "vector", "dim", "region", own("stored").alias("p"), every("asking").alias("q"))
    asked = asked.join(sizes, ["dim", "region"]).select("id", "vector", "floor", "dim", "region", own("asking").alias("q"), every("stored").alias("p"))
    asked = asked.toDF(*asked.columns)  # new column identities, as both sides hold columns of one table
    found = asked.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(_best_of_group(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
