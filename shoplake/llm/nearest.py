"""Exact top-k search by inner product with cover trees over queries and data.

The top level of the tree is a set of cells around centres chosen on a
sample; every vector belongs to the nearest one. A cell's vectors are dealt
into blocks of bounded size. Each query is first searched in one block of its
own cell, which gives it a kth score to beat. It then goes to the other
blocks of those cells whose centre and covering radius allow a higher score.
Queries travel in groups that share their own blocks, and a block is copied
only for the groups that have a query for it.
Within a block, a cover tree over its vectors and one over the queries sent
there are descended together; a pair of nodes is dropped when its best
possible score is below the worst kth score in the query node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import materialize, ship_package

SAMPLE = 4096  # vectors among which centres are chosen
CELLS = 64
BLOCK = 4096  # vectors, or queries, that meet in one task
LEAF = 256
HITS = "query_id long, vec_id long, score long"


class Node:
    """Vectors within ``radius`` of a centre; children cover them with at most half the radius."""

    __slots__ = ("centre", "children", "length", "radius", "rows")

    def __init__(self, points: np.ndarray, rows: np.ndarray, centre: np.ndarray):
        apart = np.linalg.norm(points[rows] - centre, axis=1)
        self.centre, self.rows, self.radius = centre, rows, float(apart.max())
        self.length, self.children = float(np.linalg.norm(centre)), []
        if len(rows) <= LEAF:
            return
        if self.radius > 0:
            self.children = self.cover(points, apart)
        if not self.children:  # copies of one vector, or too spread out for smaller balls to help
            self.children = [Node(points, rows[at : at + LEAF], centre) for at in range(0, len(rows), LEAF)]

    def cover(self, points: np.ndarray, apart: np.ndarray) -> list[Node]:
        """Balls around members more than half a radius apart that hold all members; none if they are too many."""
        mine = points[self.rows]
        owner, nearest = np.zeros(len(mine), int), np.full(len(mine), np.inf)
        centres: list[int] = []
        following = int(np.argmin(apart))
        while nearest.max() > self.radius / 2:
            if len(centres) >= max(2, len(mine) // 32):
                return []
            distance = np.linalg.norm(mine - mine[following], axis=1)
            closer = distance < nearest
            owner[closer], nearest[closer] = len(centres), distance[closer]
            centres.append(following)
            following = int(np.argmax(nearest))
        return [Node(points, self.rows[owner == i], mine[c]) for i, c in enumerate(centres)] if len(centres) > 1 else []

    def best_score(self, other: Node) -> float:
        """No vector here and there have a higher inner product."""
        return (float(self.centre @ other.centre) + self.length * other.radius + other.length * self.radius
                + self.radius * other.radius) * (1 + 1e-12) + 1e-6


class Search:
    """Top-k of many queries over one block of vectors."""

    def __init__(self, query_ids, queries, floors, ids, vectors, k: int):
        self.query_ids, self.queries, self.ids, self.vectors, self.k = query_ids, queries, ids, vectors, k
        self.to_beat = floors.astype(float)  # the kth score so far; equal scores may still win by their id
        self.hits = np.empty((0, 3), np.int64)  # query row, score, vector row
        if len(queries) and len(vectors):
            tops = [Node(p, np.arange(len(p)), p.mean(axis=0)) for p in (queries, vectors)]
            self.descend(*tops)

    def descend(self, q: Node, d: Node) -> None:
        if q.best_score(d) < self.to_beat[q.rows].min():
            return
        if not q.children and not d.children:
            self.compare(q.rows, d.rows)
        elif d.children and (not q.children or d.radius >= q.radius):
            for child in sorted(d.children, key=q.best_score, reverse=True):
                self.descend(q, child)
        else:
            for child in q.children:
                self.descend(child, d)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[queries] @ self.vectors[rows].T
        good = (scores >= self.to_beat[queries][:, None]) & (self.query_ids[queries][:, None] != self.ids[rows][None, :])
        at, to = np.nonzero(good)
        if not len(at):
            return
        old = np.isin(self.hits[:, 0], queries)
        hits = np.concatenate([self.hits[old], np.stack([queries[at], scores[at, to].astype(np.int64), rows[to]], axis=1)])
        hits = hits[np.lexsort((self.ids[hits[:, 2]], -hits[:, 1], hits[:, 0]))]
        first = np.searchsorted(hits[:, 0], hits[:, 0])
        rank = np.arange(len(hits)) - first
        kth = hits[rank == self.k - 1]
        self.to_beat[kth[:, 0]] = np.maximum(self.to_beat[kth[:, 0]], kth[:, 1])
        self.hits = np.concatenate([self.hits[~old], hits[rank < self.k]])

    def table(self) -> pa.Table:
        return pa.table({"query_id": self.query_ids[self.hits[:, 0]], "vec_id": self.ids[self.hits[:, 2]], "score": self.hits[:, 1]})


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)


def spread_centres(vectors: np.ndarray, cells: int = CELLS) -> np.ndarray:
    """Vectors far from each other, each chosen as the farthest from those before it; neighbours follow one another."""
    centres, nearest = [vectors[0]], np.full(len(vectors), np.inf)
    while len(centres) < cells:
        nearest = np.minimum(nearest, np.linalg.norm(vectors - centres[-1], axis=1))
        if nearest.max() == 0:
            break
        centres.append(vectors[int(nearest.argmax())])
    ordered = [centres.pop(0)]
    while centres:
        ordered.append(centres.pop(int(np.linalg.norm(np.array(centres) - ordered[-1], axis=1).argmin())))
    return np.array(ordered)


def usable(vector: Column) -> Column:
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def placed_in_cells(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """``points`` with the nearest centre as ``cell``, the distance to it, and the length of the vector."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(pa.chunked_array([batch.column(1)]))
                apart = np.stack([np.linalg.norm(vectors - c, axis=1) for c in centres], axis=1)
                cell = apart.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(apart.min(axis=1))],
                                                 names=["id", "vector", "cell", "apart"])

    return points.mapInArrow(run, "id long, vector array<long>, cell int, apart double")


class Cells:
    """The top level of the tree: centres, covering radii, and how the vectors and queries of each cell are dealt out."""

    def __init__(self, centres: np.ndarray, rows: list):
        rows = sorted(rows, key=lambda r: r["cell"])
        self.ids = np.array([r["cell"] for r in rows])
        self.centres, self.radii = centres[self.ids], np.array([r["radius"] for r in rows])
        self.blocks = np.array([-(-r["n"] // BLOCK) for r in rows])
        queries = np.array([r["queries"] for r in rows])
        self.before = np.cumsum(queries) - queries  # queries in earlier cells
        self.per_block = queries / self.blocks

    def of_cell(self, values: np.ndarray) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for item in zip(self.ids.tolist(), values.tolist()) for x in item]), F.col("cell"))

    def dealt(self, placed: DataFrame) -> DataFrame:
        """Vectors with their ``block``, and the ``part`` of the queries in it: about ``BLOCK`` queries from adjoining blocks."""
        block = F.pmod(F.xxhash64(F.lit(1), "id"), self.of_cell(self.blocks)).cast("int")
        part = F.floor((self.of_cell(self.before) + F.col("block") * self.of_cell(self.per_block)) / BLOCK).cast("int")
        return placed.select("id", "vector", "cell", block.alias("block")).withColumn("part", part)

    def visits(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which query (by its row) goes to which cell and block: all that may hold a score as high as the one to beat,
        but for the block it has seen."""
        vectors = matrix(pa.chunked_array([batch.column("vector")]))
        best = vectors @ self.centres.T + np.linalg.norm(vectors, axis=1)[:, None] * self.radii[None, :]
        row, to = np.nonzero(best + 1e-6 >= batch.column("floor").to_numpy()[:, None])
        times = self.blocks[to]
        row, cell = np.repeat(row, times), np.repeat(self.ids[to], times).astype(np.int32)
        block = (np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)).astype(np.int32)
        new = (batch.column("cell").to_numpy()[row] != cell) | (batch.column("block").to_numpy()[row] != block)
        return row[new], cell[new], block[new]

    def sent(self, queries: DataFrame) -> DataFrame:
        """Each query once per block that it has yet to search."""
        def run(batches):
            for batch in batches:
                row, cell, block = self.visits(batch) if batch.num_rows else ([], [], [])
                for at in range(0, len(row), 10_000):
                    some = slice(at, at + 10_000)
                    table = pa.Table.from_batches([batch.take(pa.array(row[some]))])
                    for name, values in (("cell", cell), ("block", block)):
                        table = table.set_column(table.column_names.index(name), name, pa.array(values[some]))
                    yield from table.to_batches()

        return queries.mapInArrow(run, queries.schema)

    def visited(self, queries: DataFrame) -> DataFrame:
        """The blocks that each part of the queries has yet to search."""
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    row, cell, block = self.visits(batch)
                    pairs = np.unique(np.stack([cell, block, batch.column("part").to_numpy()[row]], axis=1), axis=0)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, i]) for i in range(3)], names=["cell", "block", "part"])

        return queries.mapInArrow(run, "cell int, block int, part int").distinct()


def copied(vectors: DataFrame, visited: DataFrame) -> DataFrame:
    """Each vector once for every part of the queries that searches its block."""
    return vectors.drop("part").join(visited, ["cell", "block"]).select(*vectors.columns)


def search(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        return Search(left.column("id").to_numpy(), matrix(left.column("vector")), left.column("floor").to_numpy(),
                      right.column("id").to_numpy(), matrix(right.column("vector")), k).table()
    return run


def meet(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The best ``k`` hits of each query in each block it is sent to."""
    keys = ["cell", "block", "part"]
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(search(k), HITS)


def top_k(points: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    ``points`` holds ``id`` and ``vector`` (array of long); ``is_query`` is a
    condition on ``id``. Ties go to the smaller id. An id that occurs twice
    counts once, with its smallest vector. Vectors that are null, empty or of
    another length than most take no part.
    """
    spark = points.sparkSession
    ship_package(spark)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    common = points.groupBy(F.size("vector").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    if common is None:
        return empty
    points = points.where((F.size("vector") == common["n"]) & F.col("id").isNotNull()).groupBy("id").agg(F.min("vector").alias("vector"))
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()
    if not sample.num_rows:
        return empty
    centres = spread_centres(matrix(sample.column(0)))
    placed = materialize(placed_in_cells(points, centres), "cells")

    # one row per cell, of which there are at most CELLS
    cells = Cells(centres, placed.groupBy("cell").agg(
        F.count("id").alias("n"), F.max("apart").alias("radius"), F.count_if(is_query).alias("queries")).collect())
    vectors = cells.dealt(placed)
    queries = vectors.where(is_query)
    lowest = F.lit(-float("inf"))
    home = materialize(meet(queries.withColumn("floor", lowest), vectors, k), "home")
    floors = home.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("score") >= k, F.min("score")).cast("double").alias("floor"))
    ready = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", lowest))
    away = meet(cells.sent(ready), copied(vectors, cells.visited(ready)), k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(away).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product of their components in 64ths."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(usable(F.col("embedding")))
    points = rows.select(F.col("vec_id").cast("long").alias("id"), F.transform(
        "embedding", lambda x: F.floor(64 * x.cast("double")).cast("long")).alias("vector"))
    return top_k(points, F.col("id") % 20 == 0, 20)
