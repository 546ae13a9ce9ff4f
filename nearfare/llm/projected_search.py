"""Approximate nearest vectors by their distance in a few random directions.

The squared distance of two vectors after a projection on ``DIRECTIONS`` normal random
directions is their true squared distance times a chi-square variable. So rows are kept in a
kd-tree over the projections, and a query verifies the rows of one cell after another, nearest
first, until whatever lies further would hardly be among its best: the chi-square test.

The upper part of the tree deals the rows to tasks, the lower part is built inside each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearfare.llm.shared import Workspace, broadcast_checked, workspace

#: Random directions; an even number, for which the chi-square distribution is a short sum.
DIRECTIONS = 8
#: Share of true neighbours that the test lets pass, each judged at the distance of the worst one kept.
CONFIDENCE = 0.97
#: Rows of a cell of the upper tree, about, and queries that search it in one task.
CELL_ROWS, TASK_QUERIES = 1 << 14, 1 << 10
#: Rows of a cell of the lower tree.
LEAF_ROWS = 32
#: The upper tree is fitted to the projections of about so many rows; all rows are indexed.
SAMPLE_ROWS = 1 << 15


def chi_square_limit(share: float, degrees: int = DIRECTIONS) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with this probability."""

    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


@dataclass(frozen=True)
class Tree:
    """A complete kd-tree: the direction and value that divide each inner node, and the box of each cell."""

    direction: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> Tree:
        """Divide at the median along the widest direction, ``depth`` times."""
        inner = (1 << depth) - 1
        direction, value = np.zeros(inner, np.int64), np.zeros(inner)
        low, high = np.full((2 * inner + 1, DIRECTIONS), -np.inf), np.full((2 * inner + 1, DIRECTIONS), np.inf)
        members = {0: np.arange(len(points))}
        for node in range(inner):
            own = members.pop(node)
            if len(own):
                direction[node] = np.ptp(points[own], axis=0).argmax()
                value[node] = np.median(points[own, direction[node]])
            right = points[own, direction[node]] >= value[node]
            for child, side in ((2 * node + 1, ~right), (2 * node + 2, right)):
                members[child], low[child], high[child] = own[side], low[node], high[node]
            high[2 * node + 1, direction[node]] = low[2 * node + 2, direction[node]] = value[node]
        return cls(direction, value, low[inner:], high[inner:])

    def cell(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.value).bit_length()):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.direction[node]] >= self.value[node])
        return node - len(self.value)


def away(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box."""
    gap = np.maximum(np.maximum(low[None] - points[:, None], points[:, None] - high[None]), 0)
    return (gap**2).sum(axis=2)


class Cell:
    """The rows of one task and the lower tree over their projections."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, projected: np.ndarray) -> None:
        parts, waiting = [], [np.arange(len(ids))]
        while waiting:
            own = waiting.pop()
            if len(own) <= LEAF_ROWS:
                parts.append(own)
                continue
            along = projected[own, np.ptp(projected[own], axis=0).argmax()]
            order = np.argpartition(along, len(own) // 2)
            waiting += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
        order = np.concatenate(parts)
        self.vectors, self.ids, self.projected = vectors[order], ids[order], projected[order]
        self.ends = np.cumsum([len(part) for part in parts])
        starts = self.ends - [len(part) for part in parts]
        self.low, self.high = np.minimum.reduceat(self.projected, starts), np.maximum.reduceat(self.projected, starts)
        self.starts = starts

    def nearest(self, vector: np.ndarray, projected: np.ndarray, k: int, bound: float, limit: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and distances of the best rows within ``bound``, nearest first, and how many rows were verified."""
        boxes = away(projected[None], self.low, self.high)[0]
        order = np.argsort(boxes)
        found, distances, at, step, verified = np.zeros(0, np.int64), np.zeros(0), 0, 4, 0
        while at < len(order) and boxes[order[at]] <= limit * bound**2:
            leaves = order[at : at + step]
            rows = np.concatenate([np.arange(self.starts[i], self.ends[i]) for i in leaves[boxes[leaves] <= limit * bound**2]])
            rows = rows[((self.projected[rows] - projected) ** 2).sum(axis=1) <= limit * bound**2]
            own = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(axis=1))
            verified += len(rows)
            found, distances = np.concatenate((found, self.ids[rows])), np.concatenate((distances, own))
            best = np.lexsort((found, distances))[:k]
            found, distances = found[best], distances[best]
            bound = min(bound, distances[-1]) if len(found) == k else bound
            at, step = at + step, 2 * step
        return found, distances, verified


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE) -> DataFrame:
    """For each query about the ``k`` rows of ``vectors`` at the smallest Euclidean distance, itself left out.

    Both tables have ``vec_id`` and ``vector``, an array of numbers. Returns ``query_id, rank``
    (from 1), ``vec_id, score``: the distance in double precision; equal ones go by ``vec_id``.
    Vectors that are null or zero, hold a null, NaN or infinity, or have another length than most take no
    part. Of equal vectors only the ``k + 1`` smallest ids can be among the best, so no more are
    searched. With fewer than ``k`` other rows there are as many results; no rows, none.
    """
    with workspace(vectors.sparkSession) as space:
        whole = vectors.where(_usable("vector")).select("vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
        lengths = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
        size = lengths["size"] if lengths else 1
        # Copies meet by hash and vector; Spark keeps k + 1 of each before it shuffles them.
        same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
        copies = whole.where(F.size("vector") == size).withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
        members = space.store(copies.withColumn("first", F.first("vec_id").over(same)), "members")
        points = members.where("place = 1").select("vec_id", "vector")
        asked = queries.where(_usable("vector") & (F.size("vector") == size)).select("vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector"))
        found = _search(space, points, asked, size, k + 1, confidence)
        others = found.join(members.select("first", F.col("vec_id").alias("other")), F.col("vec_id") == F.col("first")).where("other <> query_id")
        best = Window.partitionBy("query_id").orderBy("score", "other")
        ranked = others.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return space.finish(ranked.select("query_id", "rank", F.col("other").alias("vec_id"), "score"))


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return finite & F.exists(vector, lambda x: x != 0)


def _search(space: Workspace, points: DataFrame, asked: DataFrame, size: int, k: int, confidence: float) -> DataFrame:
    """``query_id, vec_id, score`` of the ``k`` best of each cell that a query visits."""
    directions = np.random.default_rng(11).standard_normal((size, DIRECTIONS))
    limit, count = chi_square_limit(confidence), points.count()
    depth = max(0, math.ceil(math.log2(max(1, count) / CELL_ROWS)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(list(_matrix(batch["vector"], size) @ directions), pa.list_(pa.float64()))], ["projected"])

    sample = np.zeros((0, DIRECTIONS))
    if depth:
        share = int(min(1, SAMPLE_ROWS / count) * (1 << 20))
        wanted = points.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share)
        sample = _matrix(wanted.mapInArrow(project, "projected array<double>").toArrow()["projected"], DIRECTIONS)
    tree = Tree.fit(sample, depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.cell(_matrix(batch["vector"], size) @ directions)
            yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(cells)], ["vec_id", "vector", "cell"])

    schema = "vec_id long, vector array<double>, cell long"
    placed = space.store(points.mapInArrow(place, schema), "placed")
    # A cell that the sample judged too small is divided by hash; there are few cells.
    parts = {row.cell: row.parts for row in placed.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("parts")).collect()}

    def visits(near_by: bool):
        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 256):
                    own = batch.slice(at, 256)
                    projected = _matrix(own["vector"], size) @ directions
                    if near_by:
                        reach = limit * own["bound"].to_numpy() ** 2
                        query, cell = np.nonzero(away(projected, tree.low, tree.high) <= reach[:, None])
                    else:
                        query, cell = np.arange(len(own)), tree.cell(projected)
                    rows = [(q, c, p) for q, c in zip(query.tolist(), cell.tolist(), strict=True) for p in range(parts.get(c, 0) if near_by else 1)]
                    query, cell, part = np.array(rows, np.int64).reshape(-1, 3).T
                    columns = [own[name].take(pa.array(query)) for name in ("vec_id", "vector", "bound")]
                    yield pa.record_batch([*columns, pa.array(cell.copy()), pa.array(part.copy())], ["vec_id", "vector", "bound", "cell", "part"])

        return visit

    def best(table: pa.Table, sent: pa.Table) -> pa.Table:
        if not len(table) or not len(sent):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        own = _matrix(table["vector"], size)
        cell, out = Cell(own, table["vec_id"].to_numpy(), own @ directions), []
        vectors = _matrix(sent["vector"], size)
        for query_id, vector, bound in zip(sent["vec_id"].to_numpy(), vectors, sent["bound"].to_numpy(), strict=True):
            ids, distances, _ = cell.nearest(vector, vector @ directions, k, bound, limit)
            out.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    def search(asked: DataFrame, near_by: bool, name: str) -> DataFrame:
        sent = space.store(asked.mapInArrow(visits(near_by), "vec_id long, vector array<double>, bound double, cell long, part long"), f"visits-{name}")
        # Queries of a busy cell are divided among tasks, each of which gets the rows of the cell.
        tasks = space.store(sent.groupBy("cell", "part").agg(F.ceil(F.count("*") / TASK_QUERIES).alias("tasks")), f"tasks-{name}")
        own = broadcast_checked(tasks, 24)
        left = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), _parts(parts)))
        left = left.join(own, ["cell", "part"]).select("vec_id", "vector", "cell", "part", F.explode(F.sequence(F.lit(1).cast("long"), "tasks")).alias("task"))
        right = sent.join(own, ["cell", "part"]).select(*sent.columns, (F.pmod(F.xxhash64("vec_id"), "tasks") + 1).alias("task"))
        key = ["cell", "part", "task"]
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(best, "query_id long, vec_id long, score double")

    asked = asked.withColumn("bound", F.lit(float("inf")))
    if depth:
        # The worst of the best in its own cell bounds how far a query looks into the others.
        first = search(asked, False, "own").groupBy("query_id").agg(F.count("*").alias("found"), F.max("score").alias("worst"))
        bound = F.when(F.col("found") >= k, F.col("worst")).otherwise(float("inf"))
        asked = asked.drop("bound").join(first.select(F.col("query_id").alias("vec_id"), bound.alias("bound")), "vec_id", "left")
        asked = asked.withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    return search(asked, True, "near")


def _parts(parts: dict[int, int]) -> F.Column:
    """In how many parts the row's cell is divided."""
    divided = [F.lit(int(x)) for cell, count in parts.items() if count > 1 for x in (cell, count)]
    return F.coalesce(F.element_at(F.create_map(*divided), F.col("cell")), F.lit(1)) if divided else F.lit(1)


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.asarray(vectors.flatten()).reshape(-1, size)
