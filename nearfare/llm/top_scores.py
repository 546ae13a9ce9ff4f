"""Exact search for the highest inner products, with cover trees over queries and data.

A cover tree halves the radius from level to level; every point lies within the radius of
the node that holds it. Two nodes can't score more than their centres do plus what their
radii allow, so a pair of nodes is skipped when that is less than the k-th best score of
every query below. The top of the data's tree is built from a bounded sample and shared;
below it, each block of a node has a tree of its own, searched in its own task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearfare.llm.shared import workspace

#: Rows of the sample, nodes at the top of the tree, rows in a block, and points that a leaf compares at once.
SAMPLE, TOP_NODES, BLOCK, LEAF = 2048, 64, 8192, 256


@dataclass
class Node:
    """A ball around ``centre``: ``rows`` of a leaf or smaller balls."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray) -> Node:
    """Cover ``rows`` by balls of half the radius, and those in turn, until few are left or balls no longer gather any."""
    centre = points[rows[0]]
    away = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
    node = Node(centre, float(away.max()), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    groups, left = [], rows
    while len(left) and len(groups) <= len(rows) // 16:
        near = ((points[left] - points[left[0]]) ** 2).sum(axis=1) <= (node.radius / 2) ** 2
        groups.append(left[near])
        left = left[~near]
    if not len(left) and len(groups) > 1:
        node.children = [cover_tree(points, group) for group in groups]
    return node


def most(a: Node, b: Node) -> float:
    """No point of one ball has a greater inner product with any of the other."""
    product = a.centre @ b.centre + a.radius * np.linalg.norm(b.centre) + b.radius * np.linalg.norm(a.centre) + a.radius * b.radius
    return float(product + 1e-6 * (1 + abs(product)))


class Search:
    """The best ``k`` of the data for each query so far; ``floor`` is what the k-th score will reach at least."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.queries, self.query_ids, self.floor, self.data, self.ids, self.k = queries, query_ids, floor, data, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(queries) and len(data):
            self.visit(cover_tree(queries, np.arange(len(queries))), cover_tree(data, np.arange(len(data))))

    def visit(self, group: Node, node: Node) -> None:
        if most(group, node) < np.maximum(self.scores[group.rows, -1], self.floor[group.rows]).min():
            return
        if node.children and (node.radius >= group.radius or not group.children):
            for child in sorted(node.children, key=lambda x: -most(group, x)):
                self.visit(group, child)
        elif group.children:
            for child in group.children:
                self.visit(child, node)
        else:
            self.compare(group.rows, node.rows)

    def compare(self, group: np.ndarray, rows: np.ndarray) -> None:
        """Score all pairs, ``LEAF`` by ``LEAF`` at once: balls that gather no rows leave large leaves."""
        for i in range(0, len(group), LEAF):
            for j in range(0, len(rows), LEAF):
                self._compare_tile(group[i : i + LEAF], rows[j : j + LEAF])

    def _compare_tile(self, group: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[group] @ self.data[rows].T
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores = np.where(ids == self.query_ids[group][:, None], -np.inf, scores)
        scores, ids = np.hstack((self.scores[group], scores)), np.hstack((self.found[group], ids))
        order = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[group], self.found[group] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def whole_components(vector: str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null, empty or not finite throughout."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when((F.size(vector) > 0) & finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the highest inner product, itself left out.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers. Returns ``query_id,
    rank`` (from 1), ``vec_id, score``; equal scores go by ``vec_id``. Null vectors take no
    part, and shorter ones count as filled up with zeros. Scores are exact up to 2^53. A node that holds
    many rows, say copies of one vector, is searched in several blocks. With fewer than ``k``
    other rows there are as many results; no rows, none.
    """
    spark = vectors.sparkSession
    with workspace(spark) as space:
        data = space.store(vectors.where("vector is not null").select("vec_id", "vector"), "data")
        asked = space.store(queries.where("vector is not null").select("vec_id", "vector"), "asked")
        share = SAMPLE / max(1, data.count())
        wanted = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= int(min(1, share) * (1 << 20))
        sample = data.where(wanted).limit(2 * SAMPLE).toArrow()
        size = data.agg(F.max(F.size("vector"))).first()[0] or 1
        known, known_ids = matrix(sample["vector"], size), sample["vec_id"].to_numpy()
        centres = _spread(known, TOP_NODES)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = matrix(batch["vector"], size)
                squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
                node = squares.argmin(axis=1)
                away = np.sqrt(((points - centres[node]) ** 2).sum(axis=1))
                yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(node), pa.array(away)], ["vec_id", "vector", "node", "away"])

        placed = space.store(data.mapInArrow(assign, "vec_id long, vector array<long>, node long, away double"), "placed")
        # One row for each node at the top of the tree.
        nodes = placed.groupBy("node").agg(F.max("away"), F.ceil(F.count("*") / BLOCK)).collect()
        tops = [(Node(centres[node], away, np.zeros(0, np.int64)), node, blocks) for node, away, blocks in nodes]

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Send each query to the nodes that may hold one of its best, as scores in the sample show."""
            for batch in batches:
                points, ids = matrix(batch["vector"], size), batch["vec_id"].to_numpy()
                scores = np.where(known_ids[None, :] == ids[:, None], -np.inf, points @ known.T)
                floor = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
                rows = [
                    (i, node, block)
                    for i in range(len(ids))
                    for top, node, blocks in tops
                    if most(Node(points[i], 0.0, ids), top) >= floor[i]
                    for block in range(blocks)
                ]
                at, node, block = np.array(rows, np.int64).reshape(-1, 3).T
                columns = [batch["vec_id"].take(pa.array(at)), batch["vector"].take(pa.array(at)), pa.array(floor[at]), pa.array(node.copy()), pa.array(block.copy())]
                yield pa.record_batch(columns, ["vec_id", "vector", "floor", "node", "block"])

        blocks_of = F.element_at(F.create_map(*[F.lit(int(x)) for _, node, blocks in tops for x in (node, blocks)]), F.col("node")) if tops else F.lit(1)
        dealt = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks_of))
        sent = asked.mapInArrow(route, "vec_id long, vector array<long>, floor double, node long, block long")

        def search(left: pa.Table, right: pa.Table) -> pa.Table:
            own = Search(matrix(right["vector"], size), right["vec_id"].to_numpy(), right["floor"].to_numpy(), matrix(left["vector"], size), left["vec_id"].to_numpy(), k)
            query, place = np.nonzero(own.scores > -np.inf)
            return pa.table({"query_id": own.query_ids[query], "vec_id": own.found[query, place], "score": own.scores[query, place].astype(np.int64)})

        found = dealt.groupBy("node", "block").cogroup(sent.groupBy("node", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return space.finish(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of ``size`` numbers, with zeros after shorter vectors."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    out = np.zeros((len(vectors), size))
    lengths = np.array(vectors.value_lengths(), np.int64)
    out[np.arange(size)[None, :] < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _spread(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` points, each as far as possible from those before it."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    chosen, away = [0], ((points - points[0]) ** 2).sum(axis=1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
    return points[chosen]
