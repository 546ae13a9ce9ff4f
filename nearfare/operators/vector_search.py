"""Exact nearest neighbours among dense vectors.

Blocks of queries meet blocks of training rows in separate tasks. A matrix product tells
which rows can be near enough; only their distances are then computed in full precision
and in the order of the components, so that equal vectors tie exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Training rows and queries of a block, and queries whose products are held at once.
BLOCK_ROWS, BLOCK_QUERIES, TILE = 1 << 15, 1 << 13, 128
#: More than rounding can change in a product, relative to the vectors' squared lengths.
SLACK = 1e-12


def _vectors(rows: pa.Table, name: str) -> np.ndarray:
    values = rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(float).reshape(len(rows), -1)


def _summed(products: np.ndarray) -> np.ndarray:
    """Row sums, adding one component after the other."""
    total = np.zeros(len(products))
    for column in products.T:
        total += column
    return total


def _exact(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    """Distance of each row of ``a`` to the same row of ``b``, bit by bit as :mod:`nearfare.functions.distance` has it."""
    if metric == "euclidean":
        return np.sqrt(_summed((a - b) ** 2))
    return 1.0 - _summed(a * b) / (np.sqrt(_summed(a * a)) * np.sqrt(_summed(b * b)))


def _near(asked: np.ndarray, known: np.ndarray, metric: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row that may have fewer than ``k`` rows strictly closer."""
    lengths, own = (known**2).sum(axis=1), (asked**2).sum(axis=1)[:, None]
    products = asked @ known.T
    if metric == "euclidean":
        about, slack = own + lengths - 2 * products, SLACK * (own + lengths)
    else:
        about, slack = 1 - products / np.sqrt(own * lengths), SLACK
    if k < len(known):
        bound = np.partition(about + slack, k - 1, axis=1)[:, k - 1 : k]
        # Not "<=": what has no number here is left to the exact distance.
        return np.nonzero(~(about - slack > bound))
    return np.nonzero(np.ones(about.shape, bool))


def nearest_vectors(test: DataFrame, train: DataFrame, metric: str, k: int, train_rows: int, test_rows: int, id_col: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Labels of the training vectors with fewer than ``k`` strictly closer to a query, so that ties all count.

    Returns ``query_id, neighbor_label, dist, copies, rank``: ``copies`` vectors share label and
    distance, and ``rank`` is one more than those strictly closer. ``metric`` is ``euclidean`` or
    ``cosine``. Vectors have one length and no nulls. Pairs without a distance are no neighbours.
    """
    parallel = test.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, math.ceil(train_rows / BLOCK_ROWS))
    query_blocks = max(1, math.ceil(test_rows / BLOCK_QUERIES), min(test_rows, math.ceil(2 * parallel / row_blocks)))
    if metric == "cosine":
        # A vector of zeros has no direction.
        test, train = (side.where(F.exists(vector, lambda x: x != 0)) for side in (test, train))

    def dealt(side: DataFrame, names: dict[str, str], own: str, blocks: int, other: str, copies: int) -> DataFrame:
        block = F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias(own)
        columns = [F.col(name).alias(alias) for name, alias in names.items()]
        return side.select(*columns, block, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    queries = dealt(test, {id_col: "query_id", vector: "asked"}, "query_block", query_blocks, "row_block", row_blocks)
    rows = dealt(train, {label: "neighbor_label", vector: "known"}, "row_block", row_blocks, "query_block", query_blocks)
    kinds = {"query_id": dict(test.dtypes)[id_col], "neighbor_label": dict(train.dtypes)[label], "dist": "double", "copies": "long"}

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels = queries["query_id"].combine_chunks(), rows["neighbor_label"].combine_chunks()
        found = [pa.table({"query_id": ids[:0], "neighbor_label": labels[:0], "dist": pa.array([], pa.float64()), "copies": pa.array([], pa.int64())})]
        if len(queries) and len(rows):
            asked, known = _vectors(queries, "asked"), _vectors(rows, "known")
            with np.errstate(all="ignore"):
                for at in range(0, len(asked), TILE):
                    query, row = _near(asked[at : at + TILE], known, metric, k)
                    for part in range(0, len(query), BLOCK_ROWS):
                        own, other = at + query[part : part + BLOCK_ROWS], row[part : part + BLOCK_ROWS]
                        dist = _exact(asked[own], known[other], metric)
                        real = ~np.isnan(dist)
                        pairs = pa.table({"query_id": ids.take(pa.array(own[real])), "neighbor_label": labels.take(pa.array(other[real])), "dist": dist[real]})
                        alike = pairs.group_by(["query_id", "neighbor_label", "dist"]).aggregate([([], "count_all")])
                        found.append(alike.rename_columns([{"count_all": "copies"}.get(name, name) for name in alike.column_names]).select(list(kinds)))
        return pa.concat_tables(found)

    cell = ["query_block", "row_block"]
    near = queries.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(search, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    up_to = Window.partitionBy("query_id").orderBy("dist").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    closer = F.sum("copies").over(up_to) - F.sum("copies").over(Window.partitionBy("query_id", "dist"))
    return near.withColumn("rank", closer + 1).where(F.col("rank") <= k)
