"""Neighbours among vectors against a scan of all pairs, and the layout of whole pair tables, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from nearfare.functions.distance import vector_cosine, vector_euclidean
from nearfare.operators import neighbors, vector_search


def _vectors(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = [(i, [draw.choice([-1.5, 0.1, 0.3, 2.0]) for _ in range(4)], draw.randrange(4)) for i in range(count)]
    return [*rows, (count, [0.0] * 4, 1), (count + 1, [float("inf"), 1.0, 0.0, 2.0], 2), (count + 2, [1e20, 1e-20, 3.0, 0.0], 3)]


@pytest.mark.parametrize(("metric", "distance"), [("euclidean", vector_euclidean), ("cosine", vector_cosine)])
@pytest.mark.parametrize("k", [1, 7, 5000])
def test_vectors_have_the_neighbours_of_a_scan(spark, monkeypatch, metric, distance, k):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_search, "TILE", 16)
    schema = "vec_id long, embedding array<float>, label int"
    train, test = spark.createDataFrame(_vectors(300, 1), schema), spark.createDataFrame(_vectors(60, 2), schema)
    pairs = neighbors.cross_pairs(test, train, ["embedding"], id_col="vec_id").select(
        F.col("q_id").alias("query_id"), F.col("n_label").alias("neighbor_label"), distance(F.col("q_embedding"), F.col("n_embedding")).alias("dist"),
    )
    want = neighbors.rank_neighbors(pairs, k).groupBy("query_id", "neighbor_label", "dist", "rank").count()
    found = vector_search.nearest_vectors(test, train, metric, k, 303, 63)
    got = found.groupBy("query_id", "neighbor_label", "dist", "rank").agg(F.sum("copies"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_partition_of_pairs_holds_few_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_TRAIN", 100)
    monkeypatch.setattr(neighbors, "BLOCK_TEST", 20)
    train, test = (spark.range(n).select(F.concat(F.lit(side), "id").alias("id"), F.lit(1.0).alias("label"), F.col("id").alias("x")) for side, n in (("n", 1000), ("q", 90)))
    pairs = neighbors.blocked_pairs(test, train, ["x"], train_rows=1000, test_rows=90)
    assert pairs.select("q_id", "n_id").distinct().count() == pairs.count() == 90_000
    most = pairs.groupBy(F.spark_partition_id()).agg(F.count_distinct("n_id").alias("n"), F.count_distinct("q_id").alias("q")).agg(F.max("n"), F.max("q")).first()
    assert most[0] < 150 and most[1] < 50
