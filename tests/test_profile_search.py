"""Neighbours among merged profiles against a scan of all pairs, on made-up rows with ties, NaN and constant features."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nearfare.functions.distance import FeatureSpec, metric_distance
from nearfare.operators import neighbors, profile_search
from nearfare.operators.kd_tree import Tree
from nearfare.operators.sampling import split_sides
from nearfare.session import materialize

SPEC = FeatureSpec(("x", "y", "hour", "flat"), ("town", "kind"))
SCHEMA = "id string, x float, y double, hour int, flat double, town string, kind string, label double"


def _rows(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = [
        (f"{seed}-{i}", draw.randrange(40) / 10, float(draw.randrange(5)), draw.randrange(24), 7.0, draw.choice(["é", "Ost", "ost", ""]), draw.choice("ab"), draw.randrange(60) / 2)
        for i in range(count)
    ]
    return [*rows, (f"{seed}-nan", float("nan"), 1.0, 3, 7.0, "é", "a", 9.0), (f"{seed}-far", -500.0, 1e6, 3, 7.0, "?", "a", 9.0)]


@pytest.mark.parametrize(("cell", "metric", "k"), [(1 << 17, "mixed", 7), (100, "mixed", 7), (100, "manhattan", 30), (1 << 17, "mixed", 5000), (1 << 17, "cosine", 7), (100, "cosine", 30)])
def test_profiles_give_the_neighbours_of_a_scan(spark, monkeypatch, cell, metric, k):
    monkeypatch.setattr(profile_search, "CELL_PROFILES", cell)
    monkeypatch.setattr(profile_search, "TASK_QUERIES", 40)
    train = spark.createDataFrame(_rows(900, 1) + _rows(900, 1)[:100], SCHEMA)
    test = spark.createDataFrame(_rows(120, 2), SCHEMA)
    scanned = neighbors.ranked_neighbors(test, train, lambda a, b: metric_distance(metric, SPEC, a, b), list(SPEC.columns), k, strategy="scan")
    merged = profile_search.nearest_profiles(test, train, SPEC, k, metric=metric)

    def summary(ranked):
        own = neighbors.neighbor_summary(ranked.where(F.col("rank") <= k), ("query_id", "rank"))
        return sorted(map(tuple, own.collect()))

    assert summary(merged) == summary(scanned)
    assert "2-nan" not in {row[0] for row in summary(merged)}


@pytest.mark.parametrize("cell", [1 << 17, 50])
def test_both_sides_may_stem_from_one_table(spark, monkeypatch, cell):
    monkeypatch.setattr(profile_search, "CELL_PROFILES", cell)
    sides = materialize(split_sides(materialize(spark.createDataFrame(_rows(300, 1), SCHEMA))))
    train, test = (sides.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    found = profile_search.nearest_profiles(test, train, SPEC, 3)
    assert found.select("query_id").distinct().count() == test.where("not isnan(x)").count()


def test_no_rows_have_no_neighbours(spark):
    table = spark.createDataFrame(_rows(3, 1), SCHEMA)
    assert profile_search.nearest_profiles(table, table.limit(0), SPEC, 3).count() == 0
    assert profile_search.nearest_profiles(table.limit(0), table, SPEC, 3).count() == 0


def test_each_point_lies_in_the_box_of_its_cell():
    points = np.random.default_rng(1).standard_normal((500, 3))
    tree = Tree.fit(points[:100], 4)
    cells = tree.cell(points)
    assert set(cells) == set(range(16))
    assert (tree.low[cells] <= points).all() and (points <= tree.high[cells]).all()
    assert (Tree.fit(points[:0], 0).cell(points) == 0).all()


def _compared(count: int) -> float:
    """Profiles that a query is compared with, of ``count`` made-up rides whose weather depends on place and hour."""
    spec = FeatureSpec(("distance", "hour", "temp", "wind"), ("town", "name"))
    draw = np.random.default_rng(3)
    weather = np.random.default_rng(4).normal([60, 8], [12, 4], (20 * 168, 2)).round(1)

    def rides(n: int) -> pa.Table:
        town, slot = draw.integers(20, size=n), draw.integers(168, size=n)
        own = weather[town * 168 + slot]
        columns = [draw.integers(1, 60, n) / 10, slot % 24, *own.T, town.astype(str), draw.integers(6, size=n).astype(str)]
        return pa.table(dict(zip(spec.columns, map(pa.array, columns), strict=True)))

    own = rides(count).group_by(list(spec.columns)).aggregate([([], "count_all")])
    queries = rides(600)
    codes = [np.unique(np.concatenate([t[name].to_numpy().astype(str) for t in (own, queries)])) for name in spec.categorical]
    leaves = profile_search.Leaves(profile_search.Profiles(own, spec, codes), own["count_all"].to_numpy(), spec, "mixed")
    assert sum(len(found[0]) for found in leaves.nearest(profile_search.Profiles(queries, spec, codes), np.full(600, np.inf), 10)) >= 600
    return leaves.compared / 600


def test_work_per_query_hardly_grows_with_the_rides():
    few, many = _compared(10_000), _compared(1_000_000)
    assert many < 1.5 * few, (few, many)


def test_alike_queries_search_together(monkeypatch):
    spec, draw, calls = FeatureSpec(("x", "y"), ()), np.random.default_rng(5), []
    rows, queries = (pa.table({name: draw.random(n) for name in spec.numeric}) for n in (20_000, 6400))
    compare = profile_search.Leaves._distances
    monkeypatch.setattr(profile_search.Leaves, "_distances", lambda self, *own: calls.append(1) or compare(self, *own))
    leaves = profile_search.Leaves(profile_search.Profiles(rows, spec, []), np.ones(20_000, int), spec, "mixed")
    found = list(leaves.nearest(profile_search.Profiles(queries, spec, []), np.full(6400, np.inf), 3))
    assert len(np.unique(np.concatenate([own[0] for own in found]))) == 6400
    assert len(calls) < 6400 / 5


@pytest.mark.parametrize("cell", [1 << 17, 100])
def test_summaries_equal_those_of_ranked_neighbours(spark, monkeypatch, cell):
    monkeypatch.setattr(profile_search, "CELL_PROFILES", cell)
    # Some labels are missing; a query finds its own row, equal ones and ties.
    train = spark.createDataFrame(_rows(900, 1) + _rows(900, 1)[:100], SCHEMA).withColumn("label", F.when(F.col("label") > 3, F.col("label")))
    test, ks = spark.createDataFrame(_rows(120, 2), SCHEMA), [(1, 1), (7, 7), (2000, 1002)]
    ranked = profile_search.nearest_profiles(test, train, SPEC, 1002)
    expected = neighbors.neighbor_summary(neighbors.neighbors_for_ks(ranked, ks))
    found = profile_search.neighbor_summaries(test, train, SPEC, ks)
    assert found.columns == expected.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    # One row for each cell that a query looks into, not one for each neighbour.
    lists = profile_search._nearest_lists(test, train, SPEC, 7, ["label"], "id", "mixed")
    assert lists.count() <= 121 * (1 if cell > 1000 else 16)
