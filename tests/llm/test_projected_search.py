"""Approximate nearest vectors against all distances, on small made-up vectors with nulls, copies and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from nearfare.llm import projected_search
from nearfare.llm.projected_search import Tree, chi_square_limit, nearest_vectors

SCHEMA = "vec_id long, vector array<float>, score string"


def test_chi_square_limits_are_those_of_tables():
    assert [round(chi_square_limit(share), 3) for share in (0.5, 0.95, 0.99)] == [7.344, 15.507, 20.09]


def test_each_point_lies_in_the_box_of_its_cell():
    points = np.random.default_rng(1).standard_normal((500, 8))
    tree = Tree.fit(points[:100], 4)
    cells = tree.cell(points)
    assert set(cells) == set(range(16))
    assert (tree.low[cells] <= points).all() and (points <= tree.high[cells]).all()
    assert (Tree.fit(points[:0], 0).cell(points) == 0).all()


@pytest.mark.parametrize("cell_rows", [1 << 14, 100])
def test_nearest_vectors_are_mostly_those_of_all_distances(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(projected_search, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(projected_search, "TASK_QUERIES", 16)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((20, 32))
    points = (centres[draw.integers(20, size=1500)] + 0.3 * draw.standard_normal((1500, 32))).astype(np.float32)
    points[200:420] = points[7]  # many copies of one vector
    rows = [(i, vector.tolist(), "clash") for i, vector in enumerate(points)]
    nan, infinite = [*rows[0][1][:-1], float("nan")], [*rows[0][1][:-1], float("inf")]
    odd = [(2000, None, ""), (2010, [0.0] * 32, ""), (2020, nan, None), (2030, infinite, None), (2040, [None, *rows[0][1][1:]], ""), (2050, [1.0], ""), (2060, [], "")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    got = nearest_vectors(table, table.where("vec_id % 10 = 0")).toPandas().sort_values(["query_id", "rank"])
    exact = points.astype(float)
    hits = 0
    assert set(got.query_id) == set(range(0, 1500, 10))
    for query, own in got.groupby("query_id"):
        distances = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1500), distances)) if i != query][:10]
        assert list(own["rank"]) == list(range(1, 11))
        assert np.allclose(own.score, distances[own.vec_id], rtol=1e-12, atol=0)
        assert list(zip(own.score, own.vec_id)) == sorted(zip(own.score, own.vec_id)) and query not in set(own.vec_id)
        hits += len(set(own.vec_id) & set(order))
    assert hits >= 0.95 * 10 * 150
    assert got[got.query_id == 210].vec_id.tolist() == [7, *range(200, 209)]


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [0.0, 1.0], ""), (2, [0.0, 3.0], "")], SCHEMA)
    got = nearest_vectors(table, table.where("vec_id = 0")).collect()
    assert [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in got] == [(0, 1, 1, 1.414214), (0, 2, 2, 3.162278)]
    assert nearest_vectors(table.limit(0), table).count() == nearest_vectors(table, table.limit(0)).count() == 0
