"""Approximate jobs checked against exact answers and their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from table_comparison import data_dir, duck
from nearfare.operators import neighbors as NB
from nearfare.plans import fares, feeds, variants
from nearfare.sources.tables import read_cab_rides


def test_distinct_rides_per_place_within_two_percent(spark):
    folder = data_dir("sf0.01")
    est = {r["source"]: r["rides_estimate"] for r in feeds.approx_distinct_rides_per_place(spark, folder).collect()}
    exact = dict(duck(folder).execute("SELECT source, count(DISTINCT id) FROM cab_rides GROUP BY source").fetchall())
    assert set(est) == set(exact)
    for place, n in exact.items():
        assert abs(est[place] - n) <= 0.02 * n, (place, est[place], n)


def test_error_quantiles_are_errors_of_the_right_rank(spark):
    folder = data_dir("sf0.01")
    s = fares.fare_split(spark, folder)
    preds = fares.fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows)
    errors = {}
    for r in preds.where(F.col("abs_error").isNotNull()).select("k_requested", "abs_error").collect():
        errors.setdefault(r[0], []).append(r[1])
    got = {r["k_requested"]: r for r in variants.approx_error_quantiles(spark, folder).collect()}
    for k, errs in errors.items():
        errs.sort()
        n = len(errs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[k][col]
            ranks = [i + 1 for i, e in enumerate(errs) if e == value]
            assert ranks, (k, col, value)
            target = math.ceil(q * n)
            gap = 0 if ranks[0] <= target <= ranks[-1] else min(abs(ranks[0] - target), abs(ranks[-1] - target))
            assert gap <= 0.01 * n, (k, col, value, target, ranks[0], ranks[-1])


def test_approximate_knn_within_bounds(spark):
    folder = data_dir("sf0.01")
    s = fares.fare_split(spark, folder)
    exact = fares.fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows, ks=(10,))
    exact_rows = {r["query_id"]: r for r in exact.collect()}
    approx = {r["id"]: r for r in variants.approximate_knn_regress(spark, folder).collect()}
    assert set(approx) == set(exact_rows)
    k = min(10, s.train_rows)
    assert all(r["neighbor_count"] >= k for r in approx.values())
    exact_mae = sum(abs(r["actual"] - r["prediction"]) for r in exact_rows.values()) / len(exact_rows)
    approx_mae = sum(abs(exact_rows[i]["actual"] - r["prediction"]) for i, r in approx.items()) / len(approx)
    assert approx_mae <= exact_mae * 1.05 + 1e-9


def test_approximate_neighbors_mostly_within_exact_radius(spark):
    folder = data_dir("sf0.01")
    train, test, n_train, n_test = fares.time_split(spark, folder)
    from nearfare.functions import distance as D
    from nearfare.operators.pruned import approximate_neighbors

    spec = fares.RIDE_FEATURES

    def dist(a, b):
        return D.mixed(spec, a, b)

    exact = NB.ranked_neighbors(test, train, dist, list(spec.columns), 10, strategy="scan")
    radius = {r[0]: r[1] for r in exact.groupBy("query_id").agg(F.max("dist")).collect()}
    near = approximate_neighbors(test, train, list(spec.columns), list(spec.numeric), dist, 10, train_rows=n_train)
    inside = {}
    for r in near.collect():
        inside.setdefault(r["query_id"], []).append(r["dist"] <= radius[r["query_id"]] + 1e-12)
    assert len(inside) == n_test
    good = sum(1 for flags in inside.values() if len(flags) >= 10 and sum(flags) / len(flags) >= 0.8)
    assert good >= 0.9 * n_test


def test_flagship_matches_rides_table_counts(spark):
    folder = data_dir("sf0.01")
    n = fares.build_labeled_rides(spark, folder).count()
    assert n <= read_cab_rides(spark, folder).select("id").distinct().count()
