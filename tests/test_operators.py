"""Small hand-computed cases for the operators, built in the tests themselves."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfare.functions import distance as D
from nearfare.functions.bands import DISTANCE_BANDS, DISTANCE_EDGES, band
from nearfare.functions.rounding import mean_prediction, to_cents_value
from nearfare.functions.slots import slot_columns
from nearfare.operators import neighbors as NB
from nearfare.operators.prepare import latest_version
from nearfare.operators.pruned import approximate_neighbors, pruned_neighbors
from nearfare.operators.sampling import floor_fraction, hash_segments, split_sides, subtract_rows, take_first_by_hash
from nearfare.operators.scaling import scale_range, standardize
from nearfare.plans.fares import RIDE_FEATURES
from nearfare.sources.feed_lines import RIDE_LAYOUT, parse_lines, rejected_lines


def _slot(spark, value, unit="ms", bucket=30):
    s = slot_columns("t", unit, -5, bucket)
    return tuple(spark.createDataFrame([(value,)], "t long").select(s["day"], s["hour"], s["half"]).first())


def test_time_slots(spark):
    assert _slot(spark, 1544952607890) == ("SUNDAY", 4, 2)
    assert _slot(spark, 1544952607890, "s", 60) == ("THURSDAY", 17, 1)
    assert _slot(spark, 1545003901, "s") == ("SUNDAY", 18, 2)
    # A summer instant: a fixed offset ignores daylight saving.
    assert _slot(spark, 1530403200, "s") == ("SATURDAY", 19, 1)


def test_time_slots_do_not_follow_session_zone(spark):
    before = _slot(spark, 1544952607890)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert _slot(spark, 1544952607890) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


RIDE_ROW = dict(distance=1.0, hour=10, surge_multiplier=1.0, temp=40.0, clouds=0.5, pressure=1010.0, rain=0.0,
                humidity=0.5, wind=5.0, cab_type="Swift", day="MONDAY", destination="A", source="B", name="Swift")
RIDE_TYPES = dict(distance="float", hour="int", surge_multiplier="double", temp="float", clouds="float",
                  pressure="float", rain="float", humidity="float", wind="float", cab_type="string",
                  day="string", destination="string", source="string", name="string")


def _pair_distance(spark, a: dict, b: dict, fn=D.mixed):
    cols = list(RIDE_TYPES)
    schema = ", ".join(f"q_{c} {RIDE_TYPES[c]}" for c in cols) + ", " + ", ".join(f"n_{c} {RIDE_TYPES[c]}" for c in cols)
    df = spark.createDataFrame([tuple(a[c] for c in cols) + tuple(b[c] for c in cols)], schema)
    return df.select(fn(RIDE_FEATURES, D.prefixed("q_"), D.prefixed("n_"))).first()[0]


def test_mixed_distance_examples(spark):
    a = dict(RIDE_ROW)
    assert _pair_distance(spark, a, a) == 0
    b = dict(a, temp=43.0, wind=9.0, cab_type="Metro", name="Metro")
    assert _pair_distance(spark, a, b) == pytest.approx(47 / 14)
    c = dict(a, cab_type="x", day="y", destination="z", source="w", name="v")
    assert _pair_distance(spark, a, c) == pytest.approx(5 / 14)
    assert _pair_distance(spark, dict(a, hour=0), dict(a, hour=23)) == pytest.approx(207 / 14)
    assert _pair_distance(spark, b, a) == _pair_distance(spark, a, b)


def test_manhattan_and_cosine(spark):
    spec = D.FeatureSpec(("x", "y"), ())
    df = spark.createDataFrame([(3.0, 4.0, 6.0, 8.0), (0.0, 0.0, 1.0, 1.0)], "q_x double, q_y double, n_x double, n_y double")
    rows = df.select(
        D.manhattan(spec, D.prefixed("q_"), D.prefixed("n_")), D.cosine(spec, D.prefixed("q_"), D.prefixed("n_"))
    ).collect()
    assert rows[0][0] == 7 and rows[0][1] == pytest.approx(0.0, abs=1e-12)
    assert rows[1][1] is None


def _tie_pairs(spark):
    # One test row priced 12; four training rows as (distance, price).
    rows = [("q", "a", 12.0, 10.0, 1.0), ("q", "b", 12.0, 20.0, 2.0), ("q", "c", 12.0, 40.0, 2.0), ("q", "d", 12.0, 100.0, 3.0)]
    return spark.createDataFrame(rows, "query_id string, neighbor_id string, actual double, neighbor_label double, dist double")


def test_ties_at_the_kth_distance_are_kept(spark):
    pairs = _tie_pairs(spark)
    test = spark.createDataFrame([("q", 12.0)], "id string, label double")
    ks = NB.effective_ks([1, 2, 3, 10], 4)
    preds = NB.predictions(test, NB.rank_neighbors(pairs, 4), ks)
    got = {r["k_requested"]: (r["k"], r["kth_distance"], r["neighbor_count"], r["prediction"], r["abs_error"])
           for r in preds.collect()}
    assert got[1] == (1, 1.0, 1, 10.0, 2.0)
    assert got[2][:4] == (2, 2.0, 3, 23.33) and got[2][4] == pytest.approx(11.33)
    assert got[3][:4] == (3, 2.0, 3, 23.33)
    assert got[10][:4] == (4, 3.0, 4, 42.5) and got[10][4] == pytest.approx(30.5)


def test_top_k_cuts_ties_by_neighbor_id(spark):
    top = NB.top_k_per_key(_tie_pairs(spark), 2).orderBy("rank").collect()
    assert [r["neighbor_id"] for r in top] == ["a", "b"]


def test_rounding_is_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(10.125,), (1.015,), (0.545,)], "x double")
    got = [r[0] for r in df.select(to_cents_value(F.col("x"))).collect()]
    assert got == [10.12, 1.01, 0.55]
    one = spark.createDataFrame([(10.125, 1)], "s double, n long").select(mean_prediction(F.col("s"), F.col("n"))).first()[0]
    assert one == 10.12


def test_subtract_rows_is_a_multiset_anti_join(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "v int")
    remove = spark.createDataFrame([(1,), (None,)], "v int")
    assert sorted(r[0] for r in subtract_rows(df, remove).collect()) == [2, 2]


def test_standardize_uses_population_deviation_and_constant_is_zero(spark):
    vals = [2, 4, 4, 4, 5, 5, 7, 9]
    df = spark.createDataFrame([(float(v), 3.0) for v in vals], "x double, c double")
    out = standardize(df, ["x", "c"]).collect()
    assert [r["x"] for r in out] == pytest.approx([-1.5, -0.5, -0.5, -0.5, 0.0, 0.0, 1.0, 2.0], abs=1e-12)
    assert all(r["c"] == 0.0 for r in out)
    scaled = scale_range(df, ["x", "c"]).collect()
    assert min(r["x"] for r in scaled) == 0.0 and max(r["x"] for r in scaled) == 1.0
    assert all(r["c"] == 0.0 for r in scaled)


def test_tied_vote_goes_to_the_smallest_label(spark):
    votes = spark.createDataFrame([("q", 2), ("q", 1)], "query_id string, neighbor_label int")
    assert NB.plurality_vote(votes, ["query_id"]).first()["predicted"] == 1


def test_distance_bands_are_closed_on_the_left(spark):
    df = spark.createDataFrame([(0.0,), (0.99,), (2.0,), (7.99,), (8.0,), (-1.0,), (float("nan"),), (None,)], "d float")
    got = [r[0] for r in df.select(band(F.col("d"), DISTANCE_EDGES, DISTANCE_BANDS)).collect()]
    assert got == ["very_short", "very_short", "medium", "long", "very_long", None, None, None]


def test_split_sizes_truncate():
    m = floor_fraction(0.01, 1299)
    assert (m, floor_fraction(0.8, m), m - floor_fraction(0.8, m)) == (12, 9, 3)


def test_hash_selection_is_exact_and_partition_independent(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("id"))
    first = take_first_by_hash(df, 137, "id", "subset:42:")
    again = take_first_by_hash(df.repartition(13), 137, "id", "subset:42:")
    a = sorted(r[0] for r in first.collect())
    assert len(a) == 137 and a == sorted(r[0] for r in again.collect())
    expected = sorted(df.select("id", F.md5(F.concat(F.lit("subset:42:"), "id")).alias("h")).orderBy("h", "id").limit(137).toPandas()["id"])
    assert a == expected
    seg = hash_segments(df, "id", "split:42:", [100, 900], "s").groupBy("s").count().orderBy("s").collect()
    assert [r[1] for r in seg] == [100, 800, 4100]
    sides = split_sides(df.limit(50), m=50).groupBy("side").count().collect()
    assert dict((r[0], r[1]) for r in sides) == {"test": 10, "train": 40}


def test_latest_version_resolution(spark):
    t1, t2 = dt.datetime(2026, 9, 7, 10), dt.datetime(2026, 9, 7, 11)
    rows = [
        ("a", 1.0, t1), ("a", 2.0, t2),                     # later version wins
        ("b", float("nan"), t2), ("b", float("nan"), t2),   # equal repeats (NaN equals NaN) stay once
        ("c", 1.0, t2), ("c", 3.0, t2),                     # conflicting latest versions drop the id
        ("d", None, t1), ("d", None, t1),                   # nulls compare equal
    ]
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("id", T.StringType()), T.StructField("price", T.DoubleType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]))
    got = {r["id"]: r["price"] for r in latest_version(df).collect()}
    assert set(got) == {"a", "b", "d"} and got["a"] == 2.0 and math.isnan(got["b"]) and got["d"] is None


def test_feed_line_rules(spark):
    # Made-up feed lines covering each rule.
    lines = [
        RIDE_LAYOUT.header,
        '1.5,Swift,1788757290136,"Mill Yard, Gate C",North Arcade,9.5,1,abc,p,Swift Pool',
        "1.5,Swift,1788757290136,A,B,NaN,,abc2,p,\r",
        "",
        "1.5,Swift,,A,B,9,1,x,p,n",
        "1.5,Swift,12..5,A,B,9,1,x,p,n",
        "1,5,Swift,1788757290136,A,B,9,1,x,p,n",
        "n/a,Swift,1788757290136,A,B,9,1,x,p,n",
    ]
    df = spark.createDataFrame(
        [(i, "rides", "f.csv", i + 1, line) for i, line in enumerate(lines)],
        "line_id long, feed string, file_name string, line_no int, line string",
    )
    good = parse_lines(df, RIDE_LAYOUT).orderBy("line_no").collect()
    assert [r["line_no"] for r in good] == [2, 3]
    assert good[0]["destination"] == "Mill Yard, Gate C"
    assert math.isnan(good[1]["price"]) and good[1]["surge_multiplier"] is None and good[1]["name"] is None
    bad = {r["line_no"]: r["reason"] for r in rejected_lines(df).collect()}
    assert bad == {5: "missing_time", 6: "bad_number", 7: "field_count", 8: "bad_number"}


def _grid_rows(n, seed):
    import random

    rnd = random.Random(seed)
    # Integer-valued features make many exact distance ties.
    return [(f"r{seed}-{i}", float(rnd.randint(0, 30)), float(rnd.randint(0, 6)), float(rnd.randint(0, 3)),
             rnd.choice(["a", "b"]), float(rnd.randint(0, 50))) for i in range(n)]


def test_grid_search_equals_full_scan_with_ties(spark):
    schema = "id string, x double, y double, z double, c string, label double"
    train = spark.createDataFrame(_grid_rows(600, 1) + [("far", 1000.0, 0.0, 0.0, "a", 1.0)], schema)
    test = spark.createDataFrame(_grid_rows(80, 2) + [("lonely", -500.0, 3.0, 1.0, "b", 2.0)], schema)
    spec = D.FeatureSpec(("x", "y", "z"), ("c",))

    def dist(a, b):
        return D.mixed(spec, a, b)

    cols = list(spec.columns)
    full = NB.ranked_neighbors(test, train, dist, cols, 7, strategy="scan")
    grid = pruned_neighbors(test, train, cols, list(spec.numeric), dist, 7, spec.numeric_weight, dims=2)
    def key(r):
        return (r["query_id"], r["neighbor_id"], round(r["dist"], 12), r["rank"])

    a = sorted(map(key, full.collect()))
    b = sorted(map(key, grid.collect()))
    assert a == b and len(a) > 81 * 7


def test_approximate_neighbors_recall(spark):
    schema = "id string, x double, y double, z double, c string, label double"
    train = spark.createDataFrame(_grid_rows(800, 3), schema)
    test = spark.createDataFrame(_grid_rows(60, 4), schema)
    spec = D.FeatureSpec(("x", "y", "z"), ("c",))

    def dist(a, b):
        return D.mixed(spec, a, b)

    cols = list(spec.columns)
    exact = NB.ranked_neighbors(test, train, dist, cols, 10, strategy="scan")
    kth = {r[0]: r[1] for r in exact.groupBy("query_id").agg(F.max("dist")).collect()}
    approx = approximate_neighbors(test, train, cols, list(spec.numeric), dist, 10, dims=3).collect()
    per_q = {}
    for r in approx:
        per_q.setdefault(r["query_id"], []).append(r["dist"] <= kth[r["query_id"]] + 1e-12)
    assert len(per_q) == 60 and all(len(v) >= 10 for v in per_q.values())
    good = sum(1 for v in per_q.values() if sum(v) / len(v) >= 0.8)
    assert good >= 0.9 * len(per_q)
