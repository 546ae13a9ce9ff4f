"""Jobs with more pairs than a scan should hold find the same neighbours, without sending all rides to each machine. All rows are made up."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from nearfare.operators import neighbors, profile_search, pruned
from nearfare.plans import fares, variants
from nearfare.sources.tables import RIDES_SCHEMA, WEATHER_SCHEMA

PLACES = ["Ost", "é", ""]


@pytest.fixture(scope="module")
def feeds(spark, scratch):
    draw, start, landed = random.Random(5), fares.LAST_WEEK_START_MS, datetime(2026, 10, 9)
    rides = [
        {
            "id": f"ride-{i}", "distance": draw.randrange(1, 40) / 8, "cab_type": draw.choice("UL"), "time_stamp": start + 1_800_000 * draw.randrange(-336, 336),
            "source": draw.choice(PLACES), "destination": draw.choice(PLACES), "price": draw.choice([None, 7.5, 9.0, 12.25, 30.0]),
            "surge_multiplier": 1.0, "name": draw.choice("xy"), "product_id": "p", "landed_at": landed,
        }
        for i in range(1200)
    ]
    measures = ("temp", "clouds", "pressure", "rain", "humidity", "wind")
    weather = [
        {"location": place, "time_stamp": start // 1000 + 1800 * slot, "landed_at": landed} | {m: draw.randrange(20) / 4 for m in measures}
        for place in PLACES for slot in range(336)
    ]
    for name, rows, schema in (("cab_rides", rides, RIDES_SCHEMA), ("weather_readings", weather, WEATHER_SCHEMA)):
        ordered = [tuple(row[c] for c in schema.fieldNames()) for row in rows]
        spark.createDataFrame(ordered, schema).coalesce(1).write.parquet(f"{scratch}/feeds/{name}.parquet")
    return f"{scratch}/feeds"


@pytest.mark.parametrize("job", [variants.predict_unpriced_fares, variants.knn_cross_validation])
def test_many_pairs_give_the_result_of_a_scan(spark, feeds, monkeypatch, job):
    scanned = sorted(map(tuple, job(spark, feeds).collect()))
    monkeypatch.setattr(neighbors, "SCAN_PAIR_LIMIT", 0)
    monkeypatch.setattr(pruned, "pruned_neighbors", lambda *_, **__: pytest.fail("the grid holds all training rides in every task"))
    assert scanned and sorted(map(tuple, job(spark, feeds).collect())) == scanned


@pytest.mark.parametrize(
    ("job", "cell"),
    [
        (fares.knn_sweep, 300),
        (variants.approx_error_quantiles, 3),
        (variants.choose_k_on_validation, 3),
        (fares.evaluation_report, 3),
        (fares.fare_knn_mae_sweep, 3),
    ],
)
def test_profiles_in_several_cells_give_the_result_of_a_scan(spark, feeds, monkeypatch, job, cell):
    scanned = sorted(map(tuple, job(spark, feeds).collect()), key=str)
    monkeypatch.setattr(neighbors, "SCAN_PAIR_LIMIT", 0)
    monkeypatch.setattr(profile_search, "CELL_PROFILES", cell)
    assert scanned and sorted(map(tuple, job(spark, feeds).collect()), key=str) == scanned
