"""Reports on the feeds over made-up rides: right counts, and tasks whose number grows with the rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from nearfare import session
from nearfare.plans import feeds
from nearfare.sources.tables import RIDES_SCHEMA, WEATHER_SCHEMA

LANDED = [datetime(2026, 9, day) for day in (1, 2, 3)]


@pytest.fixture
def folder(spark, tmp_path):
    def ride(i, landed, price=7.0, distance=1.0):
        return (distance, "Uber", i, "Ost", None, price, 1.0, f"ride-{i}", " ", "é", landed)

    rides = [ride(i, LANDED[0]) for i in range(400)]
    rides += [ride(1, LANDED[0]), ride(2, LANDED[1], float("nan")), ride(2, LANDED[1], float("nan")), ride(3, LANDED[2], None, -0.0), ride(3, LANDED[2], None, 0.0)]
    spark.createDataFrame(rides, RIDES_SCHEMA).write.parquet(f"{tmp_path}/cab_rides.parquet")
    spark.createDataFrame([], WEATHER_SCHEMA).write.parquet(f"{tmp_path}/weather_readings.parquet")
    return str(tmp_path)


def _plan_of_small_tasks(spark, monkeypatch, report, folder) -> str:
    monkeypatch.setattr(session, "TASK_ROWS", 10)
    return report(spark, folder)._jdf.queryExecution().executedPlan().toString()


def test_repeated_rides_and_their_versions(spark, folder, monkeypatch):
    got = {tuple(row) for row in feeds.duplicate_ride_ids(spark, folder).collect()}
    assert got == {("ride-1", 2, 1, LANDED[0], LANDED[0]), ("ride-2", 3, 2, LANDED[0], LANDED[1]), ("ride-3", 3, 2, LANDED[0], LANDED[2])}
    assert ", 41), REPARTITION_BY_NUM" in _plan_of_small_tasks(spark, monkeypatch, feeds.duplicate_ride_ids, folder)


def test_profile_of_every_column(spark, folder, monkeypatch):
    got = {tuple(row)[:2]: tuple(row)[2:] for row in feeds.feed_quality_report(spark, folder).collect()}
    assert len(got) == len(RIDES_SCHEMA) + len(WEATHER_SCHEMA)
    assert got["cab_rides", "price"] == (405, 2, 2, 0, 2)
    assert got["cab_rides", "distance"] == (405, 0, 0, 0, 2)
    assert got["cab_rides", "source"] == (405, 405, 0, 0, 0)
    assert got["cab_rides", "product_id"] == (405, 0, 0, 405, 1)
    assert got["cab_rides", "id"] == (405, 0, 0, 0, 400)
    assert got["weather_readings", "temp"] == (0, 0, 0, 0, 0)
    assert _plan_of_small_tasks(spark, monkeypatch, feeds.feed_quality_report, folder).count(", 41), REPARTITION_BY_NUM") >= 2
