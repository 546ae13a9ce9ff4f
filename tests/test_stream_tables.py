"""Tables that streams keep current, on made-up rides, readings and files."""

from __future__ import annotations

import os
from datetime import datetime

from nearfare.sources.feed_lines import WEATHER_LAYOUT
from nearfare.sources.tables import RIDES_SCHEMA, WEATHER_SCHEMA
from nearfare.streaming import feed_files, labeled_table


def test_many_small_files_take_one_batch(spark, tmp_path):
    for i in range(12):
        os.makedirs(tmp_path / f"in/weather/day-{i % 2}", exist_ok=True)
        (tmp_path / f"in/weather/day-{i % 2}/{i}.csv").write_text(f"{WEATHER_LAYOUT.header}\n1.5,Ost,0,1000,,{i},0.5,3\nbad\n")
    feed_files.ingest_feed_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"))
    log = feed_files.file_log(spark, str(tmp_path / "out")).collect()
    assert sorted((row.data_rows, row.bad_rows) for row in log) == [(1, 1)] * 12
    assert len(list((tmp_path / "out/files").glob("batch_id=*"))) == 1


def _ride(ride: str, price: float, day: int) -> tuple:
    own = {"id": ride, "price": price, "time_stamp": 0, "landed_at": datetime(2026, 9, day)}
    return tuple(own.get(name) for name in RIDES_SCHEMA.fieldNames())


def test_only_slots_with_another_reading_count_as_changed(spark, tmp_path):
    def readings(*rows: tuple[str, int]):
        own = [{"location": place, "time_stamp": at, "landed_at": datetime(2026, 9, 1)} for place, at in rows]
        return spark.createDataFrame([tuple(row.get(name) for name in WEATHER_SCHEMA.fieldNames()) for row in own], WEATHER_SCHEMA)

    week = 7 * 86_400
    first = labeled_table.merge_slots(spark, str(tmp_path), readings(("Ost", week), ("é", week)), 0)
    assert first.count() == 2
    later = labeled_table.merge_slots(spark, str(tmp_path), readings(("Ost", 2 * week), ("é", 0)), 1)
    assert [row.location for row in later.collect()] == ["é"]
    assert labeled_table.merge_slots(spark, str(tmp_path), readings(("Ost", 3 * week)), 2).isEmpty()
