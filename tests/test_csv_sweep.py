"""The fare sweep that starts from CSV files, on small files that the test writes."""

from __future__ import annotations

import hashlib

import pytest

from nearfare.plans.fares import fare_sweep_from_csv
from nearfare.sources.feed_lines import RIDE_LAYOUT, WEATHER_LAYOUT


def test_sweep_reads_labels_and_scores_csv_files(spark, tmp_path):
    fares = {f"ride-{i}": 10.0 + i * i for i in range(10)}

    def line(name, fare):
        return f"{fare / 10},Swift,1544952607890,North End,Harbour,{fare},1,{name},p1,Shared"

    rides = [line(*ride) for ride in fares.items()]
    # Made-up faults: a repeat, an id with two fares, a ride without a fare, one without weather, and broken lines.
    rides += [rides[0], line("twice", 5.0), line("twice", 6.0), line("free", 7.0).replace(",7.0,", ",,")]
    rides += [line("dry", 8.0).replace("Harbour", "Elsewhere"), "n/a,too,short", ""]
    for part in (0, 1):
        folder = tmp_path / "rides" / f"day-{part}"
        folder.mkdir(parents=True)
        (folder / "drop.csv").write_text("\n".join([RIDE_LAYOUT.header, *rides[part::2]]) + "\n")
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather" / "drop.csv").write_text(f"{WEATHER_LAYOUT.header}\n40.5,Harbour,0.5,1000,,1544952607,0.5,3\r\n")

    order = sorted(fares, key=lambda name: (hashlib.md5(f"split:42:{name}".encode()).hexdigest(), name))
    test, train = order[:2], order[2:]
    expected = {}
    for k in (5, 8):
        errors = []
        for name in test:
            # The rides differ in nothing but distance, which grows with the fare.
            radius = sorted(abs(fares[x] - fares[name]) for x in train)[k - 1]
            near = [fares[x] for x in train if abs(fares[x] - fares[name]) <= radius]
            errors.append(abs(round(sum(near) / len(near), 2) - fares[name]))
        expected[k] = sum(errors) / len(errors)

    got = fare_sweep_from_csv(spark, str(tmp_path / "rides"), str(tmp_path / "weather")).orderBy("k_requested").collect()
    assert [(r.k_requested, r.k, r.rows_available, r.train_rows, r.test_rows) for r in got] == [
        (5, 5, 10, 8, 2), (10, 8, 10, 8, 2), (50, 8, 10, 8, 2), (100, 8, 10, 8, 2)
    ]
    assert [r.mae for r in got] == pytest.approx([expected[r.k] for r in got], abs=1e-6)
