"""Estimates: missing weather measures against all distances, and fares from the fitted model. All rows are made up."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from nearfare.operators import neighbors
from nearfare.plans.fare_model import fit_fare_model, predict_fares

MEASURES = ["temp", "clouds", "pressure", "rain", "humidity", "wind"]


def _readings() -> list[dict]:
    draw = random.Random(6)
    rows = []
    for i in range(150):
        values = {m: float(np.float32(draw.randrange(20) / 4)) for m in MEASURES}
        for m in draw.sample(MEASURES, k=draw.choice([0, 0, 0, 1, 2])):
            values[m] = draw.choice([None, float("nan")])
        rows.append({"location": draw.choice(["Ost", "é", None]), "time_stamp": 1_789_000_000 + 1800 * draw.randrange(300), "landed_at": datetime(2026, 9, 8), **values})
    return [*rows, rows[0] | {"landed_at": datetime(2026, 9, 9)}, {k: None for k in MEASURES} | {"location": "", "time_stamp": 5, "landed_at": datetime(2026, 9, 8)}]


def _completed(rows: list[dict]) -> list[tuple]:
    own = set()
    for row in rows:
        values = [None if row[m] is None or math.isnan(row[m]) else row[m] for m in MEASURES]
        values[3] = values[3] or 0.0
        own.add((row["location"] or "", row["time_stamp"], *values))

    def context(row):
        at = datetime.fromtimestamp(row[1], UTC) - timedelta(hours=5)
        return (row[0], at.weekday()), (at.hour, 1 + at.minute // 30)

    complete, out = [row for row in own if None not in row], []
    for row in own:
        have = [i for i in range(2, 8) if row[i] is not None]
        texts, slot = context(row)
        n, distances = 2 + len(have), []
        for other in complete:
            other_texts, other_slot = context(other)
            squares = sum((a - b) ** 2 for a, b in zip(slot, other_slot, strict=True)) + sum(float(np.float32(row[i]) - np.float32(other[i])) ** 2 for i in have)
            distances.append(math.sqrt(squares) * n / (n + 2) + sum(a != b for a, b in zip(texts, other_texts, strict=True)) / (n + 2))
        radius = sorted(distances)[min(5, len(complete)) - 1] + 1e-9 if complete else -1
        near = [other for other, distance in zip(complete, distances, strict=True) if distance <= radius]
        filled = [row[i] if row[i] is not None else sum(x[i] for x in near) / len(near) if near else None for i in range(2, 8)]
        out.append((*row[:2], *(None if x is None else round(x, 4) for x in filled), row.count(None)))
    return sorted(out, key=repr)


RIDES = (
    "id string, distance float, cab_type string, day string, hour int, destination string, source string, surge_multiplier double, "
    "name string, temp float, clouds float, pressure float, rain float, humidity float, wind float, label double"
)


def test_fitted_model_knows_products_and_survives_odd_rides(spark, tmp_path):
    draw = random.Random(8)
    prices = {"Small": (3, 1.5), "Large": (8, 4.0), "": (5, 2.0)}
    rows = []
    for i in range(600):
        name, distance, surge = draw.choice(list(prices)), draw.randrange(1, 80) / 10, draw.choice([1.0, 1.0, 1.5])
        fare = surge * (prices[name][0] + prices[name][1] * distance)
        rows.append((str(i), distance, "Metro", "MONDAY", i % 24, "A", draw.choice(["B", ""]), surge, name, 60.0, 0.5, 1000.0, 0.0, float("nan"), 3.0, fare))
    model = fit_fare_model(spark.createDataFrame(rows[:500], RIDES))
    model.save(str(tmp_path / "model"))
    nan = float("nan")
    odd = [("odd", nan, "New", "FRIDAY", 3, "?", "?", nan, "Unseen", nan, nan, float("inf"), nan, nan, nan, nan)]
    got = {r.id: r.predicted_fare for r in predict_fares(PipelineModel.load(str(tmp_path / "model")), spark.createDataFrame(rows[500:] + odd, RIDES)).collect()}
    assert max(abs(got[row[0]] - row[-1]) for row in rows[500:]) < 0.5
    assert math.isfinite(got["odd"])
