"""Reference SQL (DuckDB dialect) for the diagnostics in :mod:`nearfare.plans.insights`."""

from __future__ import annotations

from nearfare.plans.fares_sql import LABELED_RIDES_SQL, MIXED_DIST_SQL, SLOT_READINGS_SQL, SPLIT_CTES, labeled_sql

WEATHER_COVERAGE_BY_SLOT_SQL = f"""
SELECT location, day, count(*) AS covered_slots, count(*) / 48.0e0 AS coverage
FROM ({SLOT_READINGS_SQL}) GROUP BY location, day
"""

_K10 = """
kk AS (SELECT least(10, count(*)) AS k FROM train),
ranked AS (SELECT *, rank() OVER (PARTITION BY query_id ORDER BY dist) AS rk FROM pairs),
nb AS (SELECT ranked.* FROM ranked, kk WHERE rk <= kk.k),
pred AS (
  SELECT query_id, round_even(sum(neighbor_label) * 100.0e0 / count(*), 0) / 100 AS prediction,
         count(*) AS neighbor_count, stddev_pop(neighbor_label) AS fare_sd,
         min(neighbor_label) AS fare_min, max(neighbor_label) AS fare_max
  FROM nb GROUP BY query_id
)
"""

_PAIRS = f"""
pairs AS (
  SELECT t.id AS query_id, r.id AS neighbor_id, t.label AS actual, r.label AS neighbor_label, {MIXED_DIST_SQL} AS dist
  FROM test t, train r
)
"""

NEIGHBOR_FARE_SPREAD_SQL = f"""
WITH labeled AS ({LABELED_RIDES_SQL}),
{SPLIT_CTES},
{_PAIRS},
{_K10}
SELECT t.id, round_even(t.label * 100, 0) / 100 AS actual, p.prediction,
       CAST(coalesce(p.neighbor_count, 0) AS BIGINT) AS neighbor_count, p.fare_sd, p.fare_min, p.fare_max
FROM test t LEFT JOIN pred p ON p.query_id = t.id
"""

FARE_ERROR_BY_HOUR_SQL = f"""
WITH labeled AS ({labeled_sql(extra=', r.time_stamp')}),
train AS (SELECT * EXCLUDE (time_stamp) FROM labeled WHERE time_stamp < 1790571600000),
test AS (SELECT * EXCLUDE (time_stamp) FROM labeled WHERE time_stamp >= 1790571600000),
{_PAIRS},
{_K10}
SELECT t.hour, t.cab_type, count(*) AS test_rows,
       CASE WHEN count(p.prediction) > 0 THEN
         round(sum(CAST(round_even(abs(round_even(t.label * 100, 0) / 100 - p.prediction) * 100, 0) AS BIGINT))
               / (count(p.prediction) * 100.0e0), 6) END AS mae
FROM test t LEFT JOIN pred p ON p.query_id = t.id
GROUP BY t.hour, t.cab_type
"""
