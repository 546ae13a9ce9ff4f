"""Reference SQL (DuckDB dialect) for the jobs in :mod:`nearfare.plans.weather_effects`."""

from __future__ import annotations

from nearfare.plans.fares_sql import CURRENT_RIDES_SQL, FILLED_RIDES_SQL, LABELED_RIDES_SQL, MISMATCH_SQL, NUMERIC, RIDE_SLOT_MS, sweep_sql

_WITH_WEATHER = f"""
WITH rides AS (
  SELECT *, {RIDE_SLOT_MS} FROM ({FILLED_RIDES_SQL.format(src='(' + CURRENT_RIDES_SQL + ')')})
  WHERE NOT isnan(price) AND price > -1
),
readings AS (
  SELECT coalesce(location, '') AS place, time_stamp AS weather_time, coalesce(temp, 0) AS temp, coalesce(clouds, 0) AS clouds,
         coalesce(pressure, 0) AS pressure, coalesce(rain, 0) AS rain, coalesce(humidity, 0) AS humidity, coalesce(wind, 0) AS wind
  FROM weather_readings
  QUALIFY row_number() OVER (PARTITION BY coalesce(location, ''), time_stamp
    ORDER BY coalesce(temp, 0), coalesce(clouds, 0), coalesce(pressure, 0), coalesce(rain, 0), coalesce(humidity, 0), coalesce(wind, 0)) = 1
),
matched AS (
  SELECT r.*, w.*, (r.time_stamp - w.weather_time * 1000) // 1000 AS age_s
  FROM rides r ASOF LEFT JOIN readings w ON r.source = w.place AND r.time_stamp >= w.weather_time * 1000
)
"""

RIDE_WEATHER_AS_OF_SQL = _WITH_WEATHER + """
SELECT id, source, time_stamp, price, weather_time, age_s, temp, clouds, pressure, rain, humidity, wind FROM matched
"""

SURGE_BY_WEATHER_SQL = _WITH_WEATHER + """
SELECT lower(trim(cab_type, ' ')) AS cab_type, hour, rain > 0 AND NOT isnan(rain) AS raining, count(*) AS rides,
       count(*) FILTER (surge_multiplier > 1 AND NOT isnan(surge_multiplier)) AS surged_rides,
       count(*) FILTER (surge_multiplier > 1 AND NOT isnan(surge_multiplier)) / count(*) AS surge_share, avg(price) AS mean_price
FROM matched WHERE age_s <= 3600 GROUP BY ALL
"""

_SPLIT = f"""WITH labeled AS ({LABELED_RIDES_SQL}),
numbered AS (SELECT *, row_number() OVER (ORDER BY md5('split:42:' || id), id) AS p, count(*) OVER () AS n FROM labeled),
test AS (SELECT * FROM numbered WHERE p <= n - floor(0.8e0 * n)),
train AS (SELECT * FROM numbered WHERE p > n - floor(0.8e0 * n))"""
_SQUARES = " + ".join(f"CAST(t.{c} - r.{c} AS DOUBLE) * CAST(t.{c} - r.{c} AS DOUBLE)" for c in NUMERIC if c != "surge_multiplier")
_DISTANCE = f"(sqrt({_SQUARES}) * (8.0e0 / 13.0e0) + CAST({MISMATCH_SQL} AS DOUBLE) / 13.0e0)"

SURGE_AWARE_SWEEP_SQL = f"""
SELECT a.k_requested, a.k, (SELECT CAST(floor(0.8e0 * count(*)) AS BIGINT) FROM ({LABELED_RIDES_SQL})) AS train_rows,
       a.test_rows, a.mae, b.mae AS mae_with_surge
FROM ({sweep_sql(_SPLIT, _DISTANCE)}) a JOIN ({sweep_sql(_SPLIT)}) b USING (k_requested)
"""
