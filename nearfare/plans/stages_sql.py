"""Reference SQL (DuckDB dialect) for the single-step jobs of :mod:`nearfare.plans.stages`."""

from __future__ import annotations

from nearfare.plans.fares_sql import (
    EUCLID_SQL,
    FILLED_RIDES_SQL,
    LABELED_RIDES_SQL,
    MISMATCH_SQL,
    MIXED_DIST_SQL,
    NUMERIC,
    RIDE_SLOT_MS,
    SLOT_READINGS_SQL,
    SPLIT_CTES,
)

FILL_DEFAULTS_SQL = FILLED_RIDES_SQL.format(src="cab_rides")

DROP_UNPRICED_SQL = "SELECT * FROM cab_rides WHERE price IS NOT NULL AND NOT isnan(price) AND price > -1"

TIME_BUCKET_SQL = f"SELECT id, time_stamp, {RIDE_SLOT_MS} FROM cab_rides"

ONE_READING_PER_SLOT_SQL = SLOT_READINGS_SQL

_PRICED_JOIN = f"""
WITH filled AS ({FILLED_RIDES_SQL.format(src='cab_rides')}),
rides AS (SELECT *, {RIDE_SLOT_MS} FROM filled WHERE NOT isnan(price) AND price > -1),
slots AS ({SLOT_READINGS_SQL})
"""

JOIN_TIME_PLACE_SQL = _PRICED_JOIN + """
SELECT r.id, r.source, r.day, r.hour, r.half, s.time_stamp AS weather_time,
       s.temp, s.clouds, s.pressure, s.rain, s.humidity, s.wind
FROM rides r JOIN slots s ON r.source = s.location AND r.day = s.day AND r.hour = s.hour AND r.half = s.half
"""

LABELED_RECORDS_SQL = _PRICED_JOIN + """
SELECT r.id, r.distance, r.cab_type, r.day, r.hour, r.destination, r.source, r.surge_multiplier, r.name,
       s.temp, s.clouds, s.pressure, s.rain, s.humidity, s.wind, r.price AS label
FROM rides r JOIN slots s ON r.source = s.location AND r.day = s.day AND r.hour = s.hour AND r.half = s.half
"""

_SPLIT = f"WITH labeled AS ({LABELED_RIDES_SQL}),\n{SPLIT_CTES}"

SPLIT_SIZES_SQL = _SPLIT + """
SELECT CAST(n AS BIGINT) AS rows_available, CAST(floor(0.01e0 * n) AS BIGINT) AS rows_used,
       CAST(floor(0.8e0 * floor(0.01e0 * n)) AS BIGINT) AS train_rows,
       CAST(floor(0.01e0 * n) - floor(0.8e0 * floor(0.01e0 * n)) AS BIGINT) AS test_rows
FROM n_all
"""

TAKE_FRACTION_SQL = _SPLIT + "SELECT * FROM subset"
SAMPLE_EXACT_SQL = _SPLIT + "SELECT * FROM test"
SUBTRACT_ROWS_SQL = _SPLIT + "SELECT * FROM subset s WHERE NOT EXISTS (SELECT 1 FROM test t WHERE t.id = s.id)"
TRAIN_TEST_SPLIT_SQL = _SPLIT + """
SELECT id, 'test' AS side FROM test UNION ALL SELECT id, 'train' AS side FROM train
"""

TRAIN_VALIDATION_TEST_SPLIT_SQL = _SPLIT + """
SELECT id, CASE WHEN p <= m - floor(0.8e0 * m) THEN 'test'
                WHEN p <= m - floor(0.6e0 * m) THEN 'validation' ELSE 'train' END AS side
FROM ordered, m_all
"""

def _pair_select(expr: str, alias: str) -> str:
    return f"{_SPLIT}\nSELECT t.id AS query_id, r.id AS neighbor_id, {expr} AS {alias} FROM test t, train r"


PAIRWISE_DISTANCES_SQL = f"""{_SPLIT}
SELECT t.id AS query_id, r.id AS neighbor_id, t.label AS actual, r.label AS neighbor_label, {MIXED_DIST_SQL} AS dist
FROM test t, train r
"""
EUCLIDEAN_DISTANCE_SQL = _pair_select(EUCLID_SQL, "euclid")
CATEGORICAL_DISTANCE_SQL = f"""{_SPLIT}
SELECT t.id AS query_id, r.id AS neighbor_id, CAST({MISMATCH_SQL} AS INTEGER) AS mismatches,
       CAST({MISMATCH_SQL} AS DOUBLE) / 14.0e0 AS cat_dist
FROM test t, train r
"""
MIXED_DISTANCE_SQL = _pair_select(MIXED_DIST_SQL, "dist")
MANHATTAN_DISTANCE_SQL = _pair_select(" + ".join(f"abs(CAST(t.{c} - r.{c} AS DOUBLE))" for c in NUMERIC), "manhattan")

_DOT = " + ".join(f"CAST(t.{c} AS DOUBLE) * CAST(r.{c} AS DOUBLE)" for c in NUMERIC)
_NT = " + ".join(f"CAST(t.{c} AS DOUBLE) * CAST(t.{c} AS DOUBLE)" for c in NUMERIC)
_NR = " + ".join(f"CAST(r.{c} AS DOUBLE) * CAST(r.{c} AS DOUBLE)" for c in NUMERIC)
COSINE_EXPR_SQL = f"CASE WHEN sqrt({_NT}) * sqrt({_NR}) <> 0 THEN 1.0e0 - ({_DOT}) / (sqrt({_NT}) * sqrt({_NR})) END"
COSINE_DISTANCE_SQL = _pair_select(COSINE_EXPR_SQL, "cosine")

_RANKED = f"""{_SPLIT},
pairs AS (
  SELECT t.id AS query_id, r.id AS neighbor_id, t.label AS actual, r.label AS neighbor_label, {MIXED_DIST_SQL} AS dist
  FROM test t, train r
),
kk AS (SELECT CAST(least(5, count(*)) AS INTEGER) AS k FROM train),
ranked AS (SELECT *, rank() OVER (PARTITION BY query_id ORDER BY dist) AS rk FROM pairs),
kth AS (
  SELECT query_id, max(dist) AS kth_dist FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY dist, neighbor_id) AS rn FROM pairs
  ), kk WHERE rn <= kk.k GROUP BY query_id
),
nb AS (SELECT p.* FROM pairs p JOIN kth USING (query_id) WHERE p.dist <= kth.kth_dist)
"""

TOP_K_PER_KEY_SQL = f"""{_SPLIT},
pairs AS (SELECT t.id AS query_id, r.id AS neighbor_id, {MIXED_DIST_SQL} AS dist FROM test t, train r),
kk AS (SELECT least(5, count(*)) AS k FROM train)
SELECT query_id, neighbor_id, dist, CAST(rn AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY dist, neighbor_id) AS rn FROM pairs
), kk WHERE rn <= kk.k
"""

KTH_DISTANCE_SQL = _RANKED + "SELECT query_id, kth_dist FROM kth"

# Written as a threshold join on the k-th distance, independent of the rank() formulation.
NEAREST_NEIGHBORS_SQL = _RANKED + "SELECT query_id, neighbor_id, actual, neighbor_label, dist FROM nb"

NEIGHBOR_MEAN_SQL = _RANKED + """
SELECT query_id, round_even(any_value(actual) * 100, 0) / 100 AS actual,
       round_even(sum(neighbor_label) * 100.0e0 / count(*), 0) / 100 AS prediction,
       CAST(count(*) AS BIGINT) AS neighbor_count
FROM nb GROUP BY query_id
"""

PREDICTION_ERROR_SQL = _RANKED + """
SELECT query_id, actual, prediction, abs(actual - prediction) AS abs_error FROM (
  SELECT query_id, round_even(any_value(actual) * 100, 0) / 100 AS actual,
         round_even(sum(neighbor_label) * 100.0e0 / count(*), 0) / 100 AS prediction
  FROM nb GROUP BY query_id
)
"""

MEAN_ABSOLUTE_ERROR_SQL = _RANKED + """,
pred AS (
  SELECT query_id, abs(round_even(any_value(actual) * 100, 0) / 100
                     - round_even(sum(neighbor_label) * 100.0e0 / count(*), 0) / 100) AS e
  FROM nb GROUP BY query_id
)
SELECT kk.k, CAST((SELECT count(*) FROM test) AS BIGINT) AS test_rows,
       CASE WHEN kk.k > 0 AND (SELECT count(*) FROM pred) > 0
            THEN round((SELECT sum(CAST(round_even(e * 100, 0) AS BIGINT)) FROM pred)
                       / ((SELECT count(*) FROM pred) * 100.0e0), 6) END AS mae
FROM kk
"""
