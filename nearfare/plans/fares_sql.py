"""Reference SQL (DuckDB dialect) stating what the fare jobs return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare with the Spark results. They are written for clarity,
not speed: ``row_number`` over the whole table and a full cross product.
"""

from __future__ import annotations


def _slot(t: str) -> str:
    """day/hour/half select-list for a shifted epoch-ms expression ``t``."""
    mod_day = f"((({t}) % 86400000 + 86400000) % 86400000)"
    mod_hour = f"((({t}) % 3600000 + 3600000) % 3600000)"
    return (
        f"['MONDAY','TUESDAY','WEDNESDAY','THURSDAY','FRIDAY','SATURDAY','SUNDAY']"
        f"[((((({t}) - {mod_day}) // 86400000 + 3) % 7 + 7) % 7) + 1] AS day, "
        f"CAST({mod_day} // 3600000 AS INTEGER) AS hour, "
        f"CAST(CASE WHEN {mod_hour} // 60000 < 30 THEN 1 ELSE 2 END AS INTEGER) AS half"
    )


RIDE_SLOT_MS = _slot("time_stamp - 18000000")
WEATHER_SLOT_S = _slot("time_stamp * 1000 - 18000000")

# Ride versions: keep the latest landed rows per id; drop ids whose latest rows differ.
CURRENT_RIDES_SQL = """
SELECT * EXCLUDE (_mx) FROM (
  SELECT w.* FROM (
    SELECT *, max(landed_at) OVER (PARTITION BY id) AS _mx FROM cab_rides
  ) w
  JOIN (
    SELECT id FROM (
      SELECT DISTINCT * FROM (
        SELECT * FROM (SELECT *, max(landed_at) OVER (PARTITION BY id) AS _m2 FROM cab_rides) WHERE landed_at = _m2
      )
    ) GROUP BY id HAVING count(*) = 1
  ) ok USING (id)
  WHERE w.landed_at = w._mx
  QUALIFY row_number() OVER (PARTITION BY w.id) = 1
)
"""

FILLED_RIDES_SQL = """
SELECT coalesce(distance, 0::FLOAT) AS distance, coalesce(cab_type, '') AS cab_type, time_stamp,
       coalesce(destination, '') AS destination, coalesce(source, '') AS source,
       coalesce(price, -1::DOUBLE) AS price, coalesce(surge_multiplier, 1::DOUBLE) AS surge_multiplier,
       id, product_id, coalesce(name, '') AS name, landed_at
FROM {src}
"""

SLOT_READINGS_SQL = f"""
SELECT location, day, hour, half, time_stamp, temp, clouds, pressure, rain, humidity, wind FROM (
  SELECT *, {WEATHER_SLOT_S} FROM (
    SELECT coalesce(temp, 0::FLOAT) AS temp, coalesce(location, '') AS location,
           coalesce(clouds, 0::FLOAT) AS clouds, coalesce(pressure, 0::FLOAT) AS pressure,
           coalesce(rain, 0::FLOAT) AS rain, time_stamp, coalesce(humidity, 0::FLOAT) AS humidity,
           coalesce(wind, 0::FLOAT) AS wind
    FROM weather_readings
  )
)
QUALIFY row_number() OVER (PARTITION BY location, day, hour, half
                           ORDER BY time_stamp, temp, clouds, pressure, rain, humidity, wind) = 1
"""

LABELED_RIDES_SQL = f"""
WITH cur AS ({CURRENT_RIDES_SQL}),
filled AS ({FILLED_RIDES_SQL.format(src='cur')}),
rides AS (SELECT *, {RIDE_SLOT_MS} FROM filled WHERE NOT isnan(price) AND price > -1),
slots AS ({SLOT_READINGS_SQL})
SELECT r.id, r.distance, r.cab_type, r.day, r.hour, r.destination, r.source, r.surge_multiplier, r.name,
       s.temp, s.clouds, s.pressure, s.rain, s.humidity, s.wind, r.price AS label
FROM rides r JOIN slots s
  ON r.source = s.location AND r.day = s.day AND r.hour = s.hour AND r.half = s.half
"""

NUMERIC = ["distance", "hour", "surge_multiplier", "temp", "clouds", "pressure", "rain", "humidity", "wind"]
CATEGORICAL = ["cab_type", "day", "destination", "source", "name"]


def _sse(a: str, b: str) -> str:
    return " + ".join(f"CAST({a}.{c} - {b}.{c} AS DOUBLE) * CAST({a}.{c} - {b}.{c} AS DOUBLE)" for c in NUMERIC)


def _mismatch(a: str, b: str) -> str:
    return " + ".join(f"CAST({a}.{c} <> {b}.{c} AS INTEGER)" for c in CATEGORICAL)


EUCLID_SQL = f"sqrt({_sse('t', 'r')}) * (9.0e0 / 14.0e0)"
MISMATCH_SQL = _mismatch("t", "r")
MIXED_DIST_SQL = f"({EUCLID_SQL} + CAST({MISMATCH_SQL} AS DOUBLE) / 14.0e0)"

# The seeded 1% subset and its 80/20 split, as CTEs over `labeled`.
SPLIT_CTES = """
n_all AS (SELECT count(*) AS n FROM labeled),
subset AS (
  SELECT l.* EXCLUDE (p) FROM (
    SELECT *, row_number() OVER (ORDER BY md5('subset:42:' || id), id) AS p FROM labeled
  ) l, n_all WHERE l.p <= floor(0.01e0 * n_all.n)
),
m_all AS (SELECT count(*) AS m FROM subset),
ordered AS (SELECT *, row_number() OVER (ORDER BY md5('split:42:' || id), id) AS p FROM subset),
test AS (SELECT o.* EXCLUDE (p) FROM ordered o, m_all WHERE o.p <= m_all.m - floor(0.8e0 * m_all.m)),
train AS (SELECT o.* EXCLUDE (p) FROM ordered o, m_all WHERE o.p > m_all.m - floor(0.8e0 * m_all.m))
"""

PAIRS_CTE = f"""
pairs AS (
  SELECT t.id AS query_id, r.id AS neighbor_id, t.label AS actual, r.label AS neighbor_label,
         {MIXED_DIST_SQL} AS dist
  FROM test t, train r
)
"""

SWEEP_TAIL = """
n_train AS (SELECT count(*) AS nt FROM train),
ks AS (SELECT kr AS k_requested, CAST(least(kr, nt) AS INTEGER) AS k FROM (VALUES (5), (10), (50), (100)) v(kr), n_train),
ranked AS (SELECT *, rank() OVER (PARTITION BY query_id ORDER BY dist) AS rk FROM pairs),
nb AS (SELECT ks.k_requested, ks.k, ranked.* FROM ranked JOIN ks ON ranked.rk <= ks.k),
pred AS (
  SELECT k_requested, query_id, round_even(any_value(actual) * 100, 0) / 100 AS actual,
         round_even(sum(neighbor_label) * 100.0e0 / count(*), 0) / 100 AS prediction,
         count(*) AS neighbor_count, max(dist) AS kth_distance
  FROM nb GROUP BY k_requested, query_id
),
err AS (
  SELECT k_requested, count(*) AS errs,
         sum(CAST(round_even(abs(actual - prediction) * 100, 0) AS BIGINT)) AS cents
  FROM pred GROUP BY k_requested
)
"""

FARE_KNN_MAE_SWEEP_SQL = f"""
WITH labeled AS ({LABELED_RIDES_SQL}),
{SPLIT_CTES},
{PAIRS_CTE},
{SWEEP_TAIL}
SELECT ks.k_requested, ks.k, CAST(n_all.n AS BIGINT) AS rows_available, CAST(m_all.m AS BIGINT) AS rows_used,
       CAST(n_train.nt AS BIGINT) AS train_rows, CAST((SELECT count(*) FROM test) AS BIGINT) AS test_rows,
       CASE WHEN ks.k > 0 AND err.errs > 0 THEN round(err.cents / (err.errs * 100.0e0), 6) END AS mae
FROM ks LEFT JOIN err USING (k_requested), n_all, m_all, n_train
"""

FARE_KNN_PREDICTIONS_SQL = f"""
WITH labeled AS ({LABELED_RIDES_SQL}),
{SPLIT_CTES},
{PAIRS_CTE},
{SWEEP_TAIL}
SELECT t.id, round_even(t.label * 100, 0) / 100 AS actual, p.prediction,
       CAST(coalesce(p.neighbor_count, 0) AS BIGINT) AS neighbor_count, p.kth_distance,
       abs(round_even(t.label * 100, 0) / 100 - p.prediction) AS abs_error
FROM test t LEFT JOIN (SELECT * FROM pred WHERE k_requested = 5) p ON p.query_id = t.id
"""


def _slot_generic(t: str, hourly: bool) -> str:
    if not hourly:
        return _slot(t)
    return _slot(t).rsplit(", CAST(CASE", 1)[0] + ", CAST(1 AS INTEGER) AS half"


def labeled_sql(ride_seconds: bool = False, hourly: bool = False, extra: str = "") -> str:
    """Labelled rides; ``ride_seconds``/``hourly`` select the legacy slot rules."""
    ride_t = "time_stamp * 1000 - 18000000" if ride_seconds else "time_stamp - 18000000"
    slots = SLOT_READINGS_SQL.replace(WEATHER_SLOT_S, _slot_generic("time_stamp * 1000 - 18000000", hourly))
    return f"""
WITH cur AS ({CURRENT_RIDES_SQL}),
filled AS ({FILLED_RIDES_SQL.format(src='cur')}),
rides AS (SELECT *, {_slot_generic(ride_t, hourly)} FROM filled WHERE NOT isnan(price) AND price > -1),
slots AS ({slots})
SELECT r.id, r.distance, r.cab_type, r.day, r.hour, r.destination, r.source, r.surge_multiplier, r.name,
       s.temp, s.clouds, s.pressure, s.rain, s.humidity, s.wind, r.price AS label{extra}
FROM rides r JOIN slots s
  ON r.source = s.location AND r.day = s.day AND r.hour = s.hour AND r.half = s.half
"""


def sweep_sql(ctes: str, dist: str = MIXED_DIST_SQL, select: str | None = None) -> str:
    """Per-K MAE over CTEs that define ``train`` and ``test``."""
    sel = select or """
SELECT ks.k_requested, ks.k, CAST((SELECT count(*) FROM test) AS BIGINT) AS test_rows,
       CASE WHEN ks.k > 0 AND err.errs > 0 THEN round(err.cents / (err.errs * 100.0e0), 6) END AS mae
FROM ks LEFT JOIN err USING (k_requested)
"""
    return f"""
{ctes},
pairs AS (
  SELECT t.id AS query_id, r.id AS neighbor_id, t.label AS actual, r.label AS neighbor_label, {dist} AS dist
  FROM test t, train r WHERE {dist} IS NOT NULL
),
{SWEEP_TAIL}
{sel}
"""


_TIME_SPLIT = f"""
WITH labeled AS ({labeled_sql(extra=', r.time_stamp')}),
train AS (SELECT * EXCLUDE (time_stamp) FROM labeled WHERE time_stamp < 1790571600000),
test AS (SELECT * EXCLUDE (time_stamp) FROM labeled WHERE time_stamp >= 1790571600000)
"""

KNN_SWEEP_SQL = sweep_sql(_TIME_SPLIT.rstrip())

KNN_REGRESS_SQL = sweep_sql(_TIME_SPLIT.rstrip(), select="""
SELECT query_id AS id, actual, prediction, CAST(neighbor_count AS BIGINT) AS neighbor_count
FROM pred WHERE k_requested = 10
""").replace("(VALUES (5), (10), (50), (100))", "(VALUES (10))")

_FLAGSHIP = f"WITH labeled AS ({LABELED_RIDES_SQL}),\n{SPLIT_CTES}"

LEGACY_TIME_MODE_SQL = sweep_sql(
    f"WITH labeled AS ({labeled_sql(ride_seconds=True, hourly=True)}),\n{SPLIT_CTES}",
    select="""
SELECT ks.k_requested, ks.k, CAST((SELECT count(*) FROM labeled) AS BIGINT) AS rows_available,
       CAST((SELECT count(*) FROM test) AS BIGINT) AS test_rows,
       CASE WHEN ks.k > 0 AND err.errs > 0 THEN round(err.cents / (err.errs * 100.0e0), 6) END AS mae
FROM ks LEFT JOIN err USING (k_requested)
""")


def _scaled_ctes(kind: str) -> str:
    cols = []
    stats = []
    for c in NUMERIC:
        x = f"CAST({c} AS DOUBLE)"
        if kind == "z":
            stats.append(f"avg({x}) AS m_{c}, stddev_pop({x}) AS s_{c}")
            cols.append(f"CASE WHEN s_{c} = 0 THEN 0.0e0 ELSE ({x} - m_{c}) / s_{c} END AS {c}")
        else:
            stats.append(f"min({x}) AS lo_{c}, max({x}) AS hi_{c}")
            cols.append(f"CASE WHEN hi_{c} = lo_{c} THEN 0.0e0 ELSE ({x} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}")
    sel = ", ".join(cols)
    return f"""{_FLAGSHIP},
st AS (SELECT {', '.join(stats)} FROM train),
train_s AS (SELECT id, cab_type, day, destination, source, name, label, {sel} FROM train, st),
test_s AS (SELECT id, cab_type, day, destination, source, name, label, {sel} FROM test, st)"""


def _retarget(sql: str) -> str:
    return sql.replace("FROM test t, train r", "FROM test_s t, train_s r")


KNN_SWEEP_STANDARDIZED_SQL = _retarget(sweep_sql(_scaled_ctes("z")))
KNN_SWEEP_RANGE_SCALED_SQL = _retarget(sweep_sql(_scaled_ctes("range")))

_MANHATTAN = " + ".join(f"abs(CAST(t.{c} - r.{c} AS DOUBLE))" for c in NUMERIC)
_CAT = f"CAST({MISMATCH_SQL} AS DOUBLE) / 14.0e0"
_DOT = " + ".join(f"CAST(t.{c} AS DOUBLE) * CAST(r.{c} AS DOUBLE)" for c in NUMERIC)
_NT = " + ".join(f"CAST(t.{c} AS DOUBLE) * CAST(t.{c} AS DOUBLE)" for c in NUMERIC)
_NR = " + ".join(f"CAST(r.{c} AS DOUBLE) * CAST(r.{c} AS DOUBLE)" for c in NUMERIC)
_COS = f"(CASE WHEN sqrt({_NT}) * sqrt({_NR}) <> 0 THEN 1.0e0 - ({_DOT}) / (sqrt({_NT}) * sqrt({_NR})) END)"

KNN_SWEEP_BY_METRIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS metric, * FROM ({sweep_sql(_FLAGSHIP, dist)})"
    for name, dist in [
        ("euclidean", MIXED_DIST_SQL),
        ("manhattan", f"(({_MANHATTAN}) * (9.0e0 / 14.0e0) + {_CAT})"),
        ("cosine", f"({_COS} * (9.0e0 / 14.0e0) + {_CAT})"),
    ]
)

EVALUATION_REPORT_SQL = sweep_sql(_FLAGSHIP, select="""
SELECT ks.k_requested, CAST(m_all.m AS VARCHAR) || '/' || CAST(n_all.n AS VARCHAR) AS used,
       '1.00' AS percent_used, '80.00' AS train_percent, '20.00' AS test_percent,
       CAST(n_train.nt AS BIGINT) AS train_rows, CAST((SELECT count(*) FROM test) AS BIGINT) AS test_rows, ks.k,
       CASE WHEN ks.k > 0 AND err.errs > 0 THEN printf('%.2f', round(err.cents / (err.errs * 100.0e0), 2)) END
         AS average_error
FROM ks LEFT JOIN err USING (k_requested), m_all, n_all, n_train
""")

MAE_BY_GROUP_SQL = sweep_sql(_FLAGSHIP, select="""
SELECT t.source, count(*) AS test_rows,
       CASE WHEN count(p.prediction) > 0 THEN round(sum(CAST(round_even(abs(p.actual - p.prediction) * 100, 0) AS BIGINT))
                                           / (count(p.prediction) * 100.0e0), 6) END AS mae
FROM test t LEFT JOIN (SELECT * FROM pred WHERE k_requested = 5) p ON p.query_id = t.id
GROUP BY t.source
""")

KTH_DISTANCE_PROFILE_SQL = sweep_sql(_FLAGSHIP, select="""
SELECT k_requested, any_value(k) AS k, min(kth_distance) AS min_kth, max(kth_distance) AS max_kth,
       avg(kth_distance) AS avg_kth, avg(neighbor_count) AS avg_neighbors,
       count_if(neighbor_count > k) AS tied_queries
FROM pred JOIN ks USING (k_requested) WHERE k >= 1 GROUP BY k_requested
""")

SPLIT_BALANCE_REPORT_SQL = f"""{_FLAGSHIP}
SELECT side, count(*) AS rows, avg(label) AS mean_label, min(label) AS min_label, max(label) AS max_label,
       count(DISTINCT source) AS places
FROM (SELECT *, 'test' AS side FROM test UNION ALL SELECT *, 'train' AS side FROM train)
GROUP BY side
"""

STANDARDIZE_SQL = f"""
WITH labeled AS ({LABELED_RIDES_SQL}),
st AS (SELECT {', '.join(f'avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}' for c in NUMERIC)} FROM labeled)
SELECT id, {', '.join(f'CASE WHEN s_{c} = 0 THEN 0.0e0 ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS {c}' for c in NUMERIC)}
FROM labeled, st
"""

SCALE_RANGE_SQL = f"""
WITH labeled AS ({LABELED_RIDES_SQL}),
st AS (SELECT {', '.join(f'min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}' for c in NUMERIC)} FROM labeled)
SELECT id, {', '.join(f'CASE WHEN hi_{c} = lo_{c} THEN 0.0e0 ELSE (CAST({c} AS DOUBLE) - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}' for c in NUMERIC)}
FROM labeled, st
"""

FARE_BAND_CLASSIFY_SQL = f"""{_FLAGSHIP},
pairs AS (
  SELECT t.id AS query_id, r.label AS neighbor_label, {MIXED_DIST_SQL} AS dist FROM test t, train r
),
kk AS (SELECT least(10, count(*)) AS k FROM train),
nb AS (
  SELECT query_id, CASE WHEN neighbor_label < 10 THEN 0 WHEN neighbor_label < 20 THEN 1
                        WHEN neighbor_label < 35 THEN 2 ELSE 3 END AS b
  FROM (SELECT *, rank() OVER (PARTITION BY query_id ORDER BY dist) AS rk FROM pairs), kk WHERE rk <= kk.k
),
votes AS (
  SELECT query_id, arg_min(b, (-n, b)) AS b, sum(n) AS cnt FROM (SELECT query_id, b, count(*) AS n FROM nb GROUP BY ALL)
  GROUP BY query_id
)
SELECT t.id,
       ['low', 'mid', 'high', 'top'][CASE WHEN t.label < 10 THEN 0 WHEN t.label < 20 THEN 1
                                          WHEN t.label < 35 THEN 2 ELSE 3 END + 1] AS actual_band,
       ['low', 'mid', 'high', 'top'][v.b + 1] AS predicted_band,
       CAST(coalesce(v.cnt, 0) AS BIGINT) AS neighbor_count
FROM test t LEFT JOIN votes v ON v.query_id = t.id
"""
