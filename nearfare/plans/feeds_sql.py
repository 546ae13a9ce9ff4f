"""Reference SQL (DuckDB dialect) for the feed jobs of :mod:`nearfare.plans.feeds`.

DuckDB's regular expressions have no look-ahead, so the field split here treats a
quoted run as a whole field only when it is followed by a comma or the line end,
expressed with an explicit alternation instead.
"""

from __future__ import annotations

from nearfare.plans.fares_sql import CURRENT_RIDES_SQL, FILLED_RIDES_SQL, LABELED_RIDES_SQL, WEATHER_SLOT_S

_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"
_RIDE_HEADER = "distance,cab_type,time_stamp,destination,source,price,surge_multiplier,id,product_id,name"
_WEATHER_HEADER = "temp,location,clouds,pressure,rain,time_stamp,humidity,wind"


def _classified(feed: str, header: str, n: int, time_idx: int, numeric_idx: list[int]) -> str:
    num_ok = " AND ".join(
        f"(f[{i}] = '' OR f[{i}] = 'NaN' OR regexp_full_match(f[{i}], '{_DECIMAL}'))" for i in numeric_idx
    )
    return f"""
SELECT *, CASE
    WHEN txt = '' OR txt = '{header}' THEN 'skip'
    WHEN len(f) <> {n} THEN 'field_count'
    WHEN f[{time_idx}] = '' THEN 'missing_time'
    WHEN NOT (regexp_full_match(f[{time_idx}], '{_INTEGER}') AND TRY_CAST(f[{time_idx}] AS BIGINT) IS NOT NULL
              AND {num_ok}) THEN 'bad_number'
  END AS reason
FROM (
  SELECT *, list_transform(
      regexp_extract_all(',' || txt, ',("[^"]*"|[^,]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                THEN substring(x, 2, length(x) - 2) ELSE x END) AS f
  FROM (
    SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS txt
    FROM raw_feed_lines WHERE feed = '{feed}'
  )
)
"""


_RIDES_CLASSIFIED = _classified("rides", _RIDE_HEADER, 10, 3, [1, 6, 7])
_WEATHER_CLASSIFIED = _classified("weather", _WEATHER_HEADER, 8, 6, [1, 3, 4, 5, 7, 8])


def _nz(i: int, t: str | None = None) -> str:
    v = f"f[{i}]" if t is None else f"TRY_CAST(f[{i}] AS {t})"
    return f"CASE WHEN f[{i}] <> '' THEN {v} END"


READ_RIDES_SQL = f"""
SELECT file_name, line_no, {_nz(1, 'FLOAT')} AS distance, {_nz(2)} AS cab_type, {_nz(3, 'BIGINT')} AS time_stamp,
       {_nz(4)} AS destination, {_nz(5)} AS source, {_nz(6, 'DOUBLE')} AS price,
       {_nz(7, 'DOUBLE')} AS surge_multiplier, {_nz(8)} AS id, {_nz(10)} AS name
FROM ({_RIDES_CLASSIFIED}) WHERE reason IS NULL
"""

READ_WEATHER_SQL = f"""
SELECT file_name, line_no, {_nz(1, 'FLOAT')} AS temp, {_nz(2)} AS location, {_nz(3, 'FLOAT')} AS clouds,
       {_nz(4, 'FLOAT')} AS pressure, {_nz(5, 'FLOAT')} AS rain, {_nz(6, 'BIGINT')} AS time_stamp,
       {_nz(7, 'FLOAT')} AS humidity, {_nz(8, 'FLOAT')} AS wind
FROM ({_WEATHER_CLASSIFIED}) WHERE reason IS NULL
"""

QUARANTINE_BAD_FEED_LINES_SQL = f"""
SELECT line_id, feed, file_name, line_no, reason, line FROM ({_RIDES_CLASSIFIED}) WHERE reason <> 'skip'
UNION ALL
SELECT line_id, feed, file_name, line_no, reason, line FROM ({_WEATHER_CLASSIFIED}) WHERE reason <> 'skip'
"""

DUPLICATE_RIDE_IDS_SQL = """
SELECT id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cab_rides c2 WHERE c2.id IS NOT DISTINCT FROM c.id)) AS versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM cab_rides c GROUP BY id HAVING count(*) > 1
"""

DEDUPE_RIDES_SQL = f"SELECT * FROM ({CURRENT_RIDES_SQL})"

UNMATCHED_RIDES_BY_PLACE_SQL = f"""
WITH priced AS (
  SELECT * FROM ({FILLED_RIDES_SQL.format(src='(' + CURRENT_RIDES_SQL + ')')}) WHERE NOT isnan(price) AND price > -1
),
lab AS ({LABELED_RIDES_SQL})
SELECT source, count(*) AS priced_rides, CAST(coalesce(any_value(m.matched), 0) AS BIGINT) AS matched,
       count(*) - CAST(coalesce(any_value(m.matched), 0) AS BIGINT) AS unmatched,
       coalesce(any_value(m.matched), 0) / count(*) AS match_rate
FROM priced LEFT JOIN (SELECT source, count(*) AS matched FROM lab GROUP BY source) m USING (source)
GROUP BY source
"""

WEATHER_SLOT_CONFLICTS_SQL = f"""
SELECT location, day, hour, half, count(*) AS readings,
       count(DISTINCT (temp, clouds, pressure, rain, humidity, wind)) AS distinct_readings,
       CAST(max(temp) AS DOUBLE) - CAST(min(temp) AS DOUBLE) AS temp_spread
FROM (
  SELECT *, {WEATHER_SLOT_S} FROM (
    SELECT coalesce(temp, 0::FLOAT) AS temp, coalesce(location, '') AS location,
           coalesce(clouds, 0::FLOAT) AS clouds, coalesce(pressure, 0::FLOAT) AS pressure,
           coalesce(rain, 0::FLOAT) AS rain, time_stamp, coalesce(humidity, 0::FLOAT) AS humidity,
           coalesce(wind, 0::FLOAT) AS wind
    FROM weather_readings
  )
)
GROUP BY location, day, hour, half
HAVING count(DISTINCT (temp, clouds, pressure, rain, humidity, wind)) > 1
"""


def _profile(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        nans = f"count_if(isnan({name}))" if kind == "float" else "0"
        blanks = f"count_if(regexp_full_match({name}, '\\s*'))" if kind == "text" else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
            f"count_if({name} IS NULL) AS nulls, CAST({nans} AS BIGINT) AS nans, CAST({blanks} AS BIGINT) AS blanks, "
            f"count(DISTINCT {name}) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


FEED_QUALITY_REPORT_SQL = _profile("cab_rides", [
    ("distance", "float"), ("cab_type", "text"), ("time_stamp", "int"), ("destination", "text"), ("source", "text"),
    ("price", "float"), ("surge_multiplier", "float"), ("id", "text"), ("product_id", "text"), ("name", "text"),
    ("landed_at", "ts"),
]) + "\nUNION ALL\n" + _profile("weather_readings", [
    ("temp", "float"), ("location", "text"), ("clouds", "float"), ("pressure", "float"), ("rain", "float"),
    ("time_stamp", "int"), ("humidity", "float"), ("wind", "float"), ("landed_at", "ts"),
])

UNKNOWN_PRODUCTS_SQL = """
SELECT product_id, name, count(*) AS rides, count(DISTINCT id) AS distinct_ids
FROM cab_rides r
WHERE product_id IS NULL OR NOT EXISTS (SELECT 1 FROM cab_products p WHERE p.product_id = r.product_id)
GROUP BY product_id, name
"""

LATE_ARRIVALS_REPORT_SQL = """
SELECT feed, event_date, count(*) AS rows, count_if(delay_us > 3600000000) AS late_rows,
       CAST(floor(max(delay_us) / 1000000.0e0) AS BIGINT) AS max_delay_s
FROM (
  SELECT 'rides' AS feed, CAST(make_timestamp((time_stamp - 18000000) * 1000) AS DATE) AS event_date,
         epoch_us(landed_at) - time_stamp * 1000 AS delay_us FROM cab_rides
  UNION ALL
  SELECT 'weather', CAST(make_timestamp((time_stamp - 18000) * 1000000) AS DATE),
         epoch_us(landed_at) - time_stamp * 1000000 FROM weather_readings
)
GROUP BY feed, event_date
"""

BUCKETIZE_SQL = """
SELECT id, distance, CASE
    WHEN distance IS NULL OR isnan(distance) OR distance < 0 THEN NULL
    WHEN distance < 1 THEN 'very_short' WHEN distance < 2 THEN 'short' WHEN distance < 4 THEN 'medium'
    WHEN distance < 8 THEN 'long' ELSE 'very_long' END AS band
FROM cab_rides
"""
