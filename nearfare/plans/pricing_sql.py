"""Reference SQL (DuckDB dialect) for :mod:`nearfare.plans.pricing` and :mod:`nearfare.plans.drift`."""

from __future__ import annotations

from nearfare.plans.fares_sql import CURRENT_RIDES_SQL, FILLED_RIDES_SQL, NUMERIC, RIDE_SLOT_MS, SLOT_READINGS_SQL

_PRICED = f"SELECT * FROM ({CURRENT_RIDES_SQL}) WHERE price IS NOT NULL AND NOT isnan(price) AND price > -1"

SUSPECT_FARES_SQL = f"""
WITH rides AS (
  SELECT id, product_id, distance, price, coalesce(surge_multiplier, 1) AS surge, price / coalesce(surge_multiplier, 1) AS base
  FROM ({_PRICED})
  WHERE product_id IS NOT NULL AND isfinite(distance) AND isfinite(price)
    AND isfinite(coalesce(surge_multiplier, 1)) AND coalesce(surge_multiplier, 1) > 0
),
lines AS (
  SELECT product_id, regr_slope(base, distance::DOUBLE) AS slope, regr_intercept(base, distance::DOUBLE) AS intercept
  FROM rides GROUP BY product_id HAVING count(DISTINCT distance) > 1
),
fitted AS (SELECT *, intercept + slope * distance::DOUBLE AS line FROM rides JOIN lines USING (product_id)),
measured AS (SELECT *, sqrt(avg((base - line) * (base - line)) OVER (PARTITION BY product_id)) AS sd FROM fitted)
SELECT id, product_id, distance, price, line * surge AS expected_price, (base - line) / sd AS deviations
FROM measured WHERE sd > 1e-9 AND abs(base - line) > 3 * sd
"""

CHEAPEST_PRODUCT_BY_ROUTE_SQL = f"""
WITH rides AS (
  SELECT lower(trim(source, ' ')) AS source, lower(trim(destination, ' ')) AS destination, product_id, price FROM ({_PRICED})
),
medians AS (
  SELECT source, destination, product_id, p.cab_type, p.name, p.seats, median(price) AS median_price, count(*) AS rides
  FROM rides JOIN cab_products p USING (product_id) WHERE source <> '' AND destination <> '' GROUP BY ALL
),
offers AS (SELECT * FROM medians JOIN (SELECT DISTINCT seats AS party FROM cab_products) ON seats >= party),
best AS (SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY source, destination, party ORDER BY median_price, product_id) = 1)
SELECT source, destination, party, product_id, cab_type, name, median_price, rides,
       (SELECT min(o.median_price) FROM offers o WHERE o.source = b.source AND o.destination = b.destination
        AND o.party = b.party AND o.cab_type <> b.cab_type) AS rival_price
FROM best b
"""

_LABELED = f"""
SELECT r.* EXCLUDE (price), s.temp, s.clouds, s.pressure, s.rain, s.humidity, s.wind, r.price AS label, r.time_stamp < 1790571600000 AS old
FROM (SELECT *, {RIDE_SLOT_MS} FROM ({FILLED_RIDES_SQL.format(src='(' + CURRENT_RIDES_SQL + ')')}) WHERE NOT isnan(price) AND price > -1) r
JOIN ({SLOT_READINGS_SQL}) s ON r.source = s.location AND r.day = s.day AND r.hour = s.hour AND r.half = s.half
"""


def _numbers(column: str) -> str:
    counts = f"SELECT {column}::DOUBLE + 0 AS v, count(*) FILTER (old) AS a, count(*) FILTER (NOT old) AS b FROM labeled GROUP BY 1"
    shares = f"SELECT sum(a) OVER (ORDER BY v) / sum(a) OVER () AS p, sum(b) OVER (ORDER BY v) / sum(b) OVER () AS q FROM ({counts})"
    return f"SELECT '{column}' AS feature, max(abs(p - q)) AS drift FROM ({shares})"


def _texts(column: str) -> str:
    counts = f"SELECT {column} AS v, count(*) FILTER (old) AS a, count(*) FILTER (NOT old) AS b FROM labeled GROUP BY 1"
    return f"SELECT '{column}' AS feature, sum(abs(p - q)) / 2 AS drift FROM (SELECT a / sum(a) OVER () AS p, b / sum(b) OVER () AS q FROM ({counts}))"


FEATURE_DRIFT_REPORT_SQL = f"WITH labeled AS ({_LABELED}) " + " UNION ALL ".join(
    [*map(_numbers, [*NUMERIC, "label"]), *map(_texts, ["cab_type", "day", "destination", "source", "name"])]
)
