"""From landed feeds to the labelled table: version resolution, defaults, slots, join.

Every step is a DataFrame -> DataFrame function. The per-key steps are single
aggregations with map-side partial aggregation, so a hot key (one ride id or one
place holding a large share of the rows) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfare.functions.slots import epoch_micros, with_slot
from nearfare.session import broadcast_if_small
from nearfare.sources.tables import WEATHER_MEASURES

RIDE_TEXT_COLUMNS = ["cab_type", "destination", "source", "name"]
# Missing-value defaults of the ride feed: numbers by column, text becomes ''.
RIDE_NUMERIC_DEFAULTS = {"distance": 0.0, "price": -1.0, "surge_multiplier": 1.0}

SLOT_KEY = ["day", "hour", "half"]

# The labelled table: id, the fourteen features in record order, and the label.
LABELED_COLUMNS = [
    "id", "distance", "cab_type", "day", "hour", "destination", "source",
    "surge_multiplier", "name", "temp", "clouds", "pressure", "rain", "humidity", "wind", "label",
]


def _typed_default(df: DataFrame, column: str, value) -> Column:
    return F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType))


def fill_defaults(
    rides: DataFrame,
    numeric_defaults: dict[str, float] | None = None,
    text_columns: Sequence[str] = RIDE_TEXT_COLUMNS,
) -> DataFrame:
    """Replace nulls with the feed's defaults; NaN, zeros and text are left as they are."""
    defaults = RIDE_NUMERIC_DEFAULTS if numeric_defaults is None else numeric_defaults
    cols = {c: _typed_default(rides, c, v) for c, v in defaults.items() if c in rides.columns}
    cols.update({c: _typed_default(rides, c, "") for c in text_columns if c in rides.columns})
    return rides.withColumns(cols)


def priced(price: Column) -> Column:
    """True for a usable fare: present, a number and above the -1 sentinel."""
    return price.isNotNull() & ~F.isnan(price) & (price > F.lit(-1.0))


def drop_unpriced(rides: DataFrame, price_col: str = "price") -> DataFrame:
    """Keep rides with a usable fare (0 and -0.5 stay; null, NaN, -1 and below go)."""
    return rides.where(priced(F.col(price_col)))


def fill_weather_defaults(weather: DataFrame, measures: Sequence[str] = WEATHER_MEASURES) -> DataFrame:
    """Null location becomes '' and null measures 0."""
    cols = {m: _typed_default(weather, m, 0.0) for m in measures}
    cols["location"] = _typed_default(weather, "location", "")
    return weather.withColumns(cols)


def _all_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def latest_version(df: DataFrame, key: str = "id", version: str | None = "landed_at") -> DataFrame:
    """One current row per key: the rows with the greatest ``version`` win, or all where it is None.

    If the winning rows are not all equal (nulls equal, NaN equal to NaN) the key
    is dropped, because the feed gives no way to choose between them.

    A single aggregation finds, per key, the largest and the smallest whole row
    among those with the greatest version: ``max(struct(version, row))`` and
    ``min(struct(-version, row))``. They are equal exactly when all winners are.
    Partial aggregation keeps a hot key from reaching one task whole.
    """
    rest = [c for c in df.columns if c != key]
    v_num = F.lit(0) if version is None else epoch_micros(F.col(version))
    agg = df.groupBy(key).agg(
        F.max(F.struct(v_num.alias("_v"), *[F.col(c) for c in rest])).alias("_hi"),
        F.min(F.struct((-v_num).alias("_v"), *[F.col(c) for c in rest])).alias("_lo"),
    )
    kept = agg.where(_all_equal("_hi", "_lo", rest))
    out = [F.col(key) if c == key else F.col(f"_hi.{c}").alias(c) for c in df.columns]
    return kept.select(*out)


def one_reading_per_slot(
    weather: DataFrame,
    unit: str = "s",
    offset_hours: int = -5,
    bucket_minutes: int = 30,
    measures: Sequence[str] = WEATHER_MEASURES,
) -> DataFrame:
    """One whole reading per (location, day, hour, half); the date is ignored.

    The earliest reading wins, ties broken by the measures in order, ascending.
    Expects defaults already filled. ``min`` over a struct is a partial
    aggregation, so a busy place never sends all its readings to one task.
    """
    slotted = with_slot(weather, "time_stamp", unit, offset_hours, bucket_minutes)
    best = F.min(F.struct(F.col("time_stamp"), *[F.col(m) for m in measures])).alias("_r")
    agg = slotted.groupBy("location", *SLOT_KEY).agg(best)
    return agg.select("location", *SLOT_KEY, "_r.time_stamp", *[f"_r.{m}" for m in measures])


def ride_slots(
    rides: DataFrame, unit: str = "ms", offset_hours: int = -5, bucket_minutes: int = 30
) -> DataFrame:
    """Add the ride's weekday/hour/half slot from its epoch ``time_stamp``."""
    return with_slot(rides, "time_stamp", unit, offset_hours, bucket_minutes)


def join_time_place(
    rides: DataFrame,
    slots: DataFrame,
    measures: Sequence[str] = WEATHER_MEASURES,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Inner-join rides (with slot columns) to the one reading of their place and slot.

    ``source = location`` exactly, plus day, hour and half. The slot table has one
    row per key, so no ride is multiplied. It is broadcast when a count proves it
    small (it is bounded by places x 336 weekly slots); otherwise Spark shuffles
    both sides and adaptive execution splits a hot place's partition.
    """
    w = slots.select(
        F.col("location").alias("_loc"), *SLOT_KEY,
        F.col("time_stamp").alias("weather_time"), *measures,
    )
    w = broadcast_if_small(w) if broadcast_rows is None else broadcast_if_small(w, broadcast_rows)
    ride_cols = [c for c in rides.columns if c not in measures]
    r = rides.select(*ride_cols)
    joined = r.join(w, (r["source"] == w["_loc"]) & (r["day"] == w["day"]) & (r["hour"] == w["hour"]) & (r["half"] == w["half"]))
    return joined.select(*[r[c] for c in ride_cols], w["weather_time"], *[w[m] for m in measures])


def labeled_rides(
    rides: DataFrame,
    weather: DataFrame,
    ride_unit: str = "ms",
    weather_unit: str = "s",
    offset_hours: int = -5,
    bucket_minutes: int = 30,
    resolve_versions: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The labelled table: one row per priced ride that meets a reading in its slot.

    Steps: resolve ride versions by id, fill defaults, drop unpriced rides, slot
    both feeds, keep one reading per slot, inner join, and project to id, the
    fourteen features and ``label = price``. ``keep`` appends extra ride columns
    (such as ``time_stamp``) after the label.
    """
    r = latest_version(rides) if resolve_versions else rides
    r = ride_slots(drop_unpriced(fill_defaults(r)), ride_unit, offset_hours, bucket_minutes)
    slots = one_reading_per_slot(fill_weather_defaults(weather), weather_unit, offset_hours, bucket_minutes)
    joined = join_time_place(r, slots)
    return joined.select(*[F.col(c) for c in LABELED_COLUMNS[:-1]], F.col("price").alias("label"), *keep)
