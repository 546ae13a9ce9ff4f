"""Weekday / hour / half-hour slots from epoch values at a fixed UTC offset.

Everything is integer arithmetic on the epoch value, so the result never depends
on the session time zone and has no daylight-saving jumps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names as java.time.DayOfWeek prints them, Monday first.
WEEKDAYS = ["MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY"]

_UNIT_MS = {"ms": 1, "s": 1000}
_DAY_MS = 86_400_000
_HOUR_MS = 3_600_000
_MINUTE_MS = 60_000
# 1970-01-01 was a Thursday: index 3 when Monday is 0.
_EPOCH_WEEKDAY = 3


def _shifted_ms(ts: Column | str, unit: str, offset_hours: int) -> Column:
    if unit not in _UNIT_MS:
        raise ValueError(f"unit must be 'ms' or 's', not {unit!r}")
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("long") * F.lit(_UNIT_MS[unit]) + F.lit(offset_hours * _HOUR_MS)


def slot_columns(
    ts: Column | str,
    unit: str = "ms",
    offset_hours: int = -5,
    bucket_minutes: int = 30,
) -> dict[str, Column]:
    """``day`` (upper-case weekday), ``hour`` (0-23) and ``half`` (1-based bucket in the hour).

    ``unit`` says how to read the epoch value; ``bucket_minutes=30`` gives half 1 for
    minutes 0-29 and 2 for 30-59, ``bucket_minutes=60`` makes every half 1.
    """
    if 60 % bucket_minutes:
        raise ValueError("bucket_minutes must divide 60")
    t = _shifted_ms(ts, unit, offset_hours)
    ms_of_day = F.pmod(t, F.lit(_DAY_MS))
    # Every division below is of an exact multiple, so the quotient is an exact integer.
    day_index = ((t - ms_of_day) / F.lit(_DAY_MS)).cast("long")
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    weekday = F.element_at(names, (F.pmod(day_index + F.lit(_EPOCH_WEEKDAY), F.lit(7)) + 1).cast("int"))
    hour = (ms_of_day - F.pmod(ms_of_day, F.lit(_HOUR_MS))) / F.lit(_HOUR_MS)
    minute = (F.pmod(t, F.lit(_HOUR_MS)) - F.pmod(t, F.lit(_MINUTE_MS))) / F.lit(_MINUTE_MS)
    half = (minute - F.pmod(minute, F.lit(bucket_minutes))) / F.lit(bucket_minutes) + 1
    return {
        "day": weekday,
        "hour": hour.cast("int"),
        "half": half.cast("int"),
    }


def with_slot(
    df,
    ts_col: str,
    unit: str = "ms",
    offset_hours: int = -5,
    bucket_minutes: int = 30,
):
    """Add ``day``, ``hour`` and ``half`` columns computed from ``ts_col``."""
    cols = slot_columns(ts_col, unit, offset_hours, bucket_minutes)
    return df.withColumns(cols)


def local_date(ts: Column | str, unit: str = "ms", offset_hours: int = -5) -> Column:
    """Calendar date of an epoch value at a fixed UTC offset."""
    t = _shifted_ms(ts, unit, offset_hours)
    ms_of_day = F.pmod(t, F.lit(_DAY_MS))
    day_index = ((t - ms_of_day) / F.lit(_DAY_MS)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), day_index)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone (UTC wall clock).

    Built from the wall-clock fields, which for a zone-less timestamp never
    consult the session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.unix_date(c.cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), c)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )
