"""Numeric value -> named band, with ranges closed on the left and open on the right."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ride distance bands in miles: lower edges and names.
DISTANCE_EDGES = [0.0, 1.0, 2.0, 4.0, 8.0]
DISTANCE_BANDS = ["very_short", "short", "medium", "long", "very_long"]

# Fare bands in dollars: lower edges and names; labels below 0 count as 'low'.
FARE_EDGES = [0.0, 10.0, 20.0, 35.0]
FARE_BANDS = ["low", "mid", "high", "top"]


def band(x: Column, edges: Sequence[float], labels: Sequence[str], below: str | None = None) -> Column:
    """Label of the left-closed range ``[edges[i], edges[i+1])`` holding ``x``.

    The last range is open to infinity. Values below ``edges[0]`` get ``below``
    (null by default); null and NaN give null.
    """
    if len(edges) != len(labels):
        raise ValueError("one label per lower edge")
    expr = F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
    for lo, hi, name in zip(edges, list(edges[1:]) + [None], labels):
        cond = x >= F.lit(lo) if hi is None else (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(below))


def band_index(x: Column, edges: Sequence[float], below: int | None = None) -> Column:
    """0-based index of the band holding ``x`` (same rules as :func:`band`)."""
    expr = F.when(x.isNull() | F.isnan(x), F.lit(None).cast("int"))
    for i, (lo, hi) in enumerate(zip(edges, list(edges[1:]) + [None])):
        cond = x >= F.lit(lo) if hi is None else (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(below))
