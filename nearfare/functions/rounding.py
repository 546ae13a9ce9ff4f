"""Money rounding.

Predictions are rounded the way the fare job always has: ``rint(x * 100) / 100``,
i.e. half-to-even on the scaled double (10.125 -> 10.12, 0.545 -> 0.55). Neither
``round`` (half-up) nor ``bround`` (half-even on the decimal value) gives the same
cents for every input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_cents_value(x: Column) -> Column:
    """Round a dollar amount to cents, half-to-even on the scaled double."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def whole_cents(x: Column) -> Column:
    """A dollar amount that is already a whole number of cents, as an exact integer."""
    return F.rint(x * F.lit(100.0)).cast("long")


def mean_prediction(label_sum: Column, count: Column) -> Column:
    """``rint(sum * 100 / count) / 100``: the rounded mean neighbour label."""
    return F.rint(label_sum * F.lit(100.0) / count) / F.lit(100.0)


def mean_of_cents(cents_sum: Column, count: Column, places: int = 6) -> Column:
    """Mean of amounts summed as whole cents, in dollars, rounded to ``places``; null for no rows."""
    return F.when(count > 0, F.round(cents_sum / (count * F.lit(100.0)), places))
