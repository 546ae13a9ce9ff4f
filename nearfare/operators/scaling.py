"""Feature scaling fitted on one DataFrame and applied to others.

Fitting is a single aggregation that returns one row of statistics per feature
set; the statistics are applied as literals, so scaling is a narrow projection
that Catalyst folds into the scan's stage. A constant column (zero deviation or
zero range) scales to 0 instead of dividing by zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_standard(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation per column (one aggregation, one row)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def apply_standard(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Replace each column by ``(x - mean) / sd`` as double; ``sd = 0`` gives 0."""
    cols = {}
    for c, (mean, sd) in stats.items():
        x = F.col(c).cast("double")
        if mean is None or sd is None:
            cols[c] = F.lit(None).cast("double")
        elif sd == 0:
            cols[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            cols[c] = (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(cols)


def standardize(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Z-score ``columns`` with statistics of ``fit_on`` (default: ``df`` itself)."""
    return apply_standard(df, fit_standard(df if fit_on is None else fit_on, columns))


def fit_range(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum per column (one aggregation, one row)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"lo_{c}"), F.max(x).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def apply_range(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Replace each column by ``(x - min) / (max - min)`` as double; ``max = min`` gives 0."""
    cols = {}
    for c, (lo, hi) in stats.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None:
            cols[c] = F.lit(None).cast("double")
        elif hi == lo:
            cols[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            cols[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(cols)


def scale_range(df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Min-max scale ``columns`` with the range of ``fit_on`` (default: ``df`` itself)."""
    return apply_range(df, fit_range(df if fit_on is None else fit_on, columns))
