"""Prediction error and sweep summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearfare.functions.rounding import mean_of_cents, whole_cents


def prediction_error(preds: DataFrame) -> DataFrame:
    """Absolute error of each rounded prediction; a null prediction gives a null error."""
    return preds.withColumn("abs_error", F.abs(F.col("actual") - F.col("prediction")))


def mean_absolute_error(preds: DataFrame, keys: Sequence[str] = ("k_requested",), places: int = 6) -> DataFrame:
    """Per key: test_rows and the mean absolute error rounded to ``places``.

    Errors are differences of amounts already rounded to cents, so they are summed
    as exact whole cents; the mean is null when no row has an error.
    """
    return preds.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_rows"),
        mean_of_cents(F.sum(whole_cents(F.col("abs_error"))), F.count("abs_error"), places).alias("mae"),
        (F.sum(whole_cents(F.col("abs_error"))) / (F.count("abs_error") * F.lit(100.0))).alias("mae_unrounded"),
    )


def sweep_summary(preds: DataFrame, ks: Sequence[tuple[int, int]], keys: Sequence[str] = ()) -> DataFrame:
    """One row per requested K (and key): effective k, test_rows and mae.

    Requested K values appear even when there are no test rows (mae null).
    """
    spark = preds.sparkSession
    k_df = spark.createDataFrame([(int(a), int(b)) for a, b in ks], "k_requested int, k int")
    errors = mean_absolute_error(preds, (*keys, "k_requested"))
    if keys:
        return errors.join(k_df, "k_requested")
    out = k_df.join(errors, "k_requested", "left").select(
        "k_requested", "k",
        F.coalesce(F.col("test_rows"), F.lit(0)).cast("long").alias("test_rows"),
        F.when(F.col("k") > 0, F.col("mae")).alias("mae"),
        F.when(F.col("k") > 0, F.col("mae_unrounded")).alias("mae_unrounded"),
    )
    return out
