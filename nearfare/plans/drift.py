"""How far the rides of the last week have moved from those that train the predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearfare.operators.prepare import LABELED_COLUMNS
from nearfare.plans.fares import RIDE_FEATURES, time_split
from nearfare.session import write_table


def column_drift(train: DataFrame, test: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """Per column: ``feature`` and ``drift``, from 0 (same distribution) to 1 (no value in common).

    Numbers: the largest gap between both sides' shares of rows up to a value (NaN counts as the
    largest number). Texts: half the summed gaps between the shares of each value. Null if a
    side has no rows. Rows are counted per value before anything is ordered; the running
    counts are taken within ranges of values and moved by the totals of the ranges before.
    """
    def cell(name: str) -> Column:
        number, value = (F.lit(None), F.col(name)) if name in text else (F.col(name), F.lit(None))
        return F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"), value.cast("string").alias("text"))

    cells = F.array(*map(cell, (*numeric, *text)))
    sides = train.select(cells.alias("cells"), F.lit(1).alias("old")).union(test.select(cells, F.lit(0)))
    counts = sides.select(F.inline("cells"), "old").groupBy("feature", "number", "text").agg(F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new"))
    counts = write_table(counts.repartitionByRange("feature", "number", "text").withColumn("range", F.spark_partition_id()))

    both = ["old", "new"]
    ranges = counts.groupBy("feature", "range").agg(*(F.sum(c).alias(c) for c in both))
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    ranges = ranges.select(
        "feature", "range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in both), *(F.sum(c).over(whole).alias(f"{c}_rows") for c in both)
    )
    so_far = Window.partitionBy("feature", "range").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = counts.withColumns({f"{c}_up_to": F.sum(c).over(so_far) for c in both}).join(ranges, ["feature", "range"])

    def gap(old: Column, new: Column) -> Column:
        return F.abs(F.try_divide(old, F.col("old_rows")) - F.try_divide(new, F.col("new_rows")))

    drifts = up_to.groupBy("feature").agg(
        F.max(gap(F.col("old_up_to") + F.col("old_before"), F.col("new_up_to") + F.col("new_before"))).alias("of_numbers"),
        (F.sum(gap(F.col("old"), F.col("new"))) / 2).alias("of_texts"),
    )
    names = train.sparkSession.createDataFrame([(c, c in text) for c in (*numeric, *text)], "feature string, is_text boolean")
    return names.join(drifts, "feature", "left").select("feature", F.when(F.col("is_text"), F.col("of_texts")).otherwise(F.col("of_numbers")).alias("drift"))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of the fourteen ride features and the fare between the last week and the rides before it."""
    train, test, _, _ = time_split(spark, folder)
    text = list(RIDE_FEATURES.categorical)
    return column_drift(train, test, [c for c in LABELED_COLUMNS if c not in ("id", *text)], text)
