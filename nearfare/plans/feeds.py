"""Jobs over the landed feeds themselves: parsing, quarantine, versions and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfare.functions.bands import DISTANCE_BANDS, DISTANCE_EDGES, band
from nearfare.functions.slots import epoch_micros, local_date
from nearfare.operators.prepare import (
    drop_unpriced,
    fill_defaults,
    fill_weather_defaults,
    latest_version,
    SLOT_KEY,
)
from nearfare.functions.slots import with_slot
from nearfare.plans.fares import labeled_table
from nearfare.session import broadcast_if_small, task_count, write_table
from nearfare.sources.feed_lines import RIDE_LAYOUT, WEATHER_LAYOUT, parse_lines, rejected_lines
from nearfare.sources.tables import (
    WEATHER_MEASURES,
    read_cab_products,
    read_cab_rides,
    read_feed_lines,
    read_weather_readings,
)


def read_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ride rows from the valid ride lines of the delivered CSV files."""
    return parse_lines(read_feed_lines(spark, folder), RIDE_LAYOUT)


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Typed weather readings from the valid weather lines of the delivered CSV files."""
    return parse_lines(read_feed_lines(spark, folder), WEATHER_LAYOUT)


def quarantine_bad_feed_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the quarantine table: every delivered line that fails its feed's rules, with the first rule it breaks."""
    return write_table(rejected_lines(read_feed_lines(spark, folder)), output)


def duplicate_ride_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ride ids delivered more than once: copies, distinct versions, first and last landing."""
    rides = read_cab_rides(spark, folder)
    # Equal rows meet in one task, while an id with many versions is divided between tasks.
    versions = rides.repartition(task_count(rides), "id", "landed_at").groupBy(*rides.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("copies") > 1)
    )


def dedupe_rides(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per ride id; ids whose latest versions disagree are dropped."""
    return latest_version(read_cab_rides(spark, folder))


def unmatched_rides_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Per pick-up place: priced rides, how many meet a reading, how many the join loses."""
    rides = drop_unpriced(fill_defaults(latest_version(read_cab_rides(spark, folder))))
    per_place = rides.groupBy("source").agg(F.count(F.lit(1)).alias("priced_rides"))
    matched = labeled_table(spark, folder).groupBy("source").agg(F.count(F.lit(1)).alias("matched"))
    out = per_place.join(matched, "source", "left").withColumn("matched", F.coalesce("matched", F.lit(0)).cast("long"))
    return out.select(
        "source", "priced_rides", "matched",
        (F.col("priced_rides") - F.col("matched")).alias("unmatched"),
        (F.col("matched") / F.col("priced_rides")).alias("match_rate"),
    )


def weather_slot_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Place-and-slot keys holding several different readings."""
    w = with_slot(fill_weather_defaults(read_weather_readings(spark, folder)), "time_stamp", "s")
    agg = w.groupBy("location", *SLOT_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(F.struct(*WEATHER_MEASURES)).alias("distinct_readings"),
        (F.max("temp").cast("double") - F.min("temp").cast("double")).alias("temp_spread"),
    )
    return agg.where(F.col("distinct_readings") > 1)


def _distinct_values(df: DataFrame) -> DataFrame:
    """``column_name`` and number of ``distinct_values`` of every column that has any.

    Values are first reduced to distinct ones among some rows, then among all, in as many
    tasks as the rows ask for, so that no task must remember more values as the table grows.
    """

    def text(field: T.StructField):
        # 0 and -0 are one value.
        floating = isinstance(field.dataType, (T.FloatType, T.DoubleType))
        return (F.col(field.name) + F.lit(0).cast(field.dataType) if floating else F.col(field.name)).cast("string")

    tasks = task_count(df)
    values = F.array(*(F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value")) for f in df.schema.fields))
    # Many more shares than tasks, so that tasks get about as many rows each.
    share = F.pmod(F.xxhash64(*df.columns), F.lit(16 * tasks))
    some = df.select("*", share.alias("share")).repartition(tasks, "share").select("share", F.inline(values)).where(F.col("value").isNotNull())
    distinct = some.groupBy("share", "column_name", "value").agg(F.lit(1)).select("column_name", "value")
    return distinct.repartition(tasks, "column_name", "value").distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def _profile(df: DataFrame, table_name: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        floating = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        text = isinstance(f.dataType, T.StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"n_{f.name}"),
            (F.count_if(F.isnan(c)) if floating else F.lit(0).cast("long")).alias(f"x_{f.name}"),
            (F.count_if(c.rlike(r"^\s*$")) if text else F.lit(0).cast("long")).alias(f"b_{f.name}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls"),
            F.col(f"x_{f.name}").alias("nans"), F.col(f"b_{f.name}").alias("blanks"),
        )
        for f in df.schema.fields
    ]
    long = wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries))).join(_distinct_values(df), "column_name", "left")
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name", "rows",
        "nulls", "nans", "blanks", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and column: rows, nulls, NaN, blank text and distinct values."""
    return _profile(read_cab_rides(spark, folder), "cab_rides").unionByName(
        _profile(read_weather_readings(spark, folder), "weather_readings")
    )


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Rides whose product is missing from the catalogue, grouped by product id and name."""
    rides = read_cab_rides(spark, folder)
    catalogue = broadcast_if_small(read_cab_products(spark, folder).select("product_id").distinct())
    unknown = rides.join(catalogue, rides["product_id"] == catalogue["product_id"], "left_anti")
    return unknown.groupBy("product_id", "name").agg(
        F.count(F.lit(1)).alias("rides"), F.count_distinct("id").alias("distinct_ids"),
    )


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and event day at UTC-5: rows, rows landing over an hour late, worst delay."""

    def feed(df: DataFrame, name: str, unit: str) -> DataFrame:
        event_us = F.col("time_stamp") * F.lit(1000 if unit == "ms" else 1_000_000)
        delay_us = epoch_micros("landed_at") - event_us
        return df.select(
            F.lit(name).alias("feed"), local_date("time_stamp", unit).alias("event_date"), delay_us.alias("_d"),
        )

    both = feed(read_cab_rides(spark, folder), "rides", "ms").unionByName(
        feed(read_weather_readings(spark, folder), "weather", "s")
    )
    return both.groupBy("feed", "event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_d") > F.lit(3_600_000_000)).alias("late_rows"),
        F.floor(F.max("_d") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
    )


def approx_distinct_rides_per_place(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct ride ids per pick-up place (HyperLogLog++, relative error ``rsd``)."""
    rides = read_cab_rides(spark, folder)
    return rides.groupBy("source").agg(F.approx_count_distinct("id", rsd).alias("rides_estimate"))


def bucketize_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Each ride's distance mapped to a named band, left-closed ranges."""
    rides = read_cab_rides(spark, folder)
    return rides.select("id", "distance", band(F.col("distance"), DISTANCE_EDGES, DISTANCE_BANDS).alias("band"))

