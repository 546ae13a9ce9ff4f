"""Keep the labelled table current as ride and weather rows keep landing.

Three tables, each a folder of per-batch versions (see :mod:`nearfare.streaming.sink`):

* ride state by id: the largest and smallest whole row among the latest
  versions (``_hi``, ``_lo``) of each batch; readers merge them by ``max`` / ``min``
  of the same structs, so the order in which batches arrive does not matter;
* slot state by (location, day, hour, half): the reading that sorts first;
* labelled rows by id, with a ``_deleted`` flag for ids that stopped qualifying.

A batch adds its rides and readings to the state tables, then recomputes the
labelled rows of every id that landed or whose slot's reading changed. Most late
readings change no slot. Only those ids are merged and written, so a batch costs
in proportion to what it touches plus the reads of the state tables.
"""

from __future__ import annotations

import os
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.operators.prepare import (
    LABELED_COLUMNS,
    SLOT_KEY,
    drop_unpriced,
    fill_defaults,
    join_time_place,
    ride_slots,
)
from nearfare.session import broadcast_if_small
from nearfare.sources.tables import RIDES_SCHEMA, WEATHER_MEASURES
from nearfare.streaming.jobs import merged_rides, ride_versions, slot_minimum
from nearfare.streaming.sink import batch_writer, has_committed, latest_by_key, read_committed

RIDES, SLOTS, LABELED = "rides", "slots", "labeled"
SLOT_KEYS = ["location", *SLOT_KEY]


def merge_rides(spark: SparkSession, folder: str, rides: DataFrame, batch_id: int) -> DataFrame:
    """Add the versions of landed rides to the ride state; return their ids."""
    table = os.path.join(folder, RIDES)
    batch_writer(table)(ride_versions(rides.select(*RIDES_SCHEMA.fieldNames())), batch_id)
    return read_committed(spark, table, batch_id).select("id")


def merge_slots(spark: SparkSession, folder: str, weather: DataFrame, batch_id: int) -> DataFrame:
    """Merge landed readings into the slot state; return the keys of slots that have another reading now."""
    table = os.path.join(folder, SLOTS)
    fresh = slot_minimum(weather)
    if has_committed(spark, table):
        old = read_committed(spark, table).groupBy(*SLOT_KEYS).agg(F.min("_r").alias("_old"))
        fresh = fresh.join(old, SLOT_KEYS, "left").where(F.col("_old").isNull() | (F.col("_r") < F.col("_old"))).drop("_old")
    batch_writer(table)(fresh, batch_id)
    return read_committed(spark, table, batch_id).select(*SLOT_KEYS)


def _current_slots(spark: SparkSession, folder: str) -> DataFrame:
    latest = read_committed(spark, os.path.join(folder, SLOTS)).groupBy(*SLOT_KEYS).agg(F.min("_r").alias("_r"))
    return latest.select(*SLOT_KEYS, "_r.time_stamp", *[f"_r.{m}" for m in WEATHER_MEASURES])


def refresh_labeled(
    spark: SparkSession, folder: str, batch_id: int,
    changed_ids: DataFrame | None = None, changed_slots: DataFrame | None = None,
) -> None:
    """Recompute and write the labelled rows of every id touched by the batch."""
    if not (has_committed(spark, os.path.join(folder, RIDES)) and has_committed(spark, os.path.join(folder, SLOTS))):
        return
    versions = read_committed(spark, os.path.join(folder, RIDES)).select("id", "_hi", "_lo")
    touched = []
    if changed_ids is not None:
        touched.append(changed_ids.select("id"))
    if changed_slots is not None and not changed_slots.isEmpty():
        # Any version in such a slot will do: it may be the current one.
        places = ride_slots(fill_defaults(versions.select("id", "_hi.*")))
        keys = broadcast_if_small(changed_slots.withColumnRenamed("location", "source"))
        touched.append(places.join(keys, ["source", *SLOT_KEY], "left_semi").select("id"))
    if not touched:
        return
    ids = reduce(DataFrame.unionByName, touched).distinct()
    rides = ride_slots(fill_defaults(merged_rides(versions.join(ids, "id", "left_semi"))))
    live = join_time_place(drop_unpriced(rides), _current_slots(spark, folder))
    rows = live.select(*LABELED_COLUMNS[:-1], F.col("price").alias("label"))
    # Refreshes from different streams share this table; the version orders them by when they ran.
    out = ids.join(rows, "id", "left").withColumns({"_deleted": F.col("label").isNull(), "_version": F.lit(time.time_ns())})
    batch_writer(os.path.join(folder, LABELED))(out, batch_id)


def current_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled table as of the last batch."""
    cols = [*LABELED_COLUMNS, "_deleted"]
    latest = latest_by_key(spark, os.path.join(folder, LABELED), ["id"], cols, order="_version")
    return latest.where(~F.col("_deleted")).select(*LABELED_COLUMNS)


def apply_batch(spark: SparkSession, folder: str, batch_id: int, rides: DataFrame | None, weather: DataFrame | None) -> None:
    """Merge one batch of rides and/or readings and refresh the labelled rows it touches."""
    ids = merge_rides(spark, folder, rides, batch_id) if rides is not None else None
    slots = merge_slots(spark, folder, weather, batch_id) if weather is not None else None
    if ids is not None and not has_committed(spark, os.path.join(folder, SLOTS)):
        return
    if ids is None and slots is not None and not has_committed(spark, os.path.join(folder, RIDES)):
        return
    refresh_labeled(spark, folder, batch_id, ids, slots)


def upsert_labeled_rides(rides: DataFrame, weather: DataFrame, cutoff: str, folder: str) -> DataFrame:
    """Initial load of rows landed before ``cutoff`` (UTC wall clock), then one merge of the rest."""
    spark = rides.sparkSession
    c = F.lit(cutoff).cast("timestamp_ntz")
    before_r, before_w = rides.where(F.col("landed_at") < c), weather.where(F.col("landed_at") < c)
    after_r, after_w = rides.where(F.col("landed_at") >= c), weather.where(F.col("landed_at") >= c)
    ids = merge_rides(spark, folder, before_r, 0)
    merge_slots(spark, folder, before_w, 0)
    refresh_labeled(spark, folder, 0, changed_ids=ids)
    apply_batch(spark, folder, 1, after_r, after_w)
    return current_labeled(spark, folder)


# ---- both feeds as streams ------------------------------------------------------

RIDE_STREAM, WEATHER_STREAM = 1, 2


def enrich_streams(
    spark: SparkSession, ride_source: str, weather_source: str, folder: str, checkpoint: str,
    ride_files_per_batch: int = 1, weather_files_per_batch: int = 1,
) -> None:
    """Drain both landing folders, keeping ride state, slot state and the labelled table current.

    The two feeds run as two streams, one after the other, each with its own
    checkpoint. Every micro-batch merges its rows into its state table and
    refreshes the labelled rows it touches, so a ride may arrive before or after
    the reading of its slot and the table converges either way.
    """
    from nearfare.sources.tables import WEATHER_SCHEMA
    from nearfare.streaming.jobs import read_landed
    from nearfare.streaming.sink import run_to_completion

    def on_rides(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, folder, batch_id * 10 + RIDE_STREAM, batch, None)

    def on_weather(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, folder, batch_id * 10 + WEATHER_STREAM, None, batch)

    rides = read_landed(spark, ride_source, RIDES_SCHEMA, ride_files_per_batch)
    run_to_completion(rides.writeStream.foreachBatch(on_rides), os.path.join(checkpoint, "rides"))
    weather = read_landed(spark, weather_source, WEATHER_SCHEMA, weather_files_per_batch)
    run_to_completion(weather.writeStream.foreachBatch(on_weather), os.path.join(checkpoint, "weather"))
