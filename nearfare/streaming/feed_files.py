"""Ingest delivered CSV files as they land: typed rides and weather, quarantined lines, a file log.

Files are read whole (one row per file, ``wholetext``), split into numbered
lines and parsed by the same rules as :mod:`nearfare.sources.feed_lines`. Each
micro-batch appends to four tables under one folder, once per batch (a replayed
batch that already committed writes nothing); the stream's checkpoint records
which files were taken, so every file is ingested exactly once across restarts.

A quarantined line's global ``line_id`` (its position among all lines ordered by
file name and line number) depends on files that may land later, so the file
log keeps each file's line count and ``line_id`` is derived when the quarantine
table is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearfare.sources.feed_lines import LAYOUTS, RIDE_LAYOUT, WEATHER_LAYOUT, classify, parse_lines, strip_carriage_return
from nearfare.streaming.sink import batch_writer, read_committed, run_to_completion

RIDES, WEATHER, QUARANTINE, FILES = "rides", "weather", "quarantine", "files"


def file_lines(files: DataFrame) -> DataFrame:
    """One row per line of each whole file: feed, file_name (``<feed>/<day>/<file>``), line_no, line."""
    name = F.substring_index("_metadata.file_path", "/", -3)
    text = F.col("value")
    body = F.when(text.endswith("\n"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)
    exploded = files.select(name.alias("file_name"), F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line"))
    return exploded.select(
        F.substring_index("file_name", "/", 1).alias("feed"), "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"), "line",
    )


def _summaries(lines: DataFrame) -> DataFrame:
    parts = []
    for layout in (RIDE_LAYOUT, WEATHER_LAYOUT):
        c = classify(lines.where(F.col("feed") == layout.feed), layout)
        parts.append(c.select(
            "feed", "file_name", "line_no", "reason",
            (strip_carriage_return(F.col("line")) == F.lit(layout.header)).alias("_is_header"),
        ))
    tagged = parts[0].unionByName(parts[1])
    return tagged.groupBy("file_name", "feed").agg(
        F.count_if(F.col("reason").isNull()).alias("data_rows"),
        F.count_if(F.col("reason").isNotNull() & (F.col("reason") != "skip")).alias("bad_rows"),
        F.max(F.when(F.col("line_no") == 1, F.col("_is_header"))).alias("has_header"),
        F.count(F.lit(1)).alias("lines"),
    )


def _rejected(lines: DataFrame) -> DataFrame:
    parts = []
    for layout in (RIDE_LAYOUT, WEATHER_LAYOUT):
        c = classify(lines.where(F.col("feed") == layout.feed), layout)
        parts.append(c.where(F.col("reason").isNotNull() & (F.col("reason") != "skip")).select(
            "feed", "file_name", "line_no", "reason", "line",
        ))
    return parts[0].unionByName(parts[1])


def ingest_feed_files(spark: SparkSession, root: str, folder: str, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Drain the CSV files under ``root`` (``<feed>/<day>/<file>.csv``) into the tables under ``folder``.

    Delivered files are small, and a batch writes four tables however few files it has, so it takes many.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(root)
        .select("value", "_metadata")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = file_lines(batch).persist()
        try:
            batch_writer(os.path.join(folder, RIDES))(parse_lines(lines, LAYOUTS["rides"]), batch_id)
            batch_writer(os.path.join(folder, WEATHER))(parse_lines(lines, LAYOUTS["weather"]), batch_id)
            batch_writer(os.path.join(folder, QUARANTINE))(_rejected(lines), batch_id)
            batch_writer(os.path.join(folder, FILES))(_summaries(lines), batch_id)
        finally:
            lines.unpersist()

    run_to_completion(files.writeStream.foreachBatch(on_batch), checkpoint)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_committed(spark, os.path.join(folder, name)).drop("batch_id")


def ingested_rides(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, RIDES)


def ingested_weather(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, WEATHER)


def file_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ingested file: feed, valid and quarantined line counts, header flag."""
    return _table(spark, folder, FILES).select("file_name", "feed", "data_rows", "bad_rows", "has_header")


def line_offsets(log: DataFrame, partitions: int = 64) -> DataFrame:
    """Per file: the number of lines in all files whose name sorts before it.

    Files are range-partitioned by name; each partition sums locally, and only
    the per-partition totals (one row per partition) are combined in one place.
    """
    ranged = log.repartitionByRange(partitions, "file_name").withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn(
        "_before",
        F.coalesce(
            F.sum("lines").over(
                Window.partitionBy("_part").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    totals = ranged.groupBy("_part").agg(F.sum("lines").alias("_total"))
    starts = totals.withColumn(
        "_start",
        F.coalesce(F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_start")
    return local.join(F.broadcast(starts), "_part").select(
        "file_name", (F.col("_start") + F.col("_before")).alias("_off")
    )


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines with their global ``line_id``, derived from the file log's line counts."""
    offsets = line_offsets(_table(spark, folder, FILES).select("file_name", "lines"))
    bad = _table(spark, folder, QUARANTINE).join(offsets, "file_name")
    line_id = (F.col("_off") + F.col("line_no") - 1).cast("long")
    return bad.select(line_id.alias("line_id"), "feed", "file_name", "line_no", "reason", "line")
