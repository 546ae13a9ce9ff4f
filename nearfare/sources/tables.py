"""Typed readers for the landed feed tables, always with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Ride feed: the ten CSV columns in feed order, then landing metadata.
RIDE_CSV_FIELDS = [
    T.StructField("distance", T.FloatType()),
    T.StructField("cab_type", T.StringType()),
    T.StructField("time_stamp", T.LongType()),
    T.StructField("destination", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("surge_multiplier", T.DoubleType()),
    T.StructField("id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
]
RIDES_SCHEMA = T.StructType(RIDE_CSV_FIELDS + [T.StructField("landed_at", T.TimestampNTZType())])

# Weather feed: the eight CSV columns in feed order, then landing metadata.
WEATHER_CSV_FIELDS = [
    T.StructField("temp", T.FloatType()),
    T.StructField("location", T.StringType()),
    T.StructField("clouds", T.FloatType()),
    T.StructField("pressure", T.FloatType()),
    T.StructField("rain", T.FloatType()),
    T.StructField("time_stamp", T.LongType()),
    T.StructField("humidity", T.FloatType()),
    T.StructField("wind", T.FloatType()),
]
WEATHER_SCHEMA = T.StructType(WEATHER_CSV_FIELDS + [T.StructField("landed_at", T.TimestampNTZType())])

WEATHER_MEASURES = ["temp", "clouds", "pressure", "rain", "humidity", "wind"]

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("cab_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("seats", T.IntegerType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

EMBEDDINGS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])


def _read(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


def read_cab_rides(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "cab_rides", RIDES_SCHEMA)


def read_weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "weather_readings", WEATHER_SCHEMA)


def read_cab_products(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "cab_products", PRODUCTS_SCHEMA)


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "raw_feed_lines", FEED_LINES_SCHEMA)


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "embeddings", EMBEDDINGS_SCHEMA)
