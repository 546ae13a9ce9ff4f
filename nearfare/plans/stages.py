"""Each step of the fare job exposed on its own, for inspection and testing.

These jobs stop the flagship job after one step: cleaning, slotting, the
weather join, the seeded split, pair scoring, ranking and error. They share the
exact definitions used by :mod:`nearfare.plans.fares`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.functions import distance as D
from nearfare.functions.distance import prefixed
from nearfare.functions.slots import slot_columns
from nearfare.functions.rounding import mean_prediction, to_cents_value
from nearfare.operators import neighbors as NB
from nearfare.operators.evaluation import mean_absolute_error as mae
from nearfare.operators.prepare import (
    LABELED_COLUMNS,
    drop_unpriced,
    fill_defaults,
    fill_weather_defaults,
    join_time_place,
    one_reading_per_slot as slot_readings,
    ride_slots,
)
from nearfare.operators.sampling import split_three_ways, subtract_rows as anti_rows
from nearfare.plans.fares import RIDE_FEATURES, fare_split, ranked_rides, ride_distance
from nearfare.sources.tables import WEATHER_MEASURES, read_cab_rides, read_weather_readings

Q, N = prefixed("q_"), prefixed("n_")


def fill_defaults_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Every ride row with missing values replaced by the feed's defaults."""
    return fill_defaults(read_cab_rides(spark, folder))


def drop_unpriced_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Every ride row that carries a usable fare, unchanged."""
    return drop_unpriced(read_cab_rides(spark, folder))


def ride_time_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Each ride's weekday, hour and half-hour slot at fixed UTC-5."""
    rides = read_cab_rides(spark, folder)
    s = slot_columns("time_stamp", "ms")
    return rides.select("id", "time_stamp", s["day"].alias("day"), s["hour"].alias("hour"), s["half"].alias("half"))


def one_reading_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """One whole weather reading per place and weekly half-hour slot."""
    return slot_readings(fill_weather_defaults(read_weather_readings(spark, folder)))


def _priced_ride_weather(spark: SparkSession, folder: str) -> DataFrame:
    rides = ride_slots(drop_unpriced(fill_defaults(read_cab_rides(spark, folder))))
    slots = slot_readings(fill_weather_defaults(read_weather_readings(spark, folder)))
    return join_time_place(rides, slots)


def join_rides_to_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Each priced ride row (repeats kept) with the one reading of its place and slot."""
    j = _priced_ride_weather(spark, folder)
    return j.select("id", "source", "day", "hour", "half", "weather_time", *WEATHER_MEASURES)


def labeled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Joined ride rows projected to id, the fourteen features and the fare label."""
    j = _priced_ride_weather(spark, folder)
    return j.select(*LABELED_COLUMNS[:-1], F.col("price").alias("label"))


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled row count and the subset, training and test sizes derived from it."""
    s = fare_split(spark, folder)
    return spark.createDataFrame(
        [(s.rows_available, s.rows_used, s.train_rows, s.test_rows)],
        "rows_available bigint, rows_used bigint, train_rows bigint, test_rows bigint",
    )


def take_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded 1% subset of the labelled table."""
    return fare_split(spark, folder).subset


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The test rows drawn first from the subset."""
    return fare_split(spark, folder).test


def subtract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The subset minus every row equal to a drawn test row: the training rows."""
    s = fare_split(spark, folder)
    return anti_rows(s.subset, s.test)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each subset row's side, 'train' or 'test'."""
    return fare_split(spark, folder).sides.select("id", "side")


def train_validation_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each subset row's side, 'train', 'validation' or 'test', from one hash order."""
    s = fare_split(spark, folder)
    return split_three_ways(s.subset, m=s.rows_used).select("id", "side")


def _pairs(spark: SparkSession, folder: str):
    s = fare_split(spark, folder)
    pairs = NB.blocked_pairs(s.test, s.train, list(RIDE_FEATURES.columns), train_rows=s.train_rows, test_rows=s.test_rows)
    return s, pairs


def _ids():
    return [F.col("q_id").alias("query_id"), F.col("n_id").alias("neighbor_id")]


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every (test, train) pair of the split with both fares and the mixed distance."""
    _, pairs = _pairs(spark, folder)
    return NB.pair_table(pairs, ride_distance())


def euclidean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted Euclidean part of the ride distance for every pair."""
    _, pairs = _pairs(spark, folder)
    return pairs.select(*_ids(), D.euclidean(RIDE_FEATURES, Q, N).alias("euclid"))


def categorical_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical mismatch count and its share of all fields for every pair."""
    _, pairs = _pairs(spark, folder)
    return pairs.select(
        *_ids(), D.mismatches(RIDE_FEATURES, Q, N).cast("int").alias("mismatches"),
        D.categorical(RIDE_FEATURES, Q, N).alias("cat_dist"),
    )


def mixed_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Full mixed distance for every pair."""
    _, pairs = _pairs(spark, folder)
    return pairs.select(*_ids(), D.mixed(RIDE_FEATURES, Q, N).alias("dist"))


def manhattan_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted city-block distance over the numeric features for every pair."""
    _, pairs = _pairs(spark, folder)
    return pairs.select(*_ids(), D.manhattan(RIDE_FEATURES, Q, N).alias("manhattan"))


def cosine_distance(spark: SparkSession, folder: str) -> DataFrame:
    """One minus cosine similarity of the numeric feature vectors for every pair."""
    _, pairs = _pairs(spark, folder)
    return pairs.select(*_ids(), D.cosine(RIDE_FEATURES, Q, N).alias("cosine"))


def _neighbors(spark: SparkSession, folder: str, k: int):
    """The split, the training rides within each test ride's k-th distance, and the effective k."""
    s = fare_split(spark, folder)
    k_eff = min(k, s.train_rows)
    return s, ranked_rides(s.train, s.test, s.train_rows, s.test_rows, k_eff), k_eff


def top_k_per_key(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per test ride, the k nearest training rides with ties cut by neighbour id."""
    _, ranked, k_eff = _neighbors(spark, folder, k)
    return NB.top_k_per_key(ranked, k_eff).select("query_id", "neighbor_id", "dist", F.col("rank").cast("int"))


def kth_distance(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per test ride, the distance to its k-th nearest training ride."""
    _, ranked, _ = _neighbors(spark, folder, k)
    return ranked.groupBy("query_id").agg(F.max("dist").alias("kth_dist"))


def nearest_neighbors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per test ride, every training ride within its k-th distance (ties kept)."""
    _, ranked, _ = _neighbors(spark, folder, k)
    return ranked.select(*NB.PAIR_COLUMNS)


def neighbor_mean(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per test ride with neighbours: rounded actual, rounded mean neighbour fare, count."""
    _, ranked, _ = _neighbors(spark, folder, k)
    agg = ranked.groupBy("query_id").agg(
        F.first("actual").alias("_a"), F.sum("neighbor_label").alias("_s"), F.count(F.lit(1)).alias("neighbor_count"),
    )
    return agg.select(
        "query_id", to_cents_value(F.col("_a")).alias("actual"),
        mean_prediction(F.col("_s"), F.col("neighbor_count")).alias("prediction"), "neighbor_count",
    )


def prediction_error(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Absolute error of each rounded prediction."""
    m = neighbor_mean(spark, folder, k)
    return m.select("query_id", "actual", "prediction", F.abs(F.col("actual") - F.col("prediction")).alias("abs_error"))


def mean_absolute_error(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Effective k, test rows and the mean absolute error for one K."""
    s, ranked, k_eff = _neighbors(spark, folder, k)
    preds = NB.predictions(s.test, ranked, [(k, k_eff)])
    return mae(preds, ("k",)).select(F.col("k").cast("int"), "test_rows", F.when(F.col("k") > 0, F.col("mae")).alias("mae"))


def _short(c: str):
    return F.substring_index(F.col(c), "-", 1)


def preview(spark: SparkSession, folder: str, k: int = 5, rows: int = 4) -> DataFrame:
    """Four rows after each kNN stage, ids cut at the first '-', numbers rounded."""
    s, ranked, k_eff = _neighbors(spark, folder, k)
    # The first pairs by id are among those of the first rides of each side.
    first_test, first_train = (side.orderBy("id").limit(rows) for side in (s.test, s.train))
    pairs = NB.cross_pairs(first_test, first_train, list(RIDE_FEATURES.columns), train_rows=rows, test_rows=rows)
    scored = NB.pair_table(pairs, ride_distance())

    def r(c, places):
        scale = float(10 ** places)
        return F.rint(F.col(c) * scale) / scale

    def stage(df, name, other, a, b):
        return df.select(
            F.lit(name).alias("stage"), _short("query_id").alias("ride"),
            (_short(other) if other else F.lit(None).cast("string")).alias("other"),
            a.alias("value_1"), b.alias("value_2"), "query_id", F.coalesce(F.col(other) if other else F.lit(""), F.lit("")).alias("_o"),
        ).orderBy("query_id", "_o").limit(rows)

    kth = ranked.groupBy("query_id").agg(F.max("dist").alias("kth"))
    preds = NB.predictions(s.test, ranked, [(k, k_eff)])
    parts = [
        stage(scored, "pairs", "neighbor_id", r("neighbor_label", 2), r("dist", 4)),
        stage(kth, "kth_distances", None, F.lit(None).cast("double"), r("kth", 4)),
        stage(ranked, "neighbors", "neighbor_id", r("actual", 2), r("neighbor_label", 2)),
        stage(preds, "predictions", None, F.col("actual"), F.col("prediction")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("query_id", "_o")

