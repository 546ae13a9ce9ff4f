"""The fare jobs: labelled rides, the seeded 1% split, and exact-kNN fare prediction.

Each public function takes ``(spark, folder)``, reads the feed tables from
``folder`` and returns a lazy DataFrame. Counts that size the split run as small
actions; the labelled table and the split are checkpointed to the session's
shared checkpoint folder so the feeds are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.functions import distance as D
from nearfare.operators import neighbors as NB
from nearfare.operators.evaluation import sweep_summary
from nearfare.operators.profile_search import neighbor_summaries
from nearfare.operators.prepare import LABELED_COLUMNS, labeled_rides, latest_version
from nearfare.operators.sampling import floor_fraction, split_sides, take_fraction
from nearfare.session import materialize, write_table
from nearfare.sources.feed_lines import RIDE_LAYOUT, WEATHER_LAYOUT, read_csv_folder
from nearfare.sources.tables import read_cab_rides, read_weather_readings

# The ride record's features: numeric in summation order, then categorical.
RIDE_FEATURES = D.FeatureSpec(
    numeric=("distance", "hour", "surge_multiplier", "temp", "clouds", "pressure", "rain", "humidity", "wind"),
    categorical=("cab_type", "day", "destination", "source", "name"),
)
FEATURE_COLUMNS = list(RIDE_FEATURES.columns)

SWEEP_KS = (5, 10, 50, 100)
SEED = 42
SUBSET_FRACTION = 0.01
TRAIN_FRACTION = 0.8
# First instant of the last week of rides: 2026-09-28 00:00 at UTC-5, in epoch ms.
LAST_WEEK_START_MS = 1790571600000


def ride_distance(spec: D.FeatureSpec = RIDE_FEATURES, metric: str = "mixed") -> NB.Distance:
    return lambda a, b: D.metric_distance(metric, spec, a, b)


def labeled_table(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The labelled rides as a lazy plan over the two feeds."""
    return labeled_rides(read_cab_rides(spark, folder), read_weather_readings(spark, folder), **options)


def build_labeled_rides(spark: SparkSession, folder: str, output: str | None = None, **options) -> DataFrame:
    """Write the labelled table: one row per priced, current ride that meets a reading in its slot.

    Written to ``output`` as Parquet when given, else to the session's checkpoint folder.
    """
    return write_table(labeled_table(spark, folder, **options), output)


@dataclass
class FareSplit:
    """The labelled table and its seeded subset, split into train and test."""

    labeled: DataFrame
    rows_available: int
    subset: DataFrame
    rows_used: int
    sides: DataFrame
    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int


def fare_split(
    spark: SparkSession,
    folder: str,
    seed: int = SEED,
    fraction: float = SUBSET_FRACTION,
    train_fraction: float = TRAIN_FRACTION,
    labeled: DataFrame | None = None,
    **options,
) -> FareSplit:
    """Labelled rows -> first ``floor(fraction N)`` by ``subset:<seed>:`` hash -> test drawn first."""
    if labeled is None:
        labeled = materialize(labeled_table(spark, folder, **options))
    n = labeled.count()
    m = floor_fraction(fraction, n)
    subset = take_fraction(labeled, fraction, seed, n_rows=n)
    sides = materialize(split_sides(subset, train_fraction, seed, m=m))
    n_test = m - floor_fraction(train_fraction, m)
    train = sides.where(F.col("side") == "train").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")
    return FareSplit(labeled, n, sides.drop("side"), m, sides, train, test, m - n_test, n_test)


def ranked_rides(split_train: DataFrame, split_test: DataFrame, train_rows: int, test_rows: int, k_max: int, metric: str = "mixed", spec: D.FeatureSpec = RIDE_FEATURES, strategy: str = "auto") -> DataFrame:
    """Per test ride, the training rides with ``rank <= k_max``, by scan or grid search as the sizes ask for."""
    bound = spec.numeric_weight if metric in ("mixed", "euclidean", "manhattan") else None
    return NB.ranked_neighbors(
        split_test, split_train, ride_distance(spec, metric), list(spec.columns), k_max,
        numeric=list(spec.numeric), lower_bound_weight=bound,
        train_rows=train_rows, test_rows=test_rows, strategy=strategy,
    )


def fare_predictions_for(train: DataFrame, test: DataFrame, train_rows: int, test_rows: int, ks=SWEEP_KS, metric: str = "mixed", spec: D.FeatureSpec = RIDE_FEATURES, extra=(), strategy: str = "auto") -> DataFrame:
    """Per (K, test row): rounded actual and prediction, neighbour count, k-th distance, error.

    Above :data:`NB.SCAN_PAIR_LIMIT` pairs, or with the strategy ``profiles``, training rides are merged
    into profiles that are searched by trees; the neighbours are the same.
    """
    kk = NB.effective_ks(ks, train_rows)
    k_max = max(k for _, k in kk)
    if strategy == "profiles" or strategy == "auto" and train_rows * test_rows > NB.SCAN_PAIR_LIMIT:
        return NB.summary_predictions(test, neighbor_summaries(test, train, spec, kk, metric=metric), kk, extra=extra)
    ranked = ranked_rides(train, test, train_rows, test_rows, k_max, metric, spec, strategy)
    return NB.predictions(test, ranked, kk, extra=extra)


def fare_knn_mae_sweep(spark: SparkSession, folder: str, seed: int = SEED, **options) -> DataFrame:
    """Split once, predict test fares from nearest training rides, report sizes and MAE per K."""
    s = fare_split(spark, folder, seed=seed, **options)
    preds = fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows)
    summary = sweep_summary(preds, NB.effective_ks(SWEEP_KS, s.train_rows))
    return summary.select(
        "k_requested", "k",
        F.lit(s.rows_available).cast("long").alias("rows_available"),
        F.lit(s.rows_used).cast("long").alias("rows_used"),
        F.lit(s.train_rows).cast("long").alias("train_rows"),
        F.col("test_rows"),
        "mae",
    )


def fare_sweep_from_csv(spark: SparkSession, rides_path: str, weather_path: str, seed: int = SEED) -> DataFrame:
    """From folders of delivered ride and weather CSV files to the fare error per K, with all labelled rides used.

    The files say nothing about which version of a ride is newer, so repeated equal
    rides count once and an id with different rides is dropped. A null id is ``''``.
    """
    rides = read_csv_folder(spark, rides_path, RIDE_LAYOUT).withColumn("id", F.coalesce("id", F.lit("")))
    weather = read_csv_folder(spark, weather_path, WEATHER_LAYOUT)
    labeled = materialize(labeled_rides(latest_version(rides, version=None), weather, resolve_versions=False))
    n = labeled.count()
    sides = materialize(split_sides(labeled, TRAIN_FRACTION, seed, m=n))
    train, test = (sides.where(F.col("side") == side).drop("side") for side in ("train", "test"))
    n_train = floor_fraction(TRAIN_FRACTION, n)
    summary = sweep_summary(fare_predictions_for(train, test, n_train, n - n_train), NB.effective_ks(SWEEP_KS, n_train))
    return summary.select(
        "k_requested", "k",
        F.lit(n).cast("long").alias("rows_available"),
        F.lit(n_train).cast("long").alias("train_rows"),
        "test_rows", "mae",
    )


def fare_knn_predictions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per test ride: actual, prediction, neighbour count, k-th distance and error for one K."""
    s = fare_split(spark, folder)
    preds = fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows, ks=(k,))
    return preds.select(
        F.col("query_id").alias("id"), "actual", "prediction", "neighbor_count",
        F.col("kth_distance").cast("double").alias("kth_distance"), "abs_error",
    )


def _percent(x: float):
    return F.format_string("%.2f", F.lit(float(x)))


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The sweep's printed summary as text fields: records used, shares, counts, k, average error."""
    s = fare_split(spark, folder)
    preds = fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows)
    summary = sweep_summary(preds, NB.effective_ks(SWEEP_KS, s.train_rows))
    return summary.select(
        "k_requested",
        F.lit(f"{s.rows_used}/{s.rows_available}").alias("used"),
        _percent(100 * SUBSET_FRACTION).alias("percent_used"),
        _percent(TRAIN_FRACTION * 100).alias("train_percent"),
        _percent((1 - TRAIN_FRACTION) * 100).alias("test_percent"),
        F.lit(s.train_rows).cast("long").alias("train_rows"),
        F.lit(s.test_rows).cast("long").alias("test_rows"),
        "k",
        F.when(F.col("mae_unrounded").isNotNull(), F.format_string("%.2f", F.round(F.col("mae_unrounded"), 2))).alias("average_error"),
    )


def labeled_with_time(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled table plus each ride's ``time_stamp`` for time-based splits."""
    return labeled_table(spark, folder, keep=("time_stamp",))


def time_split(spark: SparkSession, folder: str, cutoff_ms: int = LAST_WEEK_START_MS) -> tuple[DataFrame, DataFrame, int, int]:
    """All labelled rides: train before the cutoff, test from it on."""
    labeled = materialize(labeled_with_time(spark, folder))
    train = labeled.where(F.col("time_stamp") < F.lit(cutoff_ms)).drop("time_stamp")
    test = labeled.where(F.col("time_stamp") >= F.lit(cutoff_ms)).drop("time_stamp")
    return train, test, train.count(), test.count()


def knn_regress(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Predict the last week's fares from all earlier labelled rides."""
    train, test, n_train, n_test = time_split(spark, folder)
    preds = fare_predictions_for(train, test, n_train, n_test, ks=(k,))
    return preds.select(F.col("query_id").alias("id"), "actual", "prediction", "neighbor_count")


def knn_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """MAE for K = 5, 10, 50, 100 on the time split, scoring the pairs once."""
    train, test, n_train, n_test = time_split(spark, folder)
    preds = fare_predictions_for(train, test, n_train, n_test)
    return sweep_summary(preds, NB.effective_ks(SWEEP_KS, n_train)).select("k_requested", "k", "test_rows", "mae")


__all__ = [
    "LABELED_COLUMNS",
    "RIDE_FEATURES",
    "build_labeled_rides",
    "fare_knn_mae_sweep",
    "fare_sweep_from_csv",
    "fare_knn_predictions",
    "evaluation_report",
    "knn_regress",
    "knn_sweep",
]
