"""Variations of the fare job: scaled features, other metrics, classification,
validation, cross-validation, repeated seeds, unpriced rides and the legacy time mode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.functions import distance as D
from nearfare.functions.bands import FARE_BANDS, FARE_EDGES, band_index
from nearfare.operators import neighbors as NB
from nearfare.operators.evaluation import mean_absolute_error, sweep_summary
from nearfare.operators.prepare import (
    drop_unpriced,
    fill_defaults,
    fill_weather_defaults,
    join_time_place,
    latest_version,
    one_reading_per_slot,
    ride_slots,
    LABELED_COLUMNS,
)
from nearfare.operators.sampling import hash_folds, split_three_ways
from nearfare.operators.scaling import apply_range, apply_standard, fit_range, fit_standard, scale_range, standardize
from nearfare.plans.fares import (
    RIDE_FEATURES,
    SWEEP_KS,
    fare_predictions_for,
    fare_split,
    labeled_table,
)
from nearfare.session import materialize
from nearfare.sources.tables import read_cab_rides, read_weather_readings

NUMERIC = list(RIDE_FEATURES.numeric)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of the nine numeric features over the labelled table."""
    labeled = materialize(labeled_table(spark, folder))
    return standardize(labeled, NUMERIC).select("id", *NUMERIC)


def scale_range_features(spark: SparkSession, folder: str) -> DataFrame:
    """The nine numeric features rescaled to 0..1 by their range over the labelled table."""
    labeled = materialize(labeled_table(spark, folder))
    return scale_range(labeled, NUMERIC).select("id", *NUMERIC)


def _scaled_sweep(spark: SparkSession, folder: str, fit, apply) -> DataFrame:
    s = fare_split(spark, folder)
    stats = fit(s.train, NUMERIC)
    train, test = apply(s.train, stats), apply(s.test, stats)
    preds = fare_predictions_for(train, test, s.train_rows, s.test_rows)
    return sweep_summary(preds, NB.effective_ks(SWEEP_KS, s.train_rows)).select("k_requested", "k", "test_rows", "mae")


def knn_sweep_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """The fare sweep with numeric features z-scored by training-side statistics."""
    return _scaled_sweep(spark, folder, fit_standard, apply_standard)


def knn_sweep_range_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """The fare sweep with numeric features min-max scaled by the training range."""
    return _scaled_sweep(spark, folder, fit_range, apply_range)


def knn_sweep_by_metric(spark: SparkSession, folder: str, metrics=("euclidean", "manhattan", "cosine")) -> DataFrame:
    """MAE per numeric metric and K on one shared split."""
    s = fare_split(spark, folder)
    outs = []
    for metric in metrics:
        preds = fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows, metric=metric)
        summary = sweep_summary(preds, NB.effective_ks(SWEEP_KS, s.train_rows))
        outs.append(summary.select(F.lit(metric).alias("metric"), "k_requested", "k", "test_rows", "mae"))
    return reduce(DataFrame.unionByName, outs)


def fare_band_classify(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Predict each test ride's fare band by plurality vote of its nearest training rides."""
    s = fare_split(spark, folder)
    k_eff = min(k, s.train_rows)
    ranked = _mixed_neighbors(s.test, s.train, k_eff, s.train_rows, s.test_rows).where(F.col("rank") <= F.lit(k_eff))
    ranked = ranked.withColumn("_band", band_index(F.col("neighbor_label"), FARE_EDGES, 0))
    votes = NB.plurality_vote(ranked, ["query_id"], "_band")
    names = F.array(*[F.lit(b) for b in FARE_BANDS])
    test = s.test.select(F.col("id"), band_index(F.col("label"), FARE_EDGES, 0).alias("_actual"))
    joined = test.join(votes, test["id"] == votes["query_id"], "left")
    return joined.select(
        "id",
        F.element_at(names, F.col("_actual") + 1).alias("actual_band"),
        F.element_at(names, F.col("predicted") + 1).alias("predicted_band"),
        F.coalesce(F.col("neighbor_count"), F.lit(0)).cast("long").alias("neighbor_count"),
    )


def _mixed_neighbors(test: DataFrame, train: DataFrame, k: int, train_rows: int, test_rows: int) -> DataFrame:
    return NB.ranked_neighbors(
        test, train, lambda a, b: D.mixed(RIDE_FEATURES, a, b), list(RIDE_FEATURES.columns), max(k, 1),
        numeric=NUMERIC, lower_bound_weight=RIDE_FEATURES.numeric_weight, train_rows=train_rows, test_rows=test_rows,
    )


def _mae_one(train: DataFrame, test: DataFrame, n_train: int, n_test: int, ks) -> DataFrame:
    preds = fare_predictions_for(train, test, n_train, n_test, ks=ks)
    return sweep_summary(preds, NB.effective_ks(ks, n_train))


def choose_k_on_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Pick K by validation error, then report that K's test error using train + validation."""
    s = fare_split(spark, folder)
    sides = materialize(split_three_ways(s.subset, m=s.rows_used))
    train = sides.where(F.col("side") == "train").drop("side")
    val = sides.where(F.col("side") == "validation").drop("side")
    test = sides.where(F.col("side") == "test").drop("side")
    n_train, n_val, n_test = train.count(), val.count(), test.count()
    val_rows = _mae_one(train, val, n_train, n_val, SWEEP_KS).select("k_requested", "mae").collect()
    scored = [(r["mae"], r["k_requested"]) for r in val_rows if r["mae"] is not None]
    if scored:
        best_mae, chosen = min(scored)
    else:
        best_mae, chosen = None, min(SWEEP_KS)
    pool = train.unionByName(val)
    test_mae = _mae_one(pool, test, n_train + n_val, n_test, (chosen,)).select("mae")
    return test_mae.select(
        F.lit(chosen).cast("int").alias("chosen_k"),
        F.lit(best_mae).cast("double").alias("validation_mae"),
        F.col("mae").alias("test_mae"),
    )


def knn_cross_validation(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated MAE per K over the seeded subset."""
    s = fare_split(spark, folder)
    tagged = materialize(hash_folds(s.subset, folds))
    fold_sizes = dict(tagged.groupBy("fold").count().collect())
    m = s.rows_used
    parts = []
    for f in range(folds):
        held = tagged.where(F.col("fold") == f).drop("fold")
        rest = tagged.where(F.col("fold") != f).drop("fold")
        n_held, n_rest = fold_sizes.get(f, 0), m - fold_sizes.get(f, 0)
        if n_held == 0 or n_rest == 0:
            continue
        parts.append(fare_predictions_for(rest, held, n_rest, n_held).select("k_requested", "abs_error"))
    if not parts:
        parts = [spark.createDataFrame([], "k_requested int, abs_error double")]
    errs = mean_absolute_error(reduce(DataFrame.unionByName, parts), ("k_requested",))
    k_all = spark.createDataFrame([(k,) for k in SWEEP_KS], "k_requested int")
    return k_all.join(errs, "k_requested", "left").select(
        "k_requested", F.lit(m).cast("long").alias("rows"), "mae",
    )


def knn_sweep_seed_variance(spark: SparkSession, folder: str, seeds=range(1, 11)) -> DataFrame:
    """The fare sweep repeated for seeds 1..10 over one labelled table."""
    labeled = materialize(labeled_table(spark, folder))
    outs = []
    for seed in seeds:
        s = fare_split(spark, folder, seed=seed, labeled=labeled)
        preds = fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows)
        summary = sweep_summary(preds, NB.effective_ks(SWEEP_KS, s.train_rows))
        outs.append(summary.select(F.lit(seed).cast("int").alias("seed"), "k_requested", "k", "test_rows", "mae"))
    return reduce(DataFrame.unionByName, outs)


def unpriced_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Current rides whose price is null, with defaults, slot and the slot's weather."""
    rides = latest_version(read_cab_rides(spark, folder)).where(F.col("price").isNull())
    rides = ride_slots(fill_defaults(rides))
    slots = one_reading_per_slot(fill_weather_defaults(read_weather_readings(spark, folder)))
    j = join_time_place(rides, slots)
    return j.select(*LABELED_COLUMNS[:-1])


def predict_unpriced_fares(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Estimate fares for rides quoting none, from all labelled rides."""
    train = materialize(labeled_table(spark, folder))
    targets = materialize(unpriced_targets(spark, folder))
    n_train, n_targets = train.count(), targets.count()
    # Targets carry no fare; a null label keeps the pair layout of the labelled sides.
    targets = targets.withColumn("label", F.lit(None).cast("double"))
    preds = fare_predictions_for(train, targets, n_train, n_targets, ks=(k,))
    return preds.select(F.col("query_id").alias("id"), "prediction", "neighbor_count")


def knn_sweep_legacy_time_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The fare sweep with ride milliseconds read as seconds and hourly slots."""
    s = fare_split(spark, folder, ride_unit="s", bucket_minutes=60)
    preds = fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows)
    return sweep_summary(preds, NB.effective_ks(SWEEP_KS, s.train_rows)).select(
        "k_requested", "k", F.lit(s.rows_available).cast("long").alias("rows_available"), "test_rows", "mae",
    )


def mae_by_group(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """K = 5 fare error per pick-up place of the test rides."""
    s = fare_split(spark, folder)
    preds = fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows, ks=(k,), extra=("source",))
    return mean_absolute_error(preds, ("source",)).select("source", "test_rows", "mae")


def kth_distance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per K: spread of the k-th distance and how often ties enlarge neighbour sets."""
    s = fare_split(spark, folder)
    preds = fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows).where(F.col("k") >= 1)
    return preds.where(F.col("neighbor_count") > 0).groupBy("k_requested", "k").agg(
        F.min("kth_distance").alias("min_kth"),
        F.max("kth_distance").alias("max_kth"),
        F.avg("kth_distance").alias("avg_kth"),
        F.avg("neighbor_count").cast("double").alias("avg_neighbors"),
        F.count(F.when(F.col("neighbor_count") > F.col("k"), 1)).alias("tied_queries"),
    )


def split_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes and label spread of the training and test sides."""
    s = fare_split(spark, folder)
    return s.sides.groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("label").alias("mean_label"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
        F.countDistinct("source").alias("places"),
    )


def approx_error_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the absolute error per K."""
    s = fare_split(spark, folder)
    preds = fare_predictions_for(s.train, s.test, s.train_rows, s.test_rows)
    q = preds.groupBy("k_requested").agg(
        F.percentile_approx("abs_error", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    k_all = spark.createDataFrame([(k,) for k in SWEEP_KS], "k_requested int")
    return k_all.join(q, "k_requested", "left").select(
        "k_requested",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approximate_knn_regress(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Predict test fares from approximate nearest neighbours (own and adjacent grid cells)."""
    from nearfare.operators.pruned import approximate_neighbors

    s = fare_split(spark, folder)
    k_eff = min(k, s.train_rows)
    near = approximate_neighbors(
        s.test, s.train, list(RIDE_FEATURES.columns), NUMERIC,
        lambda a, b: D.mixed(RIDE_FEATURES, a, b), max(k_eff, 1), train_rows=s.train_rows,
    )
    preds = NB.predictions(s.test, near, [(k, k_eff)])
    return preds.select(F.col("query_id").alias("id"), "prediction", "neighbor_count")
