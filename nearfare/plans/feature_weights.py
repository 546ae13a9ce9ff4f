"""Learn how much each ride feature should count in the distance between rides.

Unweighted, air pressure parts rides more than their product does. Here a feature counts by
what it does to the fare: a fitted fare model is asked how its prediction moves when that
feature alone changes. Distances then come out in dollars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.plans.fare_model import fit_fare_model, predict_fares
from nearfare.plans.fares import RIDE_FEATURES, time_split


def learn_weights(train: DataFrame) -> dict[str, float]:
    """A weight of at least 0 per feature, from labelled rides; 1 for all if there are none.

    A number's weight belongs to its squared difference: the mean change of the fare per unit,
    squared. A text's weight belongs to a mismatch: the change of the fare when the text becomes
    the most frequent one, on average over the rides that have another.

    The model is linear in the numbers of a product, so a ride with the mean numbers of all that
    share a text moves as these do on average. Only such rides are asked about, one per text.
    """
    spec = RIDE_FEATURES
    usual = train.agg(F.count("*").alias("rides"), *(F.mode(c, deterministic=True).alias(c) for c in spec.categorical)).first()
    if not usual.rides:
        return dict.fromkeys(spec.columns, 1.0)
    model = fit_fare_model(train)

    numbers = {c: F.col(c).cast("double") for c in spec.numeric}
    means = [F.avg(F.when(F.abs(x) < float("inf"), x)).alias(c) for c, x in numbers.items()]
    texts = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in spec.categorical))
    typical = train.select(*spec.numeric, F.inline(texts)).groupBy("column", "text").agg(F.count("*").alias("rides"), *means)
    typical = typical.withColumns({c: F.when(F.col("column") == c, F.col("text")).otherwise(usual[c]) for c in spec.categorical})

    def moved(name: str):
        """The ride with one feature changed, or none, as a struct."""
        changed = F.lit(usual[name]) if name in spec.categorical else F.col(name) + 1 if name else None
        return F.struct(F.lit(name).alias("feature"), *((changed if c == name else F.col(c)).alias(c) for c in spec.columns))

    variants = predict_fares(model, typical.select("column", "text", "rides", F.inline(F.array(*map(moved, ("", *spec.columns))))))
    fares = variants.groupBy("column", "text", "rides").agg(*(F.max(F.when(F.col("feature") == c, F.col("predicted_fare"))).alias(c or "itself") for c in ("", *spec.columns)))

    def mean_change(name: str):
        """Over the rides of every product for a number, over those with another text than the usual one for a text."""
        change, counted = F.col(name) - F.col("itself"), F.col("column") == "name"
        if name in spec.categorical:
            change, counted = F.abs(change), (F.col("column") == name) & (F.col("text") != usual[name])
        return (F.sum(F.when(counted, change * F.col("rides"))) / F.sum(F.when(counted, F.col("rides")))).alias(name)

    effects = fares.agg(*map(mean_change, spec.columns)).first()
    numbers = {c: ((effects[c] or 0.0) / spec.numeric_weight) ** 2 for c in spec.numeric}
    return numbers | {c: (effects[c] or 0.0) * spec.total for c in spec.categorical}


def learn_feature_weights(spark: SparkSession, folder: str) -> DataFrame:
    """One weight per ride feature, learned from the rides before the last week."""
    train, *_ = time_split(spark, folder)
    return spark.createDataFrame(list(learn_weights(train).items()), "feature string, weight double")
