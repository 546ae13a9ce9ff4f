"""A fare model that is fitted once, saved, and predicts without a search for neighbours.

A quoted fare is a base plus a rate per mile, both set by the product and both raised by the
surge multiplier. The regression has a term for each of these per product, beside one for
every other feature. It is solved from sums over the training rides, so one pass fits it.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfare.functions.rounding import to_cents_value
from nearfare.plans.fares import RIDE_FEATURES, time_split
from nearfare.session import checkpoint_dir

FORMULA = " + ".join([*RIDE_FEATURES.columns, "name:distance", "name:surge_multiplier", "name:trip_surge"])


def _model_input(rides: DataFrame) -> DataFrame:
    """Numbers as doubles, those that are not finite as NaN, which the model replaces by the training median.

    Texts begin with ``=``, since the model takes no empty ones.
    """
    finite = {c: F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")).otherwise(float("nan")) for c in RIDE_FEATURES.numeric}
    texts = {c: F.concat(F.lit("="), F.coalesce(c, F.lit(""))) for c in RIDE_FEATURES.categorical}
    return rides.withColumns(finite | texts).withColumn("trip_surge", F.col("distance") * F.col("surge_multiplier"))


def fit_fare_model(train: DataFrame) -> PipelineModel:
    """Fit the regression of ``label`` on the fourteen ride features; needs at least one ride.

    A numeric feature without any number in training counts as 0, and a text that training
    doesn't have as a value of its own without effect.
    """
    numbers = [*RIDE_FEATURES.numeric, "trip_surge"]
    rides = _model_input(train)
    known = rides.agg(*(F.count(F.when(~F.isnan(c), 1)).alias(c) for c in numbers)).first()
    rides = rides.withColumns({c: F.lit(0.0) for c in numbers if not known[c]})
    stages = [
        Imputer(inputCols=numbers, outputCols=numbers, strategy="median"),
        RFormula(formula=f"label ~ {FORMULA}", handleInvalid="keep", featuresCol="ride", labelCol="fare"),
        LinearRegression(featuresCol="ride", labelCol="fare", predictionCol="predicted_fare", regParam=1e-3, solver="auto"),
    ]
    return Pipeline(stages=stages).fit(rides)


def predict_fares(model: PipelineModel, rides: DataFrame) -> DataFrame:
    """Rides with ``predicted_fare``; their label, if they have one, plays no part."""
    return model.transform(_model_input(rides))


def train_fare_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit a fare model to the rides before the last week, save it, load it, and predict the last week's fares.

    The model is saved at ``model_path``, which must not exist yet, or else in a new folder below
    the session's checkpoint folder or warehouse. Without earlier rides there is no model, and
    every prediction is null.
    """
    train, test, n_train, _ = time_split(spark, folder)
    actual = to_cents_value(F.col("label")).alias("actual")
    if not n_train:
        return test.select("id", actual, F.lit(None).cast("double").alias("prediction"))
    shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = model_path or f"{shared}/fare-model-{uuid.uuid4().hex}"
    fit_fare_model(train).save(path)
    return predict_fares(PipelineModel.load(path), test).select("id", actual, F.col("predicted_fare").alias("prediction"))
