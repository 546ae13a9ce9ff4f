"""Daily runs against SQL over what had landed by then, and learned weights by the error they leave."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nearfare.functions.distance import weighted
from nearfare.operators import neighbors
from nearfare.plans import feature_weights
from nearfare.plans.fares import RIDE_FEATURES, fare_predictions_for, time_split
from nearfare.plans.fares_sql import LABELED_RIDES_SQL
from nearfare.plans.feature_weights import learn_weights
from table_comparison import data_dir

DAY_SQL = """WITH cab_rides AS (SELECT * FROM main.cab_rides WHERE (landed_at - INTERVAL 5 HOUR)::DATE <= DATE '{day}'),
weather_readings AS (SELECT * FROM main.weather_readings WHERE (landed_at - INTERVAL 5 HOUR)::DATE <= DATE '{day}'),
earlier AS (SELECT id FROM main.cab_rides WHERE (landed_at - INTERVAL 5 HOUR)::DATE < DATE '{day}'),
labeled AS (""" + LABELED_RIDES_SQL + """),
train AS (SELECT * FROM labeled WHERE id IN (FROM earlier)),
test AS (SELECT * FROM labeled WHERE id NOT IN (FROM earlier))"""


def test_learned_weights_halve_the_error(spark):
    train, test, n_train, n_test = time_split(spark, data_dir("sf0.01"))
    weights = learn_weights(train)
    assert set(weights) == set(RIDE_FEATURES.columns) and all(0 <= w < float("inf") for w in weights.values())
    pairs = neighbors.pair_distances(test, train, lambda a, b: weighted(RIDE_FEATURES, weights, a, b), RIDE_FEATURES.columns, train_rows=n_train, test_rows=n_test)
    learned = neighbors.predictions(test, neighbors.rank_neighbors(pairs, 10), [(10, 10)])
    plain = fare_predictions_for(train, test, n_train, n_test, ks=(10,))
    errors = [x.agg(F.avg("abs_error")).first()[0] for x in (learned, plain)]
    print(errors, weights)
    assert errors[0] <= errors[1] / 2
    assert set(learn_weights(train.limit(0)).values()) == {1.0}


def test_more_rides_ask_the_fare_model_no_more_questions(spark, monkeypatch):
    # Made-up rides of two products.
    features = {"distance": 1.5, "hour": 7, "surge_multiplier": 1.0, "temp": 9.0, "clouds": 0.5, "pressure": 990.0, "rain": 0.0, "humidity": 0.5, "wind": 3.0}
    texts = {"cab_type": "U", "day": "MONDAY", "destination": "Ost", "source": "é"}
    rides = [features | texts | {"id": str(i), "distance": 1.0 + i % 7, "name": "xy"[i % 2], "label": 5.0 + i % 7 + 3.0 * (i % 2)} for i in range(60)]
    train, asked, predict = spark.createDataFrame(rides), [], feature_weights.predict_fares
    monkeypatch.setattr(feature_weights, "predict_fares", lambda model, own: asked.append(own.count()) or predict(model, own))
    weights = [learn_weights(own) for own in (train, train.union(train))]
    assert asked[0] == asked[1]
    assert weights[0]["name"] > 0 and weights[0]["distance"] > 0 and weights[0]["wind"] == pytest.approx(0, abs=1e-6)
