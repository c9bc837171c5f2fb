"""Goal forecasts against repeating the last season and against one number for everybody."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from statboard.plans import forecasts
from statboard.plans.hockey import SCORING, read_source
from statboard.sources.scratch import shared_folder


def test_forecasts_beat_simple_ones(spark, sf001):
    scoring = read_source(spark, sf001, SCORING)
    path = shared_folder(spark, "forecast-test")
    found = forecasts.forecast_goals(scoring, path)
    latest = scoring.agg(F.max("year")).first()[0]
    rows = found.where(F.col("year") == latest).join(forecasts.season_features(scoring).drop("goals"), ["year", "playerID"]).collect()
    actual, last = (np.log1p([r[c] for r in rows]) for c in ("goals", "scored"))
    error = forecasts.forecast_errors(found).collect()
    assert [(r.year, r.players) for r in error] == [(latest, len(rows))]
    assert error[0].error < 0.9 * np.sqrt(np.mean((last - actual) ** 2))
    assert error[0].error < actual.std()
    coming = found.where(F.col("year") == latest + 1)
    players = scoring.where((F.col("year") == latest) & F.col("playerID").isNotNull()).select("playerID").distinct().count()
    assert coming.count() == players == coming.where("goals IS NULL AND forecast >= 0").count()
    assert LinearRegressionModel.load(f"{path}/model").numFeatures == len(forecasts.FEATURES)


@pytest.mark.parametrize("seasons", [0, 1, 2])
def test_few_seasons_are_enough(spark, seasons):
    rows = [("a", 2000 + i, g, 10) for i in range(seasons) for g in ("3", " 2", "-4", "n/a", None)] + [(None, 2000, "7", 1)] * bool(seasons)
    scoring = spark.createDataFrame(rows, "playerID string, year int, G string, GP int")
    found = forecasts.forecast_goals(scoring, shared_folder(spark, "forecast-test")).collect()
    assert sorted((r.year, r.goals) for r in found) == [[], [(2001, None)], [(2001, 5.0), (2002, None)]][seasons]
    assert all(r.forecast >= 0 for r in found) and (seasons != 1 or found[0].forecast == 5)
