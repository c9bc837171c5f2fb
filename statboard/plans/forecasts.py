"""Forecast the goals of the coming season from the seasons before.

A linear model is fitted on every earlier season of every player.  It works
on the logarithm of 1 + goals, so that one goal more counts for more with a
player of few goals.  Each forecast comes from a model that saw only earlier
years, so the latest season shows how well such forecasts do.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statboard.functions.columns import goal_value
from statboard.plans.hockey import SCORING, read_source
from statboard.sources.scratch import shared_folder

#: What a forecast looks at: last season, the last three and all so far, and how long the career is.
FEATURES = ("last", "recent", "career", "seasons", "games", "lines")


def season_features(scoring: DataFrame) -> DataFrame:
    """One row per player and season: what was known after it, and the goals of the next year.

    ``year`` is the season to forecast, the one after.  ``goals`` are 0 if
    the player has no line there.  Unreadable and negative goals are skipped.
    """
    value = goal_value("G")
    seasons = (
        scoring.where("playerID IS NOT NULL")
        .groupBy("playerID", "year")
        .agg(
            F.coalesce(F.sum(F.when(value >= 0, value)), F.lit(0.0)).alias("scored"),
            F.log1p(F.greatest(F.coalesce(F.sum("GP"), F.lit(0)), F.lit(0))).alias("games"),
            F.log1p(F.count(F.lit(1))).alias("lines"),
        )
        .withColumn("last", F.log1p("scored"))
    )
    so_far = Window.partitionBy("playerID").orderBy("year")
    following = F.lead(F.struct("year", "scored")).over(so_far)
    return (
        seasons.withColumn("recent", F.avg("last").over(so_far.rangeBetween(-2, 0)))
        .withColumn("career", F.avg("last").over(so_far))
        .withColumn("seasons", F.log1p(F.count(F.lit(1)).over(so_far)))
        .withColumn("next", following)
        .select(
            (F.col("year") + 1).alias("year"), "playerID", *FEATURES, "scored",
            F.when(F.col("next.year") == F.col("year") + 1, F.col("next.scored")).otherwise(0.0).alias("goals"),
        )
    )


def fit_forecast(features: DataFrame, before: int) -> LinearRegressionModel | None:
    """A model of the seasons before a year, or none if there are no such seasons."""
    past = features.where(F.col("year") < before)
    if past.isEmpty():
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(past)
    return LinearRegression(labelCol="target", regParam=1e-4).fit(vectors.select("features", F.log1p("goals").alias("target")))


def forecast_goals(scoring: DataFrame, model_path: str) -> DataFrame:
    """Forecasts for the latest season and the coming one: (year, playerID, forecast, goals).

    Covers every player with a line in the year before.  ``goals`` is null
    for the coming season.  Its model is saved as ``{model_path}/model``
    unless there is only one season; then last season's goals are repeated.
    """
    features = season_features(scoring).checkpoint()  # used by both fits and both forecasts
    latest = scoring.agg(F.max("year")).first()[0]
    found = features.select("year", "playerID", F.col("scored").alias("forecast"), "goals").limit(0)
    for year in () if latest is None else (latest, latest + 1):
        model = fit_forecast(features, year)
        rows = features.where(F.col("year") == year)
        forecast = F.col("scored")
        if model is not None:
            rows = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
            forecast = F.greatest(F.expm1("prediction"), F.lit(0.0))
            if year > latest:
                model.write().overwrite().save(f"{model_path}/model")
        goals = F.when(F.lit(year <= latest), F.col("goals"))
        found = found.unionByName(rows.select("year", "playerID", forecast.alias("forecast"), goals.alias("goals")))
    return found


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """(year, players, error): the root mean square error of ln(1 + goals) where the goals are known."""
    miss = F.log1p("forecast") - F.log1p("goals")
    return forecasts.where("goals IS NOT NULL").groupBy("year").agg(F.count(F.lit(1)).alias("players"), F.sqrt(F.avg(miss * miss)).alias("error"))


def goals_forecast_at(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the players' goals, and write the model and its error for the latest season."""
    path = shared_folder(spark, "goals-forecast")
    forecasts = forecast_goals(read_source(spark, folder, SCORING), path)
    forecast_errors(forecasts).write.parquet(f"{path}/error")
    return forecasts
