"""Season goal totals appended to a season-partitioned folder.

Each season is one partition (``year=Y``) of the output folder.  Rerunning a
season overwrites that partition as a whole, so the season is replaced
rather than doubled, also when it has no lines any more; every other season
is left untouched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.functions.columns import goal_value
from statboard.plans.hockey import GOAL_VALUE_SQL, SCORING, read_source
from statboard.sources.scratch import shared_folder


def season_totals(scoring: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Lines and readable goals per (year, non-null player), for ``seasons``."""
    lines = scoring.where(F.col("playerID").isNotNull())
    if seasons is not None:
        lines = lines.where(F.col("year").isin([int(s) for s in seasons]))
    return lines.groupBy("year", "playerID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(goal_value("G")).alias("goals")
    )


def write_seasons(scoring: DataFrame, path: str, seasons: Iterable[int] | None = None) -> None:
    """Replace the given seasons' partitions, or the whole folder if none are given."""
    if seasons is not None:
        for season in sorted({int(s) for s in seasons}):
            totals = season_totals(scoring, [season]).drop("year")
            totals.write.mode("overwrite").parquet(f"{path}/year={season}")
        return
    (
        # Rebalance by season: adaptive execution splits a large season over
        # several writers and merges small ones, so files stay well sized.
        season_totals(scoring)
        .hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year")
        .parquet(path)
    )


def append_season_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write every season's totals, then rerun the latest season, and read back.

    The folder ends with one row per (year, player): rerunning a season
    replaced its partition instead of appending a second copy.
    """
    scoring = read_source(spark, folder, SCORING)
    path = shared_folder(spark, "season-totals")
    write_seasons(scoring, path)
    latest = scoring.agg(F.max("year")).first()[0]
    if latest is not None:
        write_seasons(scoring, path, [latest])
    return spark.read.parquet(path).select(
        F.col("year").cast("int").alias("year"), "playerID", "lines", "goals"
    )


# DuckDB check statement (see statboard.plans.hockey).
SEASON_GOAL_TOTALS_SQL = f"""
SELECT year, playerID, count(*) AS lines, sum({GOAL_VALUE_SQL}) AS goals
FROM scoring WHERE playerID IS NOT NULL GROUP BY year, playerID
"""
