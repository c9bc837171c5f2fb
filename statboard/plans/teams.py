"""Jobs over team seasons and awards: names, histories, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.operators.tables import count_by_key, distinct_rows
from statboard.plans.hockey import AWARDS, HOCKEY, TEAM_NAMES_SQL, TEAM_SEASONS, read_source
from statboard.plans.leaderboard import label_per_key


def one_per_key_at(spark: SparkSession, folder: str) -> DataFrame:
    """One name per team id: its lowest-year season's, then the lowest name."""
    return label_per_key(read_source(spark, folder, TEAM_SEASONS), HOCKEY)


def distinct_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct (team id, name) pair, so every name a team has had."""
    return distinct_rows(read_source(spark, folder, TEAM_SEASONS), ["tmID", "name"])


def drop_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    """Team seasons with every column but tmID and name dropped."""
    teams = read_source(spark, folder, TEAM_SEASONS)
    return teams.drop(*[c for c in teams.columns if c not in ("tmID", "name")])


def team_name_history(teams: DataFrame) -> DataFrame:
    """Per (team id, name): first and last season and distinct seasons."""
    return (
        teams.where(F.col("name").isNotNull())
        .groupBy("tmID", "name")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_distinct("year").alias("seasons"),
        )
    )


def team_name_history_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every name each team has carried, with its span of seasons."""
    return team_name_history(read_source(spark, folder, TEAM_SEASONS))


def count_by_key_at(spark: SparkSession, folder: str) -> DataFrame:
    """Award rows per player id, repeats counted, null id one group."""
    return count_by_key(read_source(spark, folder, AWARDS), "playerID", "Awards")


def award_counts_by_season(awards: DataFrame) -> DataFrame:
    """Per (award, year): rows (wins) and distinct non-null players."""
    return awards.groupBy("award", "year").agg(
        F.count(F.lit(1)).alias("wins"), F.count_distinct("playerID").alias("players")
    )


def award_counts_by_season_at(spark: SparkSession, folder: str) -> DataFrame:
    """How often each award was given per season, and to how many players."""
    return award_counts_by_season(read_source(spark, folder, AWARDS))


# DuckDB check statements (see statboard.plans.hockey).
NAME_PER_TEAM_SQL = TEAM_NAMES_SQL
TEAM_NAME_PAIRS_SQL = "SELECT DISTINCT tmID, name FROM team_seasons"
TEAM_IDS_AND_NAMES_SQL = "SELECT tmID, name FROM team_seasons"
TEAM_NAME_HISTORY_SQL = """
SELECT tmID, name, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS seasons
FROM team_seasons WHERE name IS NOT NULL GROUP BY tmID, name
"""
AWARDS_PER_PLAYER_SQL = "SELECT playerID, count(*) AS Awards FROM awards_players GROUP BY playerID"
AWARDS_PER_SEASON_SQL = """
SELECT award, year, count(*) AS wins, count(DISTINCT playerID) AS players
FROM awards_players GROUP BY award, year
"""
