"""Players and goals over leagues, seasons and teams: subtotals, streaks, rosters and long spans.

Stat lines are reduced to small sums or spans before anything is ranked,
counted or joined, so a player or team with very many lines costs no more
than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statboard.functions.columns import goal_value
from statboard.plans.hockey import GOAL_VALUE_SQL, SCORING, read_source
from statboard.sources.scratch import shared_folder

#: Goals in a season that count for a streak.
STREAK_GOALS = 20
#: Seasons in a span of :func:`players_over_years`.
SPAN = 10
#: Size of a stored summary, as a power of two: its estimates are off by 1.6% on average.
SUMMARY_SIZE = 12


#: Stat lines whose sums, at all levels, one task of :func:`goals_rollup` holds.
ROLLUP_LINES = 250_000


def goals_rollup(scoring: DataFrame, per_task: int = ROLLUP_LINES) -> DataFrame:
    """Goals per league, season and team, with subtotals.

    ``level`` is 0 for a team's season, 1 for a league's season, 2 for a
    league and 3 for everything; it tells a subtotal from lines whose league
    or team is null.  Lines are summed per player first, so only these sums
    are repeated for the levels.  All sums of a player then meet in one task,
    which makes them distinct at every level; there are as many tasks as the
    number of lines asks for.
    """
    tasks = scoring.count() // per_task + 1
    keys = ["lgID", "year", "tmID"]
    sums = F.sum("lines").alias("lines"), F.sum("goals").alias("goals")
    lines = scoring.select(*keys, "playerID", goal_value("G").alias("goals")).repartition(tasks, *keys, "playerID")
    per_player = lines.groupBy(*keys, "playerID").agg(F.count(F.lit(1)).alias("lines"), F.sum("goals").alias("goals"))
    levels = [
        F.struct(F.lit(level).alias("level"), *[(F.col(k) if i < 3 - level else F.lit(None)).alias(k) for i, k in enumerate(keys)])
        for level in range(4)
    ]
    repeated = per_player.repartition(tasks, "playerID").select("playerID", "lines", "goals", F.inline(F.array(*levels)))
    totals = repeated.groupBy("level", *keys, "playerID").agg(*sums).groupBy("level", *keys).agg(*sums, F.count("playerID").alias("players"))
    return totals.select("lgID", "year", "tmID", "level", "lines", "players", "goals")


def goals_rollup_at(spark: SparkSession, folder: str) -> DataFrame:
    """Goals by league, season and team, with subtotals."""
    return goals_rollup(read_source(spark, folder, SCORING))


def scoring_streaks(scoring: DataFrame, least: float = STREAK_GOALS) -> DataFrame:
    """Each player's longest run of consecutive seasons with ``least`` goals.

    In a run, the year and the number of the season among the player's good
    ones rise together, so their difference names the run.  Of equally long
    runs the earliest counts.
    """
    seasons = (
        scoring.where(F.col("playerID").isNotNull())
        .groupBy("playerID", "year")
        .agg(F.sum(goal_value("G")).alias("goals"))
        .where(F.col("goals") >= least)
    )
    number = F.row_number().over(Window.partitionBy("playerID").orderBy("year"))
    runs = (
        seasons.withColumn("run", F.col("year") - number)
        .groupBy("playerID", "run")
        .agg(F.min("year").alias("first"), F.max("year").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("goals").alias("goals"))
    )
    longest = runs.groupBy("playerID").agg(F.max(F.struct("n", -F.col("first"), "first", "last", "goals")).alias("run"))
    return longest.select(
        "playerID",
        F.col("run.first").alias("first_year"),
        F.col("run.last").alias("last_year"),
        F.col("run.n").cast("int").alias("seasons"),
        F.col("run.goals").alias("goals"),
    )


def scoring_streaks_at(spark: SparkSession, folder: str) -> DataFrame:
    """The longest run of seasons with 20 goals of every player who has one."""
    return scoring_streaks(read_source(spark, folder, SCORING))


def peak_rosters(scoring: DataFrame) -> DataFrame:
    """The most players each team had under way in one year, and the first such year.

    A player is under way from the first to the last season with the team.
    Each one adds 1 in the first year and takes it away after the last, and
    a running sum over these few numbers per team gives every year's count.
    """
    spans = (
        scoring.where(F.col("playerID").isNotNull() & F.col("tmID").isNotNull())
        .groupBy("tmID", "playerID")
        .agg(F.min("year").alias("first"), F.max("year").alias("last"))
    )
    steps = F.array(
        F.struct(F.col("first").alias("year"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("year"), F.lit(-1).alias("step")),
    )
    changes = spans.select("tmID", F.inline(steps)).groupBy("tmID", "year").agg(F.sum("step").alias("step"))
    under_way = F.sum("step").over(Window.partitionBy("tmID").orderBy("year"))
    peak = changes.withColumn("players", under_way).groupBy("tmID").agg(F.max(F.struct("players", -F.col("year"), "year")).alias("peak"))
    return peak.select("tmID", "peak.players", F.col("peak.year").alias("peak_year"))


def peak_rosters_at(spark: SparkSession, folder: str) -> DataFrame:
    """The largest roster of every team."""
    return peak_rosters(read_source(spark, folder, SCORING))


def write_player_summaries(scoring: DataFrame, target: str) -> None:
    """Store one summary of the distinct players per team and season.

    Summaries have a fixed size and can be merged, which serves any span of
    seasons without reading the stat lines again.
    """
    present = scoring.where(F.col("tmID").isNotNull())
    summary = F.hll_sketch_agg("playerID", F.lit(SUMMARY_SIZE)).alias("summary")
    present.groupBy("tmID", "year").agg(summary).write.mode("overwrite").parquet(target)


def players_over_years(summaries: DataFrame, span: int = SPAN) -> DataFrame:
    """About how many distinct players each team had in the ``span`` seasons up to each of its seasons."""
    reached = summaries.select("tmID", F.explode(F.sequence(F.col("year"), F.col("year") + span - 1)).alias("year"), "summary")
    merged = reached.join(summaries.select("tmID", "year"), ["tmID", "year"], "left_semi").groupBy("tmID", "year")
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).cast("double").alias("players"))


def players_over_years_at(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct players per team over ten seasons, from stored summaries."""
    target = shared_folder(spark, "player-summaries")
    write_player_summaries(read_source(spark, folder, SCORING), target)
    return players_over_years(spark.read.parquet(target))


# DuckDB check statements (see statboard.plans.hockey).
GOALS_ROLLUP_SQL = f"""
SELECT lgID, year, tmID, bit_count(grouping(lgID, year, tmID)) AS level, count(*) AS lines,
       count(DISTINCT playerID) AS players, sum({GOAL_VALUE_SQL}) AS goals
FROM scoring GROUP BY ROLLUP (lgID, year, tmID)
"""
SCORING_STREAKS_SQL = f"""
WITH good AS (
  SELECT playerID, year, sum({GOAL_VALUE_SQL}) AS goals FROM scoring
  WHERE playerID IS NOT NULL GROUP BY ALL HAVING sum({GOAL_VALUE_SQL}) >= 20),
starts AS (
  SELECT *, year <> 1 + lag(year, 1, -9) OVER (PARTITION BY playerID ORDER BY year) AS begins FROM good),
runs AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY playerID ORDER BY year) AS run FROM starts)
SELECT playerID, min(year) AS first_year, max(year) AS last_year, count(*) AS seasons, sum(goals) AS goals
FROM runs GROUP BY playerID, run
QUALIFY row_number() OVER (PARTITION BY playerID ORDER BY count(*) DESC, min(year)) = 1
"""
PEAK_ROSTERS_SQL = """
WITH spans AS (
  SELECT tmID, playerID, min(year) AS first, max(year) AS last FROM scoring
  WHERE tmID IS NOT NULL AND playerID IS NOT NULL GROUP BY ALL),
years AS (SELECT tmID, unnest(range(first, last + 1)) AS year FROM spans)
SELECT tmID, count(*) AS players, year FROM years GROUP BY tmID, year
QUALIFY row_number() OVER (PARTITION BY tmID ORDER BY count(*) DESC, year) = 1
"""
PLAYERS_OVER_YEARS_SQL = """
SELECT t.tmID, t.year, count(DISTINCT s.playerID) AS players
FROM (SELECT DISTINCT tmID, year FROM scoring WHERE tmID IS NOT NULL) t
JOIN scoring s ON s.tmID = t.tmID AND s.year BETWEEN t.year - 9 AND t.year
GROUP BY ALL
"""
