"""Career reports: how players' totals grew, compare, and connect.

Stat lines are summed per player (and season) first, with partial
aggregation, so a player holding a tenth of all lines costs one row a task.
Places are counted from how many players have each total: there are far
fewer totals than players, so no task ever sorts all players.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statboard.functions.columns import goal_value, whole_total
from statboard.operators.joins import broadcast_if_bounded, lookup
from statboard.operators.ranking import top_k, top_k_per_group
from statboard.operators.tables import first_by_key
from statboard.plans.hockey import (
    AWARDS,
    GOAL_VALUE_SQL,
    LINE_KEY,
    PEOPLE_SQL,
    PERSONS,
    REVISIONS,
    SCORING,
    TEAM_SEASONS,
    read_source,
)
from statboard.plans.leaderboard import resolve_entities
from statboard.plans.revisions import CURRENT_LINES_SQL, apply_revisions
from statboard.sources.scratch import shared_folder


def _count_sum(c: str) -> Column:
    """The sum of a whole-number column, 0 if it has no value."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def places(totals: DataFrame, group: Sequence[str], total: str, place: str) -> DataFrame:
    """The place of every total in its group: 1 plus the rows with a higher one."""
    counts = totals.groupBy(*group, total).agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(*group).orderBy(F.desc(total)).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(*group, total, (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).alias(place))


def award_winning_seasons(awards: DataFrame, scoring: DataFrame) -> DataFrame:
    """Award winners with their statistics in the season of the award.

    One row per distinct (player, award, year).  ``goal_rank`` is the
    player's place among all goal scorers of that season, equal totals
    sharing one.  A winner without a stat line that season has nulls.
    """
    seasons = (
        scoring.where(F.col("playerID").isNotNull())
        .groupBy("playerID", "year")
        .agg(_count_sum("GP").alias("games"), whole_total(F.sum(goal_value("G"))).alias("goals"), _count_sum("A").alias("assists"))
        .checkpoint()  # used for the winners and for the places
    )
    winners = awards.where(F.col("playerID").isNotNull()).select("playerID", "award", "year").distinct()
    ranks, _ = broadcast_if_bounded(places(seasons, ["year"], "goals", "goal_rank"))
    return (
        winners.join(seasons, ["playerID", "year"], "left")
        .join(ranks, ["year", "goals"], "left")
        .select("playerID", "award", "year", "games", "goals", "assists", "goal_rank")
    )


def award_winning_seasons_at(spark: SparkSession, folder: str) -> DataFrame:
    """What award winners did in the season they won."""
    return award_winning_seasons(read_source(spark, folder, AWARDS), read_source(spark, folder, SCORING))


def career_goal_corrections(scoring: DataFrame, revisions: DataFrame) -> DataFrame:
    """Players whose career goals change when the revisions are merged.

    Gives total and place before and after.  A player with lines on one
    side only has 0 goals on the other.
    """
    lines = scoring.select(*LINE_KEY, "G", "A")
    sides = lines.select("playerID", goal_value("G").alias("_before"), F.lit(None).cast("double").alias("_after")).unionByName(
        apply_revisions(lines, revisions).select(
            "playerID", F.lit(None).cast("double").alias("_before"), goal_value("G").alias("_after")
        )
    )
    totals = (
        sides.where(F.col("playerID").isNotNull())
        .groupBy("playerID")
        .agg(whole_total(F.sum("_before")).alias("goals_before"), whole_total(F.sum("_after")).alias("goals_after"))
        .checkpoint()  # used for the changes and for the places of both sides
    )
    changed = totals.where("goals_before <> goals_after")
    for side in ("before", "after"):
        ranks, _ = broadcast_if_bounded(places(totals, [], f"goals_{side}", f"rank_{side}"))
        changed = changed.join(ranks, f"goals_{side}")
    return changed.select("playerID", "goals_before", "goals_after", "rank_before", "rank_after")


def career_goal_corrections_at(spark: SparkSession, folder: str) -> DataFrame:
    """Career goal totals that the revisions changed."""
    return career_goal_corrections(read_source(spark, folder, SCORING), read_source(spark, folder, REVISIONS))


def era_adjusted_goals(scoring: DataFrame) -> DataFrame:
    """Career goals, and what they are worth at the scoring level of all seasons.

    A season's level is its goals per game played over all stat lines.
    Goals count the more, the lower the level of their season is.  A season
    without goals or games adds nothing.
    """
    seasons = (
        scoring.groupBy("playerID", "year")
        .agg(F.coalesce(F.sum(goal_value("G")), F.lit(0.0)).alias("_goals"), _count_sum("GP").alias("_games"))
        .checkpoint()  # used for the players and for the levels
    )
    sums = seasons.groupBy("year").agg(F.sum("_goals").alias("_all_goals"), F.sum("_games").alias("_all_games"))
    overall = seasons.agg(F.try_divide(F.sum("_goals"), F.sum("_games"))).first()[0]
    weight = F.lit(overall).cast("double") * F.try_divide(F.col("_all_games"), F.col("_all_goals"))
    levels = sums.select("year", F.when(F.col("_all_games") != 0, weight).alias("_weight"))
    return (
        lookup(seasons.where(F.col("playerID").isNotNull()), levels, "year")
        .groupBy("playerID")
        .agg(
            F.sum("_goals").alias("goals"),
            F.coalesce(F.sum(F.col("_goals") * F.col("_weight")), F.lit(0.0)).alias("adjusted_goals"),
        )
    )


def era_adjusted_goals_at(spark: SparkSession, folder: str) -> DataFrame:
    """Career goals made comparable across eras."""
    return era_adjusted_goals(read_source(spark, folder, SCORING))


def leaderboard_history(scoring: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with the most career goals, as they stood after every season.

    A total stands from one season of a player to the next.  Totals that
    stand for the same span of years compete with each other throughout, so
    only the best ``k`` of each span are spread over its years: their number
    depends on the number of seasons, not on the number of players.
    """
    by_year = (
        scoring.groupBy("playerID", "year").agg(F.sum(goal_value("G")).alias("_goals")).checkpoint()
    )
    years = by_year.select("year").distinct()
    last = by_year.agg(F.max("year")).first()[0]
    career = Window.partitionBy("playerID").orderBy("year")
    standing = by_year.where(F.col("playerID").isNotNull()).select(
        "playerID",
        "year",
        F.coalesce(F.lead("year").over(career) - 1, F.lit(last).cast("int")).alias("_until"),
        whole_total(F.sum("_goals").over(career)).alias("goals"),
    )
    best = top_k_per_group(standing, ["year", "_until"], "goals", k, tie_break=["playerID"])
    spread = best.select("playerID", "goals", F.explode(F.sequence("year", "_until")).alias("year"))
    ranked = top_k_per_group(spread.join(F.broadcast(years), "year", "left_semi"), ["year"], "goals", k, tie_break=["playerID"])
    # At most k rows a season are left, so numbering the seasons needs no partitioning.
    numbered = ranked.withColumn("_season", F.dense_rank().over(Window.orderBy("year")))
    listed = Window.partitionBy("playerID").orderBy("year")
    previous = F.when(F.lag("_season").over(listed) == F.col("_season") - 1, F.lag("rank").over(listed))
    return numbered.select("year", F.col("rank").cast("int"), "playerID", "goals", previous.cast("int").alias("previous_rank"))


def leaderboard_history_at(spark: SparkSession, folder: str) -> DataFrame:
    """The all-time top ten after every season."""
    return leaderboard_history(read_source(spark, folder, SCORING))


def links_to_top_scorer(scoring: DataFrame, folder: str) -> DataFrame:
    """How many teammate links separate every player from the top goal scorer.

    Two players are linked if they were with the same team in the same
    year.  The search widens by one link a round: the teams and years of the
    players found last give the next players.  Players found are taken out
    of the graph, and each round is written to ``folder``, a new folder, so
    a lost executor costs one round.  ``links`` is null without a path.
    """
    named = scoring.where(F.col("playerID").isNotNull())
    totals = named.groupBy("playerID").agg(whole_total(F.sum(goal_value("G"))).alias("goals"))
    found = top_k(totals, "goals", 1, tie_break=["playerID"]).select("playerID").checkpoint()
    left = named.where(F.col("tmID").isNotNull()).select("playerID", "tmID", "year").distinct().checkpoint()
    links = 0
    while True:
        path = f"{folder}/links={links}"
        found.write.parquet(path)
        found = scoring.sparkSession.read.parquet(path)
        if found.isEmpty():
            break
        reached, _ = broadcast_if_bounded(found)
        teams = left.join(reached, "playerID", "left_semi").select("tmID", "year").distinct().checkpoint()
        left = left.join(reached, "playerID", "left_anti").checkpoint()
        found = left.join(broadcast_if_bounded(teams)[0], ["tmID", "year"], "left_semi").select("playerID").distinct()
        links += 1
    distances = scoring.sparkSession.read.parquet(folder).select("playerID", F.col("links").cast("int"))
    return named.select("playerID").distinct().join(distances, "playerID", "left")


def links_to_top_scorer_at(spark: SparkSession, folder: str) -> DataFrame:
    """Teammate links from every player to the all-time top goal scorer."""
    return links_to_top_scorer(read_source(spark, folder, SCORING), shared_folder(spark, "links-to-top-scorer"))


def player_profiles(persons: DataFrame, scoring: DataFrame, teams: DataFrame, awards: DataFrame) -> DataFrame:
    """One nested row per person: name, seasons with their teams, and awards.

    Lists are in order of the year and empty rather than null.  A team has
    the name it went by in that season.  Their length is bounded by the
    seasons, teams and awards that exist, however many lines a player has.
    """
    people = resolve_entities(persons).where(F.col("masterId").isNotNull())
    names = first_by_key(people, "masterId", "userName", alias="Name")
    with_team = scoring.where(F.col("playerID").isNotNull()).groupBy("playerID", "year", "tmID").agg(
        F.sum(goal_value("G")).alias("_g"), F.sum("A").alias("_a"), F.sum("GP").alias("_gp")
    )
    team_names = teams.where(F.col("tmID").isNotNull()).groupBy("tmID", "year").agg(F.min("name").alias("_team"))
    season = F.struct("year", "goals", "assists", "games", "teams")
    seasons = (
        lookup(with_team, team_names, ["tmID", "year"], dim_source=teams)
        .groupBy("playerID", "year")
        .agg(
            whole_total(F.sum("_g")).alias("goals"),
            _count_sum("_a").alias("assists"),
            _count_sum("_gp").alias("games"),
            F.array_sort(F.collect_set("_team")).alias("teams"),
        )
        .groupBy(F.col("playerID").alias("masterId"))
        .agg(F.array_sort(F.collect_list(season)).alias("seasons"))
    )
    won = (
        awards.where(F.col("playerID").isNotNull())
        .groupBy("playerID", "year", "award")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy(F.col("playerID").alias("masterId"))
        .agg(F.array_sort(F.collect_list(F.struct("year", "award", "times"))).alias("awards"))
    )
    joined = names.join(seasons, "masterId", "left").join(won, "masterId", "left")
    return joined.select(
        "masterId", "Name", *[F.coalesce(c, F.array().cast(joined.schema[c].dataType)).alias(c) for c in ("seasons", "awards")]
    )


def player_profiles_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profiles as Parquet, which keeps their nesting, and read them back."""
    profiles = player_profiles(*[read_source(spark, folder, t) for t in (PERSONS, SCORING, TEAM_SEASONS, AWARDS)])
    target = shared_folder(spark, "player-profiles")
    profiles.write.parquet(target)
    return spark.read.parquet(target)


def main_ids(persons: DataFrame) -> DataFrame:
    """(id, main id) for every secondary id that a person can be filed under.

    A person's main id is the first that isn't null or empty.  An id that is
    anyone's main id stands for itself and isn't listed; one that several
    people carry leads to the lowest of their main ids.
    """
    ids = F.filter(F.array("playerID", "coachID", "hofID"), lambda i: i.isNotNull() & (i != ""))
    carried = persons.select(ids.alias("_ids")).where(F.size("_ids") > 0).select(F.col("_ids")[0].alias("_main"), F.explode("_ids").alias("_id"))
    found = carried.groupBy("_id").agg(F.min("_main").alias("_main"), F.bool_or(F.col("_id") == F.col("_main")).alias("_own"))
    return found.where(~F.col("_own")).select("_id", "_main")


def repair_player_ids(scoring: DataFrame, persons: DataFrame) -> DataFrame:
    """The stat lines, refiled under the main id of the person they belong to.

    ``filed_as`` keeps the id that a line came with.  No line is lost or
    doubled, and repairing the result again changes no id.
    """
    repaired = lookup(scoring, main_ids(persons).withColumnRenamed("_id", "playerID"), "playerID", ["_main"])
    rest = [c for c in scoring.columns if c not in ("playerID", "filed_as")]
    return repaired.select(F.coalesce("_main", "playerID").alias("playerID"), F.col("playerID").alias("filed_as"), *rest)


def repair_player_ids_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repaired stat lines as a scoring table and read it back."""
    target = shared_folder(spark, "repaired-scoring")
    repair_player_ids(read_source(spark, folder, SCORING), read_source(spark, folder, PERSONS)).write.parquet(target)
    return spark.read.parquet(target)


# DuckDB check statements (see statboard.plans.hockey).
AWARD_WINNING_SEASONS_SQL = f"""
WITH seasons AS (
  SELECT playerID, year, CAST(coalesce(sum(GP), 0) AS BIGINT) AS games,
         CAST(trunc(coalesce(sum({GOAL_VALUE_SQL}), 0)) AS BIGINT) AS goals,
         CAST(coalesce(sum(A), 0) AS BIGINT) AS assists
  FROM scoring WHERE playerID IS NOT NULL GROUP BY playerID, year),
ranked AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY goals DESC) AS goal_rank FROM seasons)
SELECT w.playerID, w.award, w.year, r.games, r.goals, r.assists, r.goal_rank
FROM (SELECT DISTINCT playerID, award, year FROM awards_players WHERE playerID IS NOT NULL) w
LEFT JOIN ranked r ON r.playerID = w.playerID AND r.year = w.year
"""
CAREER_GOAL_CORRECTIONS_SQL = f"""
WITH before_ AS (
  SELECT playerID, CAST(trunc(coalesce(sum({GOAL_VALUE_SQL}), 0)) AS BIGINT) AS goals
  FROM scoring WHERE playerID IS NOT NULL GROUP BY playerID),
after_ AS (
  SELECT playerID, CAST(trunc(coalesce(sum({GOAL_VALUE_SQL}), 0)) AS BIGINT) AS goals
  FROM ({CURRENT_LINES_SQL}) WHERE playerID IS NOT NULL GROUP BY playerID),
totals AS (
  SELECT playerID, coalesce(b.goals, 0) AS goals_before, coalesce(a.goals, 0) AS goals_after
  FROM before_ b FULL JOIN after_ a USING (playerID)),
ranked AS (
  SELECT *, rank() OVER (ORDER BY goals_before DESC) AS rank_before, rank() OVER (ORDER BY goals_after DESC) AS rank_after
  FROM totals)
SELECT * FROM ranked WHERE goals_before <> goals_after
"""
ERA_ADJUSTED_GOALS_SQL = f"""
WITH lines AS (SELECT playerID, year, GP, coalesce({GOAL_VALUE_SQL}, 0) AS g FROM scoring),
levels AS (SELECT year, sum(g) / nullif(sum(GP), 0) AS level FROM lines GROUP BY year)
SELECT l.playerID, sum(l.g) AS goals,
       coalesce(sum(l.g * (SELECT sum(g) / nullif(sum(GP), 0) FROM lines) / nullif(v.level, 0)), 0) AS adjusted_goals
FROM lines l JOIN levels v USING (year) WHERE l.playerID IS NOT NULL GROUP BY l.playerID
"""
LEADERBOARD_HISTORY_SQL = f"""
WITH by_year AS (
  SELECT playerID, year, sum({GOAL_VALUE_SQL}) AS g FROM scoring WHERE playerID IS NOT NULL GROUP BY playerID, year),
years AS (SELECT year, row_number() OVER (ORDER BY year) AS n FROM (SELECT DISTINCT year FROM scoring)),
totals AS (
  SELECT y.year, y.n, b.playerID, CAST(trunc(coalesce(sum(b.g), 0)) AS BIGINT) AS goals
  FROM years y JOIN by_year b ON b.year <= y.year GROUP BY y.year, y.n, b.playerID),
listed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY goals DESC, playerID) AS INTEGER) AS rank
  FROM totals QUALIFY rank <= 10)
SELECT l.year, l.rank, l.playerID, l.goals, p.rank AS previous_rank
FROM listed l LEFT JOIN listed p ON p.n = l.n - 1 AND p.playerID = l.playerID
"""
PLAYER_PROFILES_SQL = f"""
WITH names AS (SELECT masterId, min(userName) AS Name FROM ({PEOPLE_SQL}) WHERE masterId IS NOT NULL GROUP BY masterId),
team_names AS (SELECT tmID, year, min(name) AS name FROM team_seasons GROUP BY tmID, year),
seasons AS (
  SELECT s.playerID, s.year, CAST(trunc(coalesce(sum({GOAL_VALUE_SQL}), 0)) AS BIGINT) AS goals,
         CAST(coalesce(sum(s.A), 0) AS BIGINT) AS assists, CAST(coalesce(sum(s.GP), 0) AS BIGINT) AS games,
         coalesce(list_sort(list(DISTINCT t.name) FILTER (WHERE t.name IS NOT NULL)), []) AS teams
  FROM scoring s LEFT JOIN team_names t ON t.tmID = s.tmID AND t.year = s.year GROUP BY s.playerID, s.year),
won AS (SELECT playerID, year, award, count(*) AS times FROM awards_players GROUP BY playerID, year, award)
SELECT n.masterId, n.Name,
       coalesce((SELECT list(row(year, goals, assists, games, teams) ORDER BY year) FROM seasons WHERE playerID = n.masterId), []) AS seasons,
       coalesce((SELECT list(row(year, award, times) ORDER BY year, award) FROM won WHERE playerID = n.masterId), []) AS awards
FROM names n
"""
REPAIRED_LINES_SQL = """
WITH ids AS (
  SELECT coalesce(nullif(playerID, ''), nullif(coachID, ''), nullif(hofID, '')) AS main, unnest([playerID, coachID, hofID]) AS id
  FROM persons),
repairs AS (
  SELECT id, min(main) AS main FROM ids
  WHERE id <> '' AND id NOT IN (SELECT main FROM ids WHERE main IS NOT NULL) GROUP BY id)
SELECT coalesce(r.main, s.playerID) AS playerID, s.playerID AS filed_as, s.* EXCLUDE (playerID)
FROM scoring s LEFT JOIN repairs r ON r.id = s.playerID
"""
