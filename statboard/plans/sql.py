"""The SQL route: named inputs and chained SQL steps.

:func:`run_sql` registers each input as a temporary view and runs the steps
in order, each step's result registered for the next.  Every name gets a
suffix unique to the call, so two runs in one session never see each
other's views; the views are dropped once the final plan is built (Spark
analyzes each step as it is created, so the result no longer needs them).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from statboard.functions.columns import NUMBER_PATTERN
from statboard.operators.joins import BROADCAST_ROWS, has_at_most
from statboard.plans.hockey import AWARDS, PERSONS, SCORING, TEAM_SEASONS, read_source

# Spark SQL for "text read as a finite decimal number, else null".
NUMBER_SQL = (
    "CASE WHEN abs(try_cast(trim({c}) AS DOUBLE)) < double('Infinity') "
    "AND trim({c}) RLIKE '" + NUMBER_PATTERN.replace("\\", "\\\\") + "' "
    "THEN try_cast(trim({c}) AS DOUBLE) END"
)


def run_sql(
    spark: SparkSession,
    inputs: Mapping[str, DataFrame],
    steps: Sequence[tuple[str, str]],
) -> DataFrame:
    """Run ``steps`` over ``inputs`` and return the last step's result.

    Each step is ``(name, sql)``; the SQL refers to inputs and earlier
    steps as ``{name}``.
    """
    suffix = uuid.uuid4().hex[:12]
    views = {name: f"{name}_{suffix}" for name in list(inputs) + [n for n, _ in steps]}
    created: list[str] = []
    try:
        for name, df in inputs.items():
            df.createOrReplaceTempView(views[name])
            created.append(views[name])
        result = None
        for name, text in steps:
            result = spark.sql(text.format(**views))
            result.createOrReplaceTempView(views[name])
            created.append(views[name])
        if result is None:
            raise ValueError("no SQL steps given")
        return result
    finally:
        for view in created:
            spark.catalog.dropTempView(view)


def _goal(c: str) -> str:
    return NUMBER_SQL.format(c=c)


def leaderboard_steps(broadcast_names: bool, k: int = 10) -> list[tuple[str, str]]:
    """The career-goal leaderboard as named SQL steps."""
    hint = "/*+ BROADCAST(t) */ " if broadcast_names else ""
    int_min, int_max = -(2**31), 2**31 - 1
    return [
        (
            "people",
            "SELECT coalesce(playerID, coachID, hofID) AS masterId, "
            "trim(concat_ws(' ', firstName, lastName)) AS userName FROM {persons}",
        ),
        (
            "team_names",
            "SELECT tmID, min(struct(try_cast(CAST(year AS STRING) AS BIGINT) AS y, name AS n)).n AS name "
            "FROM {teams} WHERE tmID IS NOT NULL GROUP BY tmID",
        ),
        (
            "award_counts",
            "SELECT playerID, count(*) AS Awards FROM {awards} WHERE playerID IS NOT NULL GROUP BY playerID",
        ),
        (
            "player_pairs",
            f"SELECT playerID, tmID, sum({_goal('G')}) AS total "
            "FROM {scoring} WHERE playerID IS NOT NULL GROUP BY playerID, tmID",
        ),
        (
            "player_totals",
            f"SELECT {hint}p.playerID, sum(p.total) AS total, array_sort(collect_set(t.name)) AS Teams "
            "FROM {player_pairs} p LEFT JOIN {team_names} t ON p.tmID = t.tmID GROUP BY p.playerID"
            if broadcast_names
            # Shuffled: pairs with a null team id never match; salt them over
            # tasks instead of sending them all to the one owning the null hash.
            else "SELECT p.playerID, sum(p.total) AS total, array_sort(collect_set(t.name)) AS Teams "
            "FROM (SELECT *, CASE WHEN tmID IS NULL THEN CAST(pmod(xxhash64(playerID), 32) AS INT) "
            "ELSE 0 END AS salt FROM {player_pairs}) p "
            "LEFT JOIN (SELECT *, 0 AS salt FROM {team_names}) t ON p.tmID = t.tmID AND p.salt = t.salt "
            "GROUP BY p.playerID",
        ),
        (
            "person_groups",
            "SELECT masterId, min(userName) AS Name, count(*) AS n FROM {people} GROUP BY masterId",
        ),
        (
            "career",
            "SELECT g.masterId, g.Name, coalesce(a.Awards, 0L) AS Awards, "
            f"CASE WHEN round(coalesce(t.total * g.n, 0D), 9) > {int_min - 1} AND round(coalesce(t.total * g.n, 0D), 9) < {int_max + 1} "
            "THEN CAST(round(coalesce(t.total * g.n, 0D), 9) AS INT) "
            "ELSE raise_error('goal total out of int range') END AS Goals, "
            "coalesce(t.Teams, CAST(array() AS ARRAY<STRING>)) AS Teams "
            "FROM {person_groups} g "
            "LEFT JOIN {player_totals} t ON t.playerID = g.masterId "
            "LEFT JOIN {award_counts} a ON a.playerID = g.masterId",
        ),
        (
            "board",
            "SELECT Name, Awards, Goals, Teams FROM {career} "
            f"ORDER BY Goals DESC, masterId ASC NULLS LAST LIMIT {int(k)}",
        ),
    ]


def leaderboard_sql(
    spark: SparkSession,
    persons: DataFrame,
    scoring: DataFrame,
    teams: DataFrame,
    awards: DataFrame,
    k: int = 10,
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """The career-goal leaderboard through named SQL steps.

    Gives exactly the rows, types and order of
    :func:`statboard.plans.leaderboard.leaderboard`.  The team-name step
    is hinted for broadcast only once it is proven small: the team seasons
    it reduces are checked first, then, if needed, the step's own output.
    """
    small = has_at_most(teams, max_rows)
    if not small:
        small = has_at_most(run_sql(spark, {"teams": teams}, leaderboard_steps(False, k)[1:2]), max_rows)
    inputs = {"persons": persons, "scoring": scoring, "teams": teams, "awards": awards}
    return run_sql(spark, inputs, leaderboard_steps(small, k))


def leaderboard_sql_at(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 career goal scorers, computed through SQL steps."""
    return leaderboard_sql(
        spark,
        read_source(spark, folder, PERSONS),
        read_source(spark, folder, SCORING),
        read_source(spark, folder, TEAM_SEASONS),
        read_source(spark, folder, AWARDS),
    )


def team_lines_sql(spark: SparkSession, scoring: DataFrame, teams: DataFrame) -> DataFrame:
    """Two chained steps: one name per team, then every line with its name."""
    steps = [
        (
            "team_names",
            "SELECT tmID, min(struct(year AS y, name AS n)).n AS name "
            "FROM {teams} WHERE tmID IS NOT NULL GROUP BY tmID",
        ),
        (
            "named_lines",
            "SELECT s.playerID, s.G, t.name FROM {scoring} s LEFT JOIN {team_names} t ON s.tmID = t.tmID",
        ),
    ]
    return run_sql(spark, {"scoring": scoring, "teams": teams}, steps)


def sql_views_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stat lines with team names, through registered views and SQL steps."""
    return team_lines_sql(spark, read_source(spark, folder, SCORING), read_source(spark, folder, TEAM_SEASONS))
