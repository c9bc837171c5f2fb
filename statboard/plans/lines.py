"""Jobs over the stat lines: projections, goal parsing, load checks.

Stat lines are the largest table, so every job here either streams the scan
through narrow steps or reduces it with partially aggregated built-ins
before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from statboard.functions.columns import first_present, goal_value, strip_spaces, to_integer, to_number
from statboard.operators.joins import left_join_hot_keys_apart, lookup
from statboard.operators.tables import distinct_rows, sum_by_key
from statboard.sources.scratch import shared_folder
from statboard.plans.hockey import (
    GOAL_VALUE_SQL,
    HOCKEY,
    PEOPLE_SQL,
    PERSONS,
    SCORING,
    TEAM_NAMES_SQL,
    SCORING_TYPES,
    TEAM_SEASONS,
    read_source,
)
from statboard.plans.leaderboard import label_per_key, resolve_entities


def project_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    """Only playerID and G of every stat line."""
    return read_source(spark, folder, SCORING).select("playerID", "G")


def to_number_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each goals text with its numeric reading (null when unreadable)."""
    return read_source(spark, folder, SCORING).select("G", to_number("G").alias("n"))


def to_integer_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each goals text with its value truncated toward zero into an int."""
    return read_source(spark, folder, SCORING).select("G", to_integer("G", "int").alias("n"))


def sum_by_key_at(spark: SparkSession, folder: str) -> DataFrame:
    """Total readable goals per player id (null id one group)."""
    scoring = read_source(spark, folder, SCORING)
    return sum_by_key(scoring, "playerID", goal_value("G"), "total")


def lines_with_team_names(scoring: DataFrame, teams: DataFrame) -> DataFrame:
    """Each stat line with its team's name; unknown or null teams get null.

    The one-name-per-team table is proven small before it is broadcast.
    """
    names = label_per_key(teams, HOCKEY)
    return lookup(scoring, names, "tmID", ["name"], dim_source=teams)


def join_lookup_at(spark: SparkSession, folder: str) -> DataFrame:
    """(playerID, G, team name) for every stat line, none lost or doubled."""
    scoring = read_source(spark, folder, SCORING).select("playerID", "tmID", "G")
    teams = read_source(spark, folder, TEAM_SEASONS)
    return lines_with_team_names(scoring, teams).select("playerID", "G", "name")


def set_by_key_at(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (playerID, team name) pairs of the stat lines, names not null."""
    scoring = read_source(spark, folder, SCORING).select("playerID", "tmID")
    teams = read_source(spark, folder, TEAM_SEASONS)
    named = lines_with_team_names(scoring, teams).where(F.col("name").isNotNull())
    return distinct_rows(named, ["playerID", "name"])


def join_facts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row expanded to its stat lines with team names.

    A person listed n times yields each of their lines n times, and a
    person without lines yields one row with nulls.  This is the one job
    that materializes the expansion (the leaderboard aggregates first); a
    player holding a large share of all lines is joined where the lines are,
    without a shuffle.
    """
    people = resolve_entities(read_source(spark, folder, PERSONS))
    scoring = read_source(spark, folder, SCORING).select("playerID", "tmID", "G")
    lines = lines_with_team_names(scoring, read_source(spark, folder, TEAM_SEASONS))
    lines = lines.where(F.col("playerID").isNotNull()).select("playerID", "G", "name")
    return left_join_hot_keys_apart(people, lines, "masterId", "playerID").select("masterId", "G", "name")


def quarantine_split(scoring: DataFrame, goals: str = "G") -> DataFrame:
    """Mark every stat line whose goals text is present but not a number.

    Adds ``goals`` (the numeric reading, null for bad and null text) and
    ``quarantined``; null text is not bad.  The two sides of the split are
    the rows with ``quarantined`` false and true, so no row is lost or
    doubled between them.
    """
    value = to_number(goals)
    return scoring.withColumns(
        {
            "goals": value,
            "quarantined": F.col(goals).isNotNull() & value.isNull(),
        }
    )


QUARANTINE_REASON = "goals text is not a number"


def write_quarantine(checked: DataFrame, path: str, mode: str = "overwrite") -> tuple[str, str]:
    """Write the clean lines and the quarantined ones, with a reason, apart.

    ``checked`` is the output of :func:`quarantine_split`.  The
    clean folder (``quarantined=false``) and the quarantine
    (``quarantined=true``) together hold every row exactly once; either one
    is an empty table if it has no rows.  Returns the two folders.
    """
    folders = f"{path}/quarantined=false", f"{path}/quarantined=true"
    for bad, folder in zip((False, True), folders, strict=True):
        side = checked.where(F.col("quarantined") == bad).drop("quarantined")
        side.withColumn("reason", F.lit(QUARANTINE_REASON if bad else None).cast("string")).write.mode(mode).parquet(folder)
    return folders


def quarantine_bad_goals_at(spark: SparkSession, folder: str) -> DataFrame:
    """Split stat lines into clean and quarantined tables, and read both back.

    Returns the key columns, raw G, numeric goals and the quarantine flag
    of every line, as the two written tables hold them.
    """
    scoring = read_source(spark, folder, SCORING).select("playerID", "year", "stint", "tmID", "G")
    target = shared_folder(spark, "quarantine")
    write_quarantine(quarantine_split(scoring), target)
    written = spark.read.parquet(target)
    return written.select(
        "playerID", "year", "stint", "tmID", "G", "goals", F.col("quarantined").cast("boolean")
    )


#: Stat lines that one task looks for repeats in.
LINES_PER_TASK = 1_000_000


def distinct_lines(scoring: DataFrame, per_task: int = LINES_PER_TASK) -> DataFrame:
    """Stat lines with exact repeats removed, one copy kept.

    Nearly all lines differ, so a task keeps nearly all that it reads in
    memory.  Lines are therefore dealt out by their hash first, to as many
    tasks as their number asks for.
    """
    return scoring.repartition(scoring.count() // per_task + 1, *scoring.columns).dropDuplicates()


def dedupe_scoring_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stat lines with exact repeats removed, one copy kept."""
    return distinct_lines(read_source(spark, folder, SCORING))


def late_lines(scoring: DataFrame) -> DataFrame:
    """Lines loaded at or after their season closed (1 October of year+1, UTC).

    ``days_late`` is the whole days from the close, rounded down.  Time is
    counted in microseconds since the epoch, so the session time zone does
    not matter.
    """
    close = F.make_timestamp(
        F.col("year") + 1, F.lit(10), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")
    )
    micros_late = F.unix_micros("loaded_at") - F.unix_micros(close)
    return scoring.where(micros_late >= 0).select(
        "playerID",
        "year",
        "stint",
        "tmID",
        "loaded_at",
        F.floor(micros_late / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )


def late_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stat lines that arrived after their season had closed."""
    return late_lines(read_source(spark, folder, SCORING))


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, blank texts (empty or only spaces) and row count.

    One scan computes every count as a single aggregate row, which is then
    unpivoted into one row per column.
    """
    aggregates = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for i, field in enumerate(df.schema.fields):
        col = F.col(f"`{field.name}`")
        names.append(field.name)
        aggregates.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        if isinstance(field.dataType, StringType):
            aggregates.append(F.count_if(strip_spaces(col) == "").alias(f"_b{i}"))
        else:
            aggregates.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
    counts = df.agg(*aggregates)
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_b{i}").alias("blanks"))
            for i, name in enumerate(names)
        ]
    )
    return counts.select(F.inline(entries), F.col("_rows").alias("rows"))


def column_null_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    """Null and blank counts of every stat-line column."""
    return column_null_profile(read_source(spark, folder, SCORING))


def unmatched_scoring_ids(scoring: DataFrame, persons: DataFrame) -> DataFrame:
    """Stat-line player ids that no resolved person id equals.

    Lines are first reduced to one row per player id (lines, goal sum),
    and only those summaries meet the distinct ids.  They meet in an outer
    join: Spark would move an anti-join before the sums, and then shuffle and
    sort all lines.
    """
    per_player = (
        scoring.where(F.col("playerID").isNotNull())
        .groupBy("playerID")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(goal_value("G")).alias("goals"))
    )
    ids = persons.select(first_present("playerID", "coachID", "hofID").alias("masterId")).where(
        F.col("masterId").isNotNull()
    ).distinct()
    matched = per_player.join(ids, per_player["playerID"] == ids["masterId"], "left")
    return matched.where(F.col("masterId").isNull()).drop("masterId")


def unmatched_scoring_ids_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stat lines lost by the leaderboard for lack of a person, per id."""
    return unmatched_scoring_ids(read_source(spark, folder, SCORING), read_source(spark, folder, PERSONS))


def unknown_team_codes(scoring: DataFrame, teams: DataFrame) -> DataFrame:
    """Team ids of stat lines that no team season carries, with their lines.

    Lines are summarized per team id before the anti-join, so the join
    sees one row per code.
    """
    per_team = (
        scoring.where(F.col("tmID").isNotNull())
        .groupBy("tmID")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("playerID").alias("players"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    known = teams.select("tmID").distinct()
    return per_team.join(known, "tmID", "left_anti")


def unknown_team_codes_at(spark: SparkSession, folder: str) -> DataFrame:
    """Team ids used by stat lines but missing from team seasons."""
    return unknown_team_codes(read_source(spark, folder, SCORING), read_source(spark, folder, TEAM_SEASONS))


# DuckDB check statements (see statboard.plans.hockey).
PLAYER_GOALS_TEXT_SQL = "SELECT playerID, G FROM scoring"
GOAL_NUMBERS_SQL = f"SELECT G, {GOAL_VALUE_SQL} AS n FROM scoring"
GOAL_INTEGERS_SQL = f"SELECT G, CAST(trunc({GOAL_VALUE_SQL}) AS INTEGER) AS n FROM scoring"
GOALS_PER_PLAYER_SQL = f"SELECT playerID, sum({GOAL_VALUE_SQL}) AS total FROM scoring GROUP BY playerID"
LINES_WITH_TEAM_NAMES_SQL = (
    f"SELECT s.playerID, s.G, t.name FROM scoring s LEFT JOIN ({TEAM_NAMES_SQL}) t ON t.tmID = s.tmID"
)
PLAYER_TEAM_NAMES_SQL = (
    f"SELECT DISTINCT s.playerID, t.name FROM scoring s JOIN ({TEAM_NAMES_SQL}) t ON t.tmID = s.tmID "
    "WHERE t.name IS NOT NULL"
)
PEOPLE_WITH_LINES_SQL = (
    f"SELECT p.masterId, l.G, l.name FROM ({PEOPLE_SQL}) p LEFT JOIN ({LINES_WITH_TEAM_NAMES_SQL}) l "
    "ON l.playerID = p.masterId"
)
QUARANTINE_FLAGS_SQL = (
    f"SELECT playerID, year, stint, tmID, G, {GOAL_VALUE_SQL} AS goals, "
    f"(G IS NOT NULL AND ({GOAL_VALUE_SQL}) IS NULL) AS quarantined FROM scoring"
)
DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM scoring"
LATE_LINES_SQL = """
SELECT playerID, year, stint, tmID, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(make_timestamp(year + 1, 10, 1, 0, 0, 0))) / 86400000000.0) AS INTEGER)
         AS days_late
FROM scoring
WHERE epoch_us(loaded_at) >= epoch_us(make_timestamp(year + 1, 10, 1, 0, 0, 0))
"""
UNMATCHED_PLAYER_IDS_SQL = f"""
SELECT playerID, count(*) AS lines, sum({GOAL_VALUE_SQL}) AS goals
FROM scoring
WHERE playerID IS NOT NULL
  AND playerID NOT IN (SELECT masterId FROM ({PEOPLE_SQL}) WHERE masterId IS NOT NULL)
GROUP BY playerID
"""
UNKNOWN_TEAM_CODES_SQL = """
SELECT tmID, count(*) AS lines, count(DISTINCT playerID) AS players, min(year) AS first_year, max(year) AS last_year
FROM scoring
WHERE tmID IS NOT NULL AND tmID NOT IN (SELECT tmID FROM team_seasons)
GROUP BY tmID
"""
COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE trim({name}, ' ') = '')" if dtype == "string" else "CAST(0 AS BIGINT)")
    + " AS blanks, count(*) AS rows FROM scoring"
    for name, dtype in SCORING_TYPES.items()
)


def points_mismatches(scoring: DataFrame) -> DataFrame:
    """Stat lines whose reported points differ from goals plus assists.

    Only lines with readable goals and non-null assists and points are
    compared; ``expected`` is goals plus assists.  A narrow filter over the
    scan: no shuffle.
    """
    expected = goal_value("G") + F.col("A")
    return scoring.where(expected.isNotNull() & F.col("Pts").isNotNull() & (F.col("Pts") != expected)).select(
        "playerID", "year", "stint", "tmID", "G", "A", "Pts", expected.alias("expected")
    )


def points_mismatches_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stat lines whose points are not goals plus assists, for review."""
    return points_mismatches(read_source(spark, folder, SCORING))


POINTS_MISMATCHES_SQL = f"""
SELECT playerID, year, stint, tmID, G, A, Pts, {GOAL_VALUE_SQL} + A AS expected
FROM scoring
WHERE ({GOAL_VALUE_SQL} + A) IS NOT NULL AND Pts IS NOT NULL AND Pts <> {GOAL_VALUE_SQL} + A
"""
