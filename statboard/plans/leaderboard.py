"""Career totals and the career leaderboard.

The leaderboard answers: who are the ``k`` people with the highest career
total, how many awards did each win, and for which teams did each play?

The plan aggregates before it joins.  Stat lines are reduced to one row per
(player, team) by a hash aggregate (partial aggregation on the map side
keeps a hot player cheap), given team names, and regrouped to one row per
player; people are reduced to one row per resolved id and awards to one
count per player.  The three summaries are all partitioned by the id, so
joining them needs no further shuffle, and the top ``k`` is a take-ordered
step rather than a global sort.

Semantics:

* a person's id is the first present of player, coach and hall-of-fame id,
  and people without any id form one group;
* a resolved id carried by ``n`` person rows multiplies its total by ``n``
  (the award count is not multiplied); ``career_totals(dedupe_people=True)``
  counts each id once instead;
* a team is named by its lowest-year season row, ties by the lowest name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.functions.columns import array_to_text, display_name, first_present, whole_total
from statboard.operators.joins import BROADCAST_ROWS, broadcast_if_bounded, left_join_spreading_nulls
from statboard.operators.ranking import sort_ranked, top_k
from statboard.operators.tables import count_by_key, one_per_key, summarize
from statboard.plans.hockey import (
    ASSISTS,
    AWARDS,
    CAREER_SQL,
    GOAL_VALUE_SQL,
    HOCKEY,
    PERSONS,
    SCORING,
    PEOPLE_SQL,
    TEAM_NAMES_SQL,
    TEAM_SEASONS,
    LeaderboardSpec,
    read_source,
)


def resolve_entities(persons: DataFrame, spec: LeaderboardSpec = HOCKEY) -> DataFrame:
    """One ``(masterId, userName)`` per person row, without deduplicating."""
    return persons.select(
        first_present(*spec.entity_ids).alias("masterId"),
        display_name(*spec.entity_names).alias("userName"),
    )


def label_per_key(dim: DataFrame, spec: LeaderboardSpec = HOCKEY) -> DataFrame:
    """One label per dimension key: the lowest-order row's, then the lowest."""
    return one_per_key(dim, spec.dim_key, spec.dim_label, spec.dim_order_value())


def occurrence_counts(occurrences: DataFrame, spec: LeaderboardSpec = HOCKEY) -> DataFrame:
    """Occurrence rows per non-null key, as ``(key, count_col)``."""
    key = spec.occurrence_key
    return count_by_key(occurrences.where(F.col(key).isNotNull()), key, spec.count_col)


def _labels(dim: DataFrame, spec: LeaderboardSpec, max_rows: int) -> tuple[DataFrame, bool]:
    """One label per dimension key, marked for broadcast when proven small."""
    labels = label_per_key(dim, spec).select(
        F.col(spec.dim_key).alias("_label_key"), F.col(spec.dim_label).alias("_label")
    )
    return broadcast_if_bounded(labels, max_rows, source=dim)


def fact_pairs(facts: DataFrame, spec: LeaderboardSpec = HOCKEY) -> DataFrame:
    """Facts summed per (fact key, dimension key): ``_key, _dim_key, _sum``.

    A hash aggregate with a fixed-width buffer, combined on the map side:
    a key holding a third of all rows still sends one row per dimension
    key and task.  Everything downstream works on these pairs.
    """
    lines = facts.where(F.col(spec.fact_key).isNotNull()).select(
        F.col(spec.fact_key).alias("_key"),
        F.col(spec.fact_label_key).alias("_dim_key"),
        spec.value().alias("_value"),
    )
    return lines.groupBy("_key", "_dim_key").agg(F.sum("_value").alias("_sum"))


def fact_summaries(
    facts: DataFrame,
    dim: DataFrame,
    spec: LeaderboardSpec = HOCKEY,
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Per fact key: ``total`` (null when no value) and sorted label set.

    Facts are first reduced to (key, dimension key) pairs; only the pairs
    are given labels -- by broadcast when the labels are proven small, by
    a shuffle join otherwise, with null dimension keys spread over tasks --
    and regrouped per key.
    """
    pairs = fact_pairs(facts, spec)
    labels, small = _labels(dim, spec, max_rows)
    if small:
        named = pairs.join(labels, pairs["_dim_key"] == labels["_label_key"], "left")
    else:
        named = left_join_spreading_nulls(pairs, labels, "_dim_key", "_label_key")
    grouped = summarize(named, "_key", {"total": F.sum("_sum"), "_labels": F.collect_set("_label")})
    return grouped.select(
        F.col("_key").alias(spec.fact_key),
        "total",
        F.array_sort("_labels").alias(spec.labels_col),
    )


def career_totals(
    persons: DataFrame,
    facts: DataFrame,
    dim: DataFrame,
    occurrences: DataFrame,
    spec: LeaderboardSpec = HOCKEY,
    total_type: str = "bigint",
    dedupe_people: bool = False,
    identified_only: bool = False,
) -> DataFrame:
    """One row per resolved person id: masterId, Name, Awards, total, Teams.

    * Name: the lowest display name among the id's person rows.
    * Awards: occurrence rows whose key equals the id exactly, 0 if none.
    * total: sum of the fact values of rows whose key equals the id, times
      the number of person rows with that id (once if ``dedupe_people``),
      truncated toward zero into ``total_type``; 0 if none.
    * Teams: sorted distinct non-null labels of those rows, ``[]`` if none.

    ``identified_only`` drops the people without any id first.
    """
    people = resolve_entities(persons, spec)
    if identified_only:
        people = people.where(F.col("masterId").isNotNull())
    groups = people.groupBy("masterId").agg(
        F.min("userName").alias(spec.name_col), F.count(F.lit(1)).alias("_rows")
    )
    totals = fact_summaries(facts, dim, spec)
    counts = occurrence_counts(occurrences, spec)
    multiplier = F.lit(1) if dedupe_people else F.col("_rows")
    joined = groups.join(
        totals, groups["masterId"] == totals[spec.fact_key], "left"
    ).join(counts, groups["masterId"] == counts[spec.occurrence_key], "left")
    return joined.select(
        groups["masterId"],
        F.col(spec.name_col),
        F.coalesce(counts[spec.count_col], F.lit(0).cast("bigint")).alias(spec.count_col),
        whole_total(totals["total"] * multiplier, total_type).alias(spec.total_col),
        F.coalesce(totals[spec.labels_col], F.array().cast("array<string>")).alias(spec.labels_col),
    )


def leaderboard(
    persons: DataFrame,
    facts: DataFrame,
    dim: DataFrame,
    occurrences: DataFrame,
    spec: LeaderboardSpec = HOCKEY,
    k: int = 10,
    keep_id: bool = False,
    dedupe_people: bool = False,
    identified_only: bool = False,
) -> DataFrame:
    """The first ``k`` rows of :func:`career_totals` by total descending.

    Ties go to the lower id (code point order), the null id last, so the
    answer is unique.  The id is dropped unless ``keep_id``.  Each input is
    scanned once: the label sets ride along with the totals (collected over
    per-(player, team) pairs, not lines), so naming the chosen rows needs
    no second pass over the facts.
    """
    totals = career_totals(
        persons,
        facts,
        dim,
        occurrences,
        spec,
        total_type=spec.total_type,
        dedupe_people=dedupe_people,
        identified_only=identified_only,
    )
    board = top_k(totals, spec.total_col, k, tie_break=["masterId"])
    out = [spec.name_col, spec.count_col, spec.total_col, spec.labels_col]
    return board.select(*(["masterId"] if keep_id else []), *out)


def aggregate_by_id_and_count(
    persons: DataFrame,
    facts: DataFrame,
    dim: DataFrame,
    occurrences: DataFrame,
    spec: LeaderboardSpec = HOCKEY,
) -> DataFrame:
    """Several aggregates over the composite key (masterId, award count).

    Each person row is matched with its award count (null if none) and
    with every fact row of its id; per (masterId, Awards), nulls grouping
    together: Name the lowest display name, goal_sum the sum of the fact
    values over the matched rows (null if none), Teams the sorted distinct
    labels.  Facts are summarized per player before the join, so a person
    with many lines is never expanded row by row.
    """
    people = resolve_entities(persons, spec)
    counts = occurrence_counts(occurrences, spec)
    with_counts = left_join_spreading_nulls(people, counts, "masterId", spec.occurrence_key)
    groups = with_counts.groupBy("masterId", spec.count_col).agg(
        F.min("userName").alias(spec.name_col), F.count(F.lit(1)).alias("_rows")
    )
    totals = fact_summaries(facts, dim, spec)
    joined = groups.join(totals, groups["masterId"] == totals[spec.fact_key], "left")
    return joined.select(
        groups["masterId"],
        groups[spec.count_col],
        F.col(spec.name_col),
        (totals["total"] * F.col("_rows")).alias("goal_sum"),
        F.coalesce(totals[spec.labels_col], F.array().cast("array<string>")).alias(spec.labels_col),
    )


def read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The four leaderboard inputs of a landing zone: people, lines, team seasons, awards."""
    return (
        read_source(spark, folder, PERSONS),
        read_source(spark, folder, SCORING),
        read_source(spark, folder, TEAM_SEASONS),
        read_source(spark, folder, AWARDS),
    )


def leaderboard_at(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 career goal scorers of the landing zone at ``folder``."""
    return leaderboard(*read_inputs(spark, folder))


def leaderboard_identified_only_at(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 career goal scorers, ignoring people who have no id."""
    return leaderboard(*read_inputs(spark, folder), identified_only=True)


def leaderboard_dedup_people_at(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 career goal scorers, each person id counted once, with the id."""
    return leaderboard(*read_inputs(spark, folder), keep_id=True, dedupe_people=True)


def assists_leaderboard_at(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 career assist makers."""
    return leaderboard(*read_inputs(spark, folder), spec=ASSISTS)


def aggregate_multi_at(spark: SparkSession, folder: str) -> DataFrame:
    """Per (masterId, award count): name, goal sum and team names."""
    return aggregate_by_id_and_count(*read_inputs(spark, folder))


# DuckDB check statements (see statboard.plans.hockey).
CAREER_TOTALS_SQL = CAREER_SQL + "SELECT masterId, Name, Awards, Goals, Teams FROM career"
TOP_GOAL_SCORERS_SQL = (
    CAREER_SQL
    + "SELECT Name, Awards, CAST(Goals AS INT) AS Goals, Teams FROM career "
    "ORDER BY Goals DESC, masterId ASC NULLS LAST LIMIT 10"
)
TOP_GOAL_SCORERS_WITH_ID_SQL = (
    CAREER_SQL.replace("coalesce(t.total * g.n, 0)", "coalesce(t.total, 0)")
    + "SELECT masterId, Name, Awards, CAST(Goals AS INT) AS Goals, Teams FROM career "
    "ORDER BY Goals DESC, masterId ASC NULLS LAST LIMIT 10"
)
TOP_IDENTIFIED_GOAL_SCORERS_SQL = (
    CAREER_SQL
    + "SELECT Name, Awards, CAST(Goals AS INT) AS Goals, Teams FROM career "
    "WHERE masterId IS NOT NULL ORDER BY Goals DESC, masterId ASC LIMIT 10"
)
TOP_ASSIST_MAKERS_SQL = (
    CAREER_SQL.replace(f"{GOAL_VALUE_SQL} AS g", "CAST(A AS DOUBLE) AS g")
    + "SELECT Name, Awards, Goals AS Assists, Teams FROM career "
    "ORDER BY Assists DESC, masterId ASC NULLS LAST LIMIT 10"
)
GOALS_BY_ID_AND_AWARDS_SQL = f"""
WITH people AS ({PEOPLE_SQL}),
team_names AS ({TEAM_NAMES_SQL}),
award_counts AS (SELECT playerID, count(*) AS Awards FROM awards_players GROUP BY playerID),
lines AS (SELECT s.playerID, {GOAL_VALUE_SQL} AS g, t.name FROM scoring s LEFT JOIN team_names t USING (tmID))
SELECT p.masterId, a.Awards, min(p.userName) AS Name, sum(l.g) AS goal_sum,
       coalesce(list_sort(list(DISTINCT l.name) FILTER (WHERE l.name IS NOT NULL)), []) AS Teams
FROM people p
LEFT JOIN award_counts a ON a.playerID = p.masterId
LEFT JOIN lines l ON l.playerID = p.masterId
GROUP BY p.masterId, a.Awards
"""


def goal_ranking_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every resolved person's goal total, highest first, ties by id (null last)."""
    totals = career_totals(*read_inputs(spark, folder)).select("masterId", "Goals")
    return sort_ranked(totals, "Goals", tie_break=["masterId"])


def top_goal_ids_at(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The first ``k`` ids of the goal ranking, with their totals."""
    totals = career_totals(*read_inputs(spark, folder)).select("masterId", "Goals")
    return top_k(totals, "Goals", k, tie_break=["masterId"])


def team_list_text_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved person's team names as one ', '-joined text."""
    totals = career_totals(*read_inputs(spark, folder))
    return totals.select("masterId", array_to_text("Teams").alias("Teams"))


GOAL_RANKING_SQL = CAREER_SQL + "SELECT masterId, Goals FROM career ORDER BY Goals DESC, masterId ASC NULLS LAST"
TOP_GOAL_IDS_SQL = GOAL_RANKING_SQL + " LIMIT 10"
TEAM_LIST_TEXT_SQL = CAREER_SQL + "SELECT masterId, array_to_string(Teams, ', ') AS Teams FROM career"
