"""The career-goal leaderboard kept current while stat lines stream in.

People, team seasons and awards are fixed lookups: they are reduced once
(one row per resolved id with its name, row count and award count; one
name per team) and checkpointed.  The stream keeps one state row per player
(goal total and the set of team ids).  After each micro-batch the full
player totals are joined to the people, the top ``k`` is taken, only those
rows get their team names, and the ten-row result is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statboard.functions.columns import goal_value, whole_total
from statboard.operators.joins import broadcast_if_bounded
from statboard.operators.ranking import top_k
from statboard.plans.hockey import HOCKEY
from statboard.plans.leaderboard import label_per_key, occurrence_counts, resolve_entities
from statboard.sources.files import write_table
from statboard.streaming.common import start


def player_totals_stream(lines: DataFrame) -> DataFrame:
    """Per non-null player: goal total and the set of team ids so far."""
    return (
        lines.where(F.col("playerID").isNotNull())
        .groupBy("playerID")
        .agg(F.sum(goal_value("G")).alias("total"), F.collect_set("tmID").alias("team_ids"))
    )


def prepare_lookups(persons: DataFrame, teams: DataFrame, awards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fixed sides, reduced and checkpointed once.

    Returns people per resolved id (Name, row count, Awards) and one name
    per team id, the latter marked for broadcast when proven small.
    """
    people = resolve_entities(persons)
    groups = people.groupBy("masterId").agg(
        F.min("userName").alias("Name"), F.count(F.lit(1)).alias("_rows")
    )
    counts = occurrence_counts(awards, HOCKEY)
    fixed = (
        groups.join(counts, groups["masterId"] == counts["playerID"], "left")
        .select("masterId", "Name", "_rows", F.coalesce("Awards", F.lit(0).cast("bigint")).alias("Awards"))
        .checkpoint()
    )
    names = label_per_key(teams, HOCKEY).select("tmID", F.col("name").alias("team_name"))
    names, _ = broadcast_if_bounded(names.checkpoint())
    return fixed, names


def board_from_totals(totals: DataFrame, fixed: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` people given per-player totals, with team names."""
    joined = fixed.join(totals, fixed["masterId"] == totals["playerID"], "left")
    scored = joined.select(
        "masterId",
        "Name",
        "Awards",
        whole_total(F.col("total") * F.col("_rows"), "int").alias("Goals"),
        F.coalesce("team_ids", F.array().cast("array<string>")).alias("team_ids"),
    )
    best = top_k(scored, "Goals", k, tie_break=["masterId"])
    exploded = best.select("masterId", "Name", "Awards", "Goals", F.explode_outer("team_ids").alias("tmID"))
    named = exploded.join(names, "tmID", "left")
    regrouped = named.groupBy("masterId", "Name", "Awards", "Goals").agg(
        F.array_sort(F.collect_set("team_name")).alias("Teams")
    )
    return top_k(regrouped, "Goals", k, tie_break=["masterId"]).select("Name", "Awards", "Goals", "Teams")


def start_streaming_leaderboard(
    lines: DataFrame,
    persons: DataFrame,
    teams: DataFrame,
    awards: DataFrame,
    result: str,
    checkpoint: str,
    k: int = 10,
) -> StreamingQuery:
    """Rewrite the ``k``-row leaderboard at ``result`` after every batch."""
    fixed, names = prepare_lookups(persons, teams, awards)

    def write(batch: DataFrame, batch_id: int) -> None:
        board = board_from_totals(batch, fixed, names, k)
        write_table(board, result, "parquet", mode="overwrite", single_file=True, ordered=True)

    return start(player_totals_stream(lines), checkpoint, write, output_mode="complete")


def read_leaderboard(spark: SparkSession, result: str) -> DataFrame:
    """The leaderboard as last written (one file, rows in rank order)."""
    return spark.read.parquet(result)
