"""Merging stat-line revisions into the stat lines.

A line key is (playerID, year, stint, tmID), null equal to null.  Per key
the deciding revision is the one with the latest ``revised_at``, ties going
to the larger ``revision_id``:

* ``delete`` removes every stat line with the key;
* ``update`` / ``insert`` replace G and A on every line with the key, or add
  one line (key, G, A, nulls elsewhere) when there is none.

Lines no revision names pass through unchanged.  The merge is a function of
the base lines and the set of revisions, so running it again with the same
revisions, or with revisions in another order, gives the same lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.operators.joins import BROADCAST_ROWS, has_at_most, split_by_keys
from statboard.plans.hockey import (
    AWARDS,
    CAREER_SQL,
    LINE_KEY,
    PERSONS,
    REVISIONS,
    SCORING,
    TEAM_SEASONS,
    read_source,
)
from statboard.plans.leaderboard import leaderboard
from statboard.sources.scratch import shared_folder

# Columns that a list of merged stat lines shows; the merged table has all columns of the lines.
MERGED_COLUMNS = ("playerID", "year", "stint", "tmID", "G", "A", "GP", "loaded_at", "last_revision_id")


def deciding_revisions(revisions: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per line key: the revision that decides it.

    A max over (revised_at, revision_id, ...) structs, aggregated partially
    before the shuffle on the key.
    """
    latest = F.max(F.struct("revised_at", "revision_id", "op", "G", "A")).alias("_d")
    return revisions.groupBy(*key).agg(latest).select(
        *key,
        F.col("_d.revision_id").alias("revision_id"),
        F.col("_d.revised_at").alias("revised_at"),
        F.col("_d.op").alias("op"),
        F.col("_d.G").alias("G"),
        F.col("_d.A").alias("A"),
    )


def apply_revisions(
    lines: DataFrame,
    revisions: DataFrame,
    key: Sequence[str] = LINE_KEY,
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """The current stat lines after the deciding revisions are applied.

    Returns all columns of ``lines`` and ``last_revision_id``, so the result
    is a scoring table itself, and merging the same revisions into it again
    changes nothing.  A line that no revision names keeps the
    ``last_revision_id`` it has.

    Deciding revisions that are proven few are broadcast into the scans of
    the lines, so no stat line is shuffled.  Otherwise only lines that a
    revision may name are shuffled, once, and meet the revisions in a full
    join; adaptive execution splits what is uneven.
    """
    deciders = deciding_revisions(revisions, key).select(
        F.struct(*key).alias("_key"),
        F.struct("revision_id", "op", "G", "A").alias("_rev"),
    )
    deciders = deciders.checkpoint()  # used twice below
    line_key = F.struct(*key)
    if "last_revision_id" not in lines.columns:
        lines = lines.withColumn("last_revision_id", F.lit(None).cast("bigint"))
    revised = F.col("_rev").isNotNull()
    changes = {"G": F.col("_rev.G"), "A": F.col("_rev.A"), "last_revision_id": F.col("_rev.revision_id")}
    if not has_at_most(deciders, max_rows):
        named, others = split_by_keys(lines, line_key, deciders.select("_key"), max_rows)
        rows = named.select(line_key.alias("_line"), F.struct(*lines.columns).alias("_row"))
        values = {k: F.coalesce(F.col("_row")[k], F.col("_key")[k]) for k in key}
        values |= {c: F.when(revised, changed).otherwise(F.col("_row")[c]) for c, changed in changes.items()}
        merged = (
            rows.join(deciders.hint("merge"), F.col("_line") == F.col("_key"), "full")
            .where(~revised | (F.col("_rev.op") != "delete"))
            .select(*[values.get(f.name, F.col("_row")[f.name]).cast(f.dataType).alias(f.name) for f in lines.schema])
        )
        return others.unionByName(merged)
    deciders = F.broadcast(deciders)
    current = (
        lines.withColumn("_line", line_key)
        .join(deciders, F.col("_line") == F.col("_key"), "left")
        .where(~revised | (F.col("_rev.op") != "delete"))
        .select(*[F.when(revised, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else c for c in lines.columns])
    )
    named = lines.select(line_key.alias("_line")).join(deciders.select("_key"), F.col("_line") == F.col("_key"), "left_semi")
    added = deciders.where(F.col("_rev.op") != "delete").join(named.distinct(), F.col("_key") == F.col("_line"), "left_anti")
    values = {k: F.col("_key")[k] for k in key} | changes
    types = {f.name: f.dataType for f in lines.schema}
    return current.unionByName(added.select(*[values.get(c, F.lit(None)).cast(types[c]).alias(c) for c in lines.columns]))


def merge_revisions_into(
    lines: DataFrame, revisions: DataFrame, target: str, key: Sequence[str] = LINE_KEY
) -> str:
    """Write the merged stat lines to ``target`` as the current table.

    ``target`` must not be a folder ``lines`` is read from.
    """
    merged = apply_revisions(lines, revisions, key)
    merged.write.mode("overwrite").parquet(target)
    return target


def apply_scoring_revisions_at(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the revisions, write the current stat lines, and read them back."""
    lines = read_source(spark, folder, SCORING)
    revisions = read_source(spark, folder, REVISIONS)
    target = merge_revisions_into(lines, revisions, shared_folder(spark, "current-scoring"))
    return spark.read.parquet(target).select(*MERGED_COLUMNS)


def leaderboard_after_revisions_at(spark: SparkSession, folder: str) -> DataFrame:
    """The career-goal leaderboard over the stat lines after revisions."""
    merged = apply_revisions(read_source(spark, folder, SCORING), read_source(spark, folder, REVISIONS))
    return leaderboard(
        read_source(spark, folder, PERSONS),
        merged,
        read_source(spark, folder, TEAM_SEASONS),
        read_source(spark, folder, AWARDS),
    )


def revision_conflicts(revisions: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Line keys whose latest revisions tie on time, for review.

    Per key with two or more revisions sharing the latest ``revised_at``:
    that instant, how many share it, the winner (largest revision id) and
    their sorted distinct ops.  Both steps are partially aggregated
    groupings -- first per (key, instant), then the latest instant per
    key -- so even a key holding most revisions never gathers them in one
    task.
    """
    per_instant = revisions.groupBy(*key, "revised_at").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.max("revision_id").alias("winner"),
        F.collect_set("op").alias("_ops"),
    )
    latest = per_instant.groupBy(*key).agg(
        F.max_by(F.struct("revised_at", "revisions", "winner", "_ops"), "revised_at").alias("_l")
    )
    return latest.where(F.col("_l.revisions") >= 2).select(
        *key,
        F.col("_l.revised_at").alias("revised_at"),
        F.col("_l.revisions").alias("revisions"),
        F.col("_l.winner").alias("winner"),
        F.array_sort("_l._ops").alias("ops"),
    )


def revision_conflicts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stat lines whose latest revisions tie on time."""
    return revision_conflicts(read_source(spark, folder, REVISIONS))


# DuckDB check statements (see statboard.plans.hockey).
DECIDING_REVISIONS_SQL = """
SELECT * FROM scoring_revisions
QUALIFY row_number() OVER (PARTITION BY playerID, year, stint, tmID ORDER BY revised_at DESC, revision_id DESC) = 1
"""
CURRENT_LINES_SQL = f"""
WITH d AS ({DECIDING_REVISIONS_SQL}),
kept AS (
  SELECT s.playerID, s.year, s.stint, s.tmID,
         CASE WHEN d.revision_id IS NULL THEN s.G ELSE d.G END AS G,
         CASE WHEN d.revision_id IS NULL THEN s.A ELSE d.A END AS A,
         s.GP, s.loaded_at, d.revision_id AS last_revision_id
  FROM scoring s LEFT JOIN d
    ON s.playerID IS NOT DISTINCT FROM d.playerID AND s.year IS NOT DISTINCT FROM d.year
   AND s.stint IS NOT DISTINCT FROM d.stint AND s.tmID IS NOT DISTINCT FROM d.tmID
  WHERE d.op IS NULL OR d.op <> 'delete'),
added AS (
  SELECT d.playerID, d.year, d.stint, d.tmID, d.G, d.A, CAST(NULL AS INTEGER) AS GP,
         CAST(NULL AS TIMESTAMPTZ) AS loaded_at, d.revision_id AS last_revision_id
  FROM d WHERE d.op <> 'delete' AND NOT EXISTS (
    SELECT 1 FROM scoring s
    WHERE s.playerID IS NOT DISTINCT FROM d.playerID AND s.year IS NOT DISTINCT FROM d.year
      AND s.stint IS NOT DISTINCT FROM d.stint AND s.tmID IS NOT DISTINCT FROM d.tmID))
SELECT * FROM kept UNION ALL SELECT * FROM added
"""
TOP_GOAL_SCORERS_AFTER_REVISIONS_SQL = (
    CAREER_SQL.replace("FROM scoring)", "FROM current_lines)", 1).replace(
        "WITH people AS", f"WITH current_lines AS ({CURRENT_LINES_SQL}),\npeople AS", 1
    )
    + "SELECT Name, Awards, CAST(Goals AS INT) AS Goals, Teams FROM career "
    "ORDER BY Goals DESC, masterId ASC NULLS LAST LIMIT 10"
)
REVISION_TIES_SQL = """
WITH latest AS (
  SELECT *, max(revised_at) OVER (PARTITION BY playerID, year, stint, tmID) AS top FROM scoring_revisions)
SELECT playerID, year, stint, tmID, max(revised_at) AS revised_at, count(*) AS revisions,
       max(revision_id) AS winner, list_sort(list(DISTINCT op)) AS ops
FROM latest WHERE revised_at = top
GROUP BY playerID, year, stint, tmID HAVING count(*) >= 2
"""
