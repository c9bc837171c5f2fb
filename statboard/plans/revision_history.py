"""What the revisions did: the state each one found, and the lines they changed.

Both jobs follow the rules of :mod:`statboard.plans.revisions`: a line is one
(playerID, year, stint, tmID) with null equal to null, and revisions of a
line follow each other by ``revised_at``, then by ``revision_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statboard.operators.joins import broadcast_if_bounded, split_by_keys
from statboard.plans.hockey import LINE_KEY, REVISIONS, SCORING, read_source
from statboard.plans.revisions import apply_revisions


def revision_audit(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """For every revision, the goals that its line had just before.

    What a line had is what its preceding revision left.  Its first revision
    is joined as of its own time instead: it found the line that had been
    loaded last by then (of several, the one with the highest goals text).
    Only the lines that a revision names are looked at, and they are reduced
    to one per revised line before they meet the revisions.
    """
    key = F.struct(*LINE_KEY)
    in_turn = Window.partitionBy("key").orderBy("revised_at", "revision_id")
    followed = revisions.select(F.struct(*LINE_KEY).alias("key"), "revision_id", "op", "revised_at", "G").select(
        "*",
        F.lag(F.struct("op", "G")).over(in_turn).alias("before"),
        F.row_number().over(in_turn).alias("turn"),
    )
    followed = followed.checkpoint()
    firsts = followed.where("turn = 1").select("key", F.col("revised_at").alias("as_of"))
    firsts, _ = broadcast_if_bounded(firsts)
    loaded = (
        lines.select(key.alias("key"), "loaded_at", "G")
        .join(firsts, "key")
        .where(F.col("loaded_at") <= F.col("as_of"))
        .groupBy("key")
        .agg(F.max(F.struct("loaded_at", "G")).alias("found"))
    )
    first = F.col("turn") == 1
    had_line = F.when(first, F.col("found").isNotNull()).otherwise(F.col("before.op") != "delete")
    goals_before = F.when(first, F.col("found.G")).otherwise(F.col("before.G"))
    return followed.join(loaded, "key", "left").select(
        "revision_id",
        *[F.col(f"key.{c}").alias(c) for c in LINE_KEY],
        "op",
        "revised_at",
        had_line.alias("had_line"),
        F.when(had_line, goals_before).alias("goals_before"),
        F.when(F.col("op") != "delete", F.col("G")).alias("goals_after"),
    )


def revision_audit_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision with the goals before and after it."""
    return revision_audit(read_source(spark, folder, SCORING), read_source(spark, folder, REVISIONS))


def scoring_changes(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Lines that the tables before and after the revisions hold in different numbers.

    Returns all columns of ``lines`` and ``change``, the copies that came (or,
    below zero, went).  Adding the changes to the table before gives the one
    after.  Lines that no revision names are the same in both, so they are
    left out before anything is shuffled.
    """
    named, few = broadcast_if_bounded(revisions.select(F.struct(*LINE_KEY).alias("_key")).distinct().checkpoint())
    may_change = lines if few else split_by_keys(lines, F.struct(*LINE_KEY), named)[0]
    before = may_change.join(named, F.struct(*LINE_KEY) == F.col("_key"), "left_semi").checkpoint()
    after = apply_revisions(before, revisions).select(lines.columns)
    copies = before.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
    return copies.groupBy(*lines.columns).agg(F.sum("change").alias("change")).where("change <> 0")


def scoring_changes_at(spark: SparkSession, folder: str) -> DataFrame:
    """Stat lines that came or went with the revisions."""
    return scoring_changes(read_source(spark, folder, SCORING), read_source(spark, folder, REVISIONS))


# DuckDB check statements (see statboard.plans.hockey).
REVISION_AUDIT_SQL = """
WITH numbered AS (
  SELECT *, lag(op) OVER turns AS op_before, lag(G) OVER turns AS g_before, row_number() OVER turns AS turn
  FROM scoring_revisions
  WINDOW turns AS (PARTITION BY playerID, year, stint, tmID ORDER BY revised_at, revision_id)),
found AS (
  SELECT r.revision_id, s.G FROM numbered r JOIN scoring s
    ON s.playerID IS NOT DISTINCT FROM r.playerID AND s.year = r.year AND s.stint = r.stint
   AND s.tmID IS NOT DISTINCT FROM r.tmID AND s.loaded_at <= r.revised_at
  WHERE r.turn = 1
  QUALIFY row_number() OVER (PARTITION BY r.revision_id ORDER BY s.loaded_at DESC, s.G DESC NULLS LAST) = 1)
SELECT r.revision_id, playerID, year, stint, tmID, op, revised_at,
       CASE WHEN turn = 1 THEN f.revision_id IS NOT NULL ELSE op_before <> 'delete' END AS had_line,
       CASE WHEN turn = 1 THEN f.G WHEN op_before <> 'delete' THEN g_before END AS goals_before,
       CASE WHEN op <> 'delete' THEN r.G END AS goals_after
FROM numbered r LEFT JOIN found f USING (revision_id)
"""
_LINE = "playerID, year, stint, tmID, lgID, pos, GP, G, A, Pts, PIM, PPG, SHG, GWG, SOG, loaded_at"
CHANGED_LINES_SQL = f"""
WITH deciding AS (
  SELECT * FROM scoring_revisions
  QUALIFY row_number() OVER (PARTITION BY playerID, year, stint, tmID ORDER BY revised_at DESC, revision_id DESC) = 1),
matched AS (
  SELECT s.playerID, s.year, s.stint, s.tmID, s.lgID, s.pos, s.GP, CASE WHEN d.op IS NULL THEN s.G ELSE d.G END AS G,
         CASE WHEN d.op IS NULL THEN s.A ELSE d.A END AS A,
         s.Pts, s.PIM, s.PPG, s.SHG, s.GWG, s.SOG, s.loaded_at, d.op
  FROM scoring s LEFT JOIN deciding d
    ON s.playerID IS NOT DISTINCT FROM d.playerID AND s.year = d.year AND s.stint = d.stint
   AND s.tmID IS NOT DISTINCT FROM d.tmID),
added AS (
  SELECT d.* FROM deciding d WHERE d.op <> 'delete' AND NOT EXISTS (
    SELECT 1 FROM scoring s WHERE s.playerID IS NOT DISTINCT FROM d.playerID AND s.year = d.year
       AND s.stint = d.stint AND s.tmID IS NOT DISTINCT FROM d.tmID)),
copies AS (
  SELECT {_LINE}, -1 AS change FROM scoring
  UNION ALL SELECT {_LINE}, 1 FROM matched WHERE op IS DISTINCT FROM 'delete'
  UNION ALL SELECT playerID, year, stint, tmID, NULL, NULL, NULL, G, A, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 1 FROM added)
SELECT {_LINE}, sum(change) AS change FROM copies GROUP BY ALL HAVING sum(change) <> 0
"""
