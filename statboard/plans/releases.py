"""The official stat lines of every season, with an account of every line received.

The landing zone holds lines twice, lines revised later, and lines whose
goals are no number.  A release settles all of that in one pass and one
folder, partitioned by outcome and season: ``outcome=published`` holds the
official lines, ``outcome=set_aside`` those that wait for a correction, and
``outcome=deleted`` those that a revision took back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.functions.columns import goal_value
from statboard.operators.joins import split_by_keys
from statboard.plans.hockey import GOAL_VALUE_SQL, LINE_KEY, REVISIONS, SCORING, read_source
from statboard.plans.revisions import deciding_revisions
from statboard.sources.scratch import shared_folder


def settle_lines(scoring: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every distinct stat line after the revisions, with what became of it.

    Adds to the columns of ``scoring``: ``goals``, G as a number; ``copies``,
    how often the line was received, 0 if a revision added it; ``change``,
    ``revised``, ``added`` or null; ``outcome``; and ``reason``, why a line
    was set aside.  Lines and revisions meet in one join on the line key,
    null equal to null; lines that surely no revision names stay out of it.
    """
    deciders = deciding_revisions(revisions).select(F.struct(*LINE_KEY).alias("_key"), F.struct("op", "G", "A").alias("_rev"))
    deciders = deciders.checkpoint()

    def received(lines: DataFrame) -> DataFrame:
        counted = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("copies"))
        return counted.select(F.struct(*LINE_KEY).alias("_line"), F.struct(*counted.columns).alias("_row"))

    may_be_named, others = split_by_keys(scoring, F.struct(*LINE_KEY), deciders.select("_key"))
    joined = received(may_be_named).join(deciders, F.col("_line") == F.col("_key"), "full")
    there, named, deletes = F.col("_row").isNotNull(), F.col("_rev").isNotNull(), F.col("_rev.op") == "delete"
    change = F.when(named & there & ~deletes, "revised").when(named & ~there, "added")
    values = {k: F.coalesce(F.col("_row")[k], F.col("_key")[k]) for k in LINE_KEY}
    values |= {c: F.when(change.isNotNull(), F.col("_rev")[c]).otherwise(F.col("_row")[c]) for c in ("G", "A")}
    unreadable = F.col("G").isNotNull() & F.col("goals").isNull()
    return (
        joined.unionByName(received(others), allowMissingColumns=True)
        .where(there | ~deletes)
        .select(
            *[values.get(f.name, F.col("_row")[f.name]).cast(f.dataType).alias(f.name) for f in scoring.schema],
            F.coalesce("_row.copies", F.lit(0)).alias("copies"),
            change.alias("change"),
            F.coalesce(deletes, F.lit(False)).alias("_deleted"),
        )
        .withColumn("goals", goal_value("G"))
        .withColumn("outcome", F.when(F.col("_deleted"), "deleted").when(unreadable, "set_aside").otherwise("published"))
        .withColumn("reason", F.when(F.col("outcome") == "set_aside", "goals are not a number"))
        .drop("_deleted")
    )


def release_seasons(scoring: DataFrame, revisions: DataFrame, path: str) -> DataFrame:
    """Write the release to ``path``, replacing an earlier one, and return its lines."""
    settled = settle_lines(scoring, revisions)
    (
        settled.hint("rebalance", "outcome", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("outcome", "year")
        .parquet(path)
    )
    return scoring.sparkSession.read.schema(settled.schema).parquet(path)


def account_by_season(release: DataFrame) -> DataFrame:
    """What became of the lines of every season.

    received + added = repeated + deleted + set_aside + published.
    """

    def rows(condition: str):
        return F.count_if(F.expr(condition))

    return release.groupBy("year").agg(
        F.sum("copies").alias("received"),
        F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("repeated"),
        rows("outcome = 'deleted'").alias("deleted"),
        rows("change = 'revised'").alias("revised"),
        rows("change = 'added'").alias("added"),
        rows("outcome = 'set_aside'").alias("set_aside"),
        rows("outcome = 'published'").alias("published"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "published", F.col("goals"))), F.lit(0.0)).alias("goals"),
    )


def official_season_release_at(spark: SparkSession, folder: str) -> DataFrame:
    """Release the stat lines of the folder, and account for them by season."""
    path = shared_folder(spark, "season-release")
    return account_by_season(release_seasons(read_source(spark, folder, SCORING), read_source(spark, folder, REVISIONS), path))


# DuckDB check statement (see statboard.plans.hockey).
SEASON_ACCOUNTS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM scoring),
latest AS (
  SELECT * FROM scoring_revisions QUALIFY row_number() OVER
    (PARTITION BY playerID, year, stint, tmID ORDER BY revised_at DESC, revision_id DESC) = 1),
merged AS (
  SELECT l.year, r.op, CASE WHEN r.op IS NULL THEN l.G ELSE r.G END AS G, 0 AS added
  FROM lines l LEFT JOIN latest r ON l.playerID IS NOT DISTINCT FROM r.playerID AND l.year = r.year
    AND l.stint = r.stint AND l.tmID IS NOT DISTINCT FROM r.tmID
  UNION ALL
  SELECT r.year, r.op, r.G, 1 FROM latest r WHERE r.op <> 'delete' AND NOT EXISTS (
    SELECT 1 FROM lines l WHERE l.playerID IS NOT DISTINCT FROM r.playerID AND l.year = r.year
      AND l.stint = r.stint AND l.tmID IS NOT DISTINCT FROM r.tmID)),
judged AS (
  SELECT *, coalesce(op = 'delete', false) AS gone, {GOAL_VALUE_SQL} AS goals FROM merged),
received AS (SELECT year, count(*) AS n FROM scoring GROUP BY year),
distinct_lines AS (SELECT year, count(*) AS n FROM lines GROUP BY year)
SELECT j.year, coalesce(any_value(r.n), 0), coalesce(any_value(r.n - d.n), 0),
       count(*) FILTER (gone), count(*) FILTER (op IS NOT NULL AND NOT gone AND added = 0), sum(added)::BIGINT,
       count(*) FILTER (NOT gone AND G IS NOT NULL AND goals IS NULL),
       count(*) FILTER (NOT gone AND (G IS NULL OR goals IS NOT NULL)),
       coalesce(sum(goals) FILTER (NOT gone), 0)
FROM judged j LEFT JOIN received r ON r.year = j.year LEFT JOIN distinct_lines d ON d.year = j.year
GROUP BY j.year
"""
