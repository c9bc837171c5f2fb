"""For every player, the others whose career totals are closest.

Players are points with three coordinates: games, goals and assists.  Those
with equal totals share a point.  The search starts close to each point and
widens only where too few players were found, so its work follows the number
of players and not that of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statboard.functions.columns import goal_value, whole_total
from statboard.operators.joins import salted_left_join
from statboard.plans.hockey import GOAL_VALUE_SQL, SCORING, read_source

TOTALS = ("games", "goals", "assists")
#: Similar players listed for each player.
LISTED = 5
#: Points that are compared with all others at once; there are never more than these in one task's memory.
FEW = 4096


def career_points(scoring: DataFrame) -> DataFrame:
    """(playerID, at): the career totals of every player, 0 where nothing is known."""
    totals = scoring.where("playerID IS NOT NULL").groupBy("playerID").agg(
        F.coalesce(F.sum("GP"), F.lit(0)).alias("games"),
        whole_total(F.sum(goal_value("G"))).alias("goals"),
        F.coalesce(F.sum("A"), F.lit(0)).alias("assists"),
    )
    return totals.select("playerID", F.struct(*TOTALS).alias("at"))


def _first_players(found: DataFrame) -> DataFrame:
    """(center, nearest): the closest players among ``found`` (center, distance, ids), the point's own included."""
    order = Window.partitionBy("center").orderBy("distance", "id")
    players = found.select("center", "distance", F.explode("ids").alias("id"))
    closest = players.withColumn("place", F.row_number().over(order)).where(F.col("place") <= LISTED + 1)
    return closest.groupBy("center").agg(F.array_sort(F.collect_list(F.struct("distance", "id"))).alias("nearest"))


def _within(points: DataFrame, centers: DataFrame, radius: int) -> DataFrame:
    """All points within ``radius`` of each center, found through a grid with cells twice as wide."""

    def corner(x: Column) -> Column:
        return x - F.pmod(x, F.lit(2 * radius))

    looking = centers
    for c in TOTALS:
        x = F.col("center")[c]
        looking = looking.withColumn(f"{c}_cell", F.explode(F.array_distinct(F.array(corner(x - radius), corner(x + radius)))))
    filed = points.withColumns({f"{c}_cell": corner(F.col("at")[c]) for c in TOTALS})
    distance = sum((F.abs(F.col("at")[c] - F.col("center")[c]) for c in TOTALS), F.lit(0))
    pairs = looking.join(filed, [f"{c}_cell" for c in TOTALS]).select("center", distance.alias("distance"), "ids")
    return pairs.where(F.col("distance") <= radius)


def _closest_of_all(points: DataFrame, centers: DataFrame) -> DataFrame:
    """The closest points of each center among all points; ``centers`` are few."""
    wanted = np.array([tuple(r.center) for r in centers.collect()], np.int64).reshape(-1, len(TOTALS))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("first")  # so that ties go to the lower id
            x = np.stack([batch[c].to_numpy() for c in TOTALS], axis=1)
            for start in range(0, len(wanted), 256):
                block = wanted[start : start + 256]
                distance = sum(np.abs(block[:, i, None] - x[None, :, i]) for i in range(len(TOTALS)))
                last = np.partition(distance, min(LISTED, len(x) - 1), axis=1)[:, min(LISTED, len(x) - 1)]
                center, point = np.nonzero(distance <= last[:, None])
                order = np.lexsort((point, distance[center, point], center))
                center, point = center[order], point[order]
                kept = np.arange(len(center)) - np.searchsorted(center, center) <= LISTED
                center, point = center[kept], point[kept]
                columns = [pa.array(block[center, i]) for i in range(len(TOTALS))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(distance[center, point]), batch["ids"].take(pa.array(point))], names=[*TOTALS, "distance", "ids"]
                )

    flat = points.select("at.*", "ids", F.col("ids")[0].alias("first"))
    schema = ", ".join(f"{c} bigint" for c in (*TOTALS, "distance")) + ", ids array<string>"
    return flat.mapInArrow(compare, schema).select(F.struct(*TOTALS).alias("center"), "distance", "ids")


def similar_careers(scoring: DataFrame, few: int = FEW) -> DataFrame:
    """The five players most like each player: (playerID, rank, similar_to, difference).

    The difference is the sum of the absolute differences in career games,
    goals and assists; ties go to the lower id.  Nobody closer exists than
    those listed, and all others are listed if there are fewer than five.
    Lines without a player are left out.  ``few``, at least 5, says how many
    points may be compared with all others at the end.
    """
    players = career_points(scoring).checkpoint()
    # A player's list needs at most the first six players of any point, as one may be the player.
    place = F.row_number().over(Window.partitionBy("at").orderBy("playerID"))
    first = players.withColumn("place", place).where(F.col("place") <= LISTED + 1)
    points = first.groupBy("at").agg(F.array_sort(F.collect_list("playerID")).alias("ids")).checkpoint()

    centers, radius, done = points.select(F.col("at").alias("center")), 1, []
    while centers.count() > max(few, LISTED):
        found = _first_players(_within(points, centers, radius)).where(F.size("nearest") > LISTED).checkpoint()
        done.append(found)
        centers = centers.join(found, "center", "left_anti").checkpoint()
        radius *= 4
    nearest = _first_players(_closest_of_all(points, centers))
    for found in done:
        nearest = nearest.unionByName(found)

    # Very many players may share a point, such as those without any game.
    listed = salted_left_join(players, nearest, "at", "center", hot_side="left")
    others = F.slice(F.filter("nearest", lambda x: x["id"] != F.col("playerID")), 1, LISTED)
    return listed.select("playerID", F.posexplode(others).alias("place", "other")).select(
        "playerID", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("similar_to"), F.col("other.distance").alias("difference")
    )


def similar_careers_at(spark: SparkSession, folder: str) -> DataFrame:
    """The players most like each player of the folder."""
    return similar_careers(read_source(spark, folder, SCORING))


# DuckDB check statement (see statboard.plans.hockey): compares all pairs.
SIMILAR_CAREERS_SQL = f"""
WITH careers AS MATERIALIZED (
  SELECT playerID, coalesce(sum(GP), 0) AS games, coalesce(sum(A), 0) AS assists,
         CAST(trunc(round(coalesce(sum({GOAL_VALUE_SQL}), 0), 9)) AS BIGINT) AS goals
  FROM scoring WHERE playerID IS NOT NULL GROUP BY playerID),
pairs AS (
  SELECT a.playerID, b.playerID AS similar_to,
         CAST(abs(a.games - b.games) + abs(a.goals - b.goals) + abs(a.assists - b.assists) AS BIGINT) AS difference
  FROM careers a JOIN careers b ON a.playerID <> b.playerID)
SELECT playerID, CAST(row_number() OVER (PARTITION BY playerID ORDER BY difference, similar_to) AS INTEGER) AS rank, similar_to, difference
FROM pairs QUALIFY rank <= 5
"""
