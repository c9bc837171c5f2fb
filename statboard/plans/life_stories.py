"""Careers followed over all ids of a person, and over a player's age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statboard.functions.columns import goal_value, whole_total
from statboard.operators.components import linked_components
from statboard.plans.hockey import AWARDS, GOAL_VALUE_SQL, PERSONS, SCORING, read_source
from statboard.sources.scratch import shared_folder

#: The ids of a person, the one that names the person first.
ID_COLUMNS = ("playerID", "coachID", "hofID")


def unified_careers(persons: DataFrame, scoring: DataFrame, awards: DataFrame) -> DataFrame:
    """One row per real person, with everything filed under any of their ids.

    Rows of ``persons`` that share an id in any column are one person, also
    through further rows.  Null and empty ids are none, and rows without an
    id are left out.  The person is named by the lowest player id, else
    coach id, else hall-of-fame id.  Lines and awards are counted for each
    id before they are joined, so neither repeated person rows nor a player
    with very many lines multiply or move them.
    """
    ids = F.array(*[F.struct(F.lit(i).alias("role"), F.nullif(F.col(c), F.lit("")).alias("id")) for i, c in enumerate(ID_COLUMNS)])
    present = persons.select(F.filter(ids, lambda x: x["id"].isNotNull()).alias("ids")).where(F.size("ids") > 0)
    # The first id of a row stands for the row.
    listed = present.select(F.col("ids")[0]["id"].alias("first"), F.posexplode("ids").alias("place", "entry"))
    known = (
        listed.groupBy("first", F.col("entry.id").alias("id"), F.col("entry.role").alias("role"))
        .agg(F.count_if(F.col("place") == 0).alias("records"))
        .checkpoint()  # used for the links and for the ids
    )
    person = linked_components(known, "first", "id").withColumnRenamed("node", "id")
    per_id = known.groupBy("id").agg(F.min("role").alias("role"), F.sum("records").alias("records"))
    lines = scoring.groupBy(F.col("playerID").alias("id")).agg(F.count(F.lit(1)).alias("lines"), F.sum(goal_value("G")).alias("goals"))
    won = awards.groupBy(F.col("playerID").alias("id")).agg(F.count(F.lit(1)).alias("awards"))
    return (
        per_id.join(person, "id", "left")
        .join(lines, "id", "left")
        .join(won, "id", "left")
        .groupBy(F.coalesce("component", "id").alias("component"))
        .agg(
            F.min(F.struct("role", "id"))["id"].alias("person_id"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.sum("records").alias("records"),
            F.coalesce(F.sum("awards"), F.lit(0)).alias("awards"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            whole_total(F.sum("goals")).alias("goals"),
        )
        .drop("component")
    )


def unified_careers_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write the careers of all real people of the folder, and read them back."""
    path = shared_folder(spark, "unified-careers")
    tables = (read_source(spark, folder, name) for name in (PERSONS, SCORING, AWARDS))
    unified_careers(*tables).write.parquet(path)
    return spark.read.parquet(path)


def aging_curve(persons: DataFrame, scoring: DataFrame) -> DataFrame:
    """Goals per game at every age, beside the same players' rate a year earlier.

    Comparing players with themselves keeps the curve free of who is still
    playing at an age.  Two consecutive seasons with games form a pair, which
    weighs as much as the smaller number of games.  Players without a birth
    year are left out; of several, the lowest counts.
    """
    born = persons.where("playerID IS NOT NULL").groupBy("playerID").agg(F.min("birthYear").alias("born")).where("born IS NOT NULL")
    seasons = (
        scoring.where("playerID IS NOT NULL")
        .groupBy("playerID", "year")
        .agg(F.sum("GP").alias("games"), F.coalesce(F.sum(goal_value("G")), F.lit(0.0)).alias("goals"))
        .where("games > 0")
        .select("playerID", "year", "games", (F.col("goals") / F.col("games")).alias("rate"))
    )
    earlier = F.lag(F.struct("year", "games", "rate")).over(Window.partitionBy("playerID").orderBy("year"))
    weight = F.least("games", "before.games")
    return (
        seasons.withColumn("before", earlier)
        .where(F.col("before.year") == F.col("year") - 1)
        .join(born, "playerID")
        .groupBy((F.col("year") - F.col("born")).cast("int").alias("age"))
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            (F.sum(weight * F.col("before.rate")) / F.sum(weight)).alias("rate_before"),
            (F.sum(weight * F.col("rate")) / F.sum(weight)).alias("rate"),
        )
    )


def aging_curve_at(spark: SparkSession, folder: str) -> DataFrame:
    """How scoring changes with age among the players of the folder."""
    return aging_curve(read_source(spark, folder, PERSONS), read_source(spark, folder, SCORING))


# DuckDB check statements (see statboard.plans.hockey).
UNIFIED_CAREERS_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS r, playerID, coachID, hofID FROM persons),
ids AS MATERIALIZED (
  SELECT * FROM (
    SELECT r, 0 AS role, playerID AS id FROM numbered UNION ALL
    SELECT r, 1, coachID FROM numbered UNION ALL
    SELECT r, 2, hofID FROM numbered)
  WHERE id <> ''),
links AS MATERIALIZED (SELECT DISTINCT a.id AS a, b.id AS b FROM ids a JOIN ids b USING (r)),
reached AS (SELECT a, b FROM links UNION SELECT x.a, l.b FROM reached x JOIN links l ON x.b = l.a),
people AS MATERIALIZED (SELECT a AS id, min(b) AS person FROM reached GROUP BY a),
names AS (
  SELECT person, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT r) AS records,
         coalesce(min(id) FILTER (role = 0), min(id) FILTER (role = 1), min(id)) AS person_id
  FROM ids JOIN people USING (id) GROUP BY person),
won AS (SELECT person, count(*) AS n FROM awards_players JOIN people ON id = playerID GROUP BY person),
played AS (SELECT person, count(*) AS n, sum({GOAL_VALUE_SQL}) AS goals FROM scoring JOIN people ON id = playerID GROUP BY person)
SELECT person_id, ids, records, coalesce(won.n, 0), coalesce(played.n, 0), CAST(trunc(round(coalesce(goals, 0), 9)) AS BIGINT)
FROM names LEFT JOIN won USING (person) LEFT JOIN played USING (person)
"""
AGING_CURVE_SQL = f"""
WITH seasons AS (
  SELECT playerID, year, sum(GP) AS games, coalesce(sum({GOAL_VALUE_SQL}), 0) / sum(GP) AS rate
  FROM scoring WHERE playerID IS NOT NULL GROUP BY playerID, year HAVING sum(GP) > 0),
born AS (SELECT playerID, min(birthYear) AS born FROM persons GROUP BY playerID)
SELECT b.year - born, count(*), sum(least(a.games, b.games) * a.rate) / sum(least(a.games, b.games)),
       sum(least(a.games, b.games) * b.rate) / sum(least(a.games, b.games))
FROM seasons a JOIN seasons b ON a.playerID = b.playerID AND b.year = a.year + 1 JOIN born ON born.playerID = a.playerID
WHERE born IS NOT NULL GROUP BY 1
"""
