"""Jobs over the master list of people: id resolution, names, id checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.functions.columns import display_name, first_present, strip_spaces
from statboard.operators.joins import left_join_spreading_nulls
from statboard.operators.tables import first_by_key
from statboard.plans.hockey import AWARDS, HOCKEY, PEOPLE_SQL, PERSONS, read_source
from statboard.plans.leaderboard import occurrence_counts, resolve_entities


def resolve_entities_at(spark: SparkSession, folder: str) -> DataFrame:
    """One (masterId, userName) per person row, repeats kept."""
    return resolve_entities(read_source(spark, folder, PERSONS))


def coalesce_id_at(spark: SparkSession, folder: str) -> DataFrame:
    """The three ids of each person row and the first present of them."""
    persons = read_source(spark, folder, PERSONS)
    return persons.select(
        "playerID", "coachID", "hofID", first_present("playerID", "coachID", "hofID").alias("masterId")
    )


def concat_name_at(spark: SparkSession, folder: str) -> DataFrame:
    """First and last name joined by one space, missing parts skipped, untrimmed."""
    persons = read_source(spark, folder, PERSONS)
    return persons.select(F.concat_ws(" ", "firstName", "lastName").alias("joined"))


def trim_text_at(spark: SparkSession, folder: str) -> DataFrame:
    """Name parts with leading and trailing spaces removed."""
    persons = read_source(spark, folder, PERSONS)
    return persons.select(
        strip_spaces("firstName").alias("firstName"), strip_spaces("lastName").alias("lastName")
    )


def derive_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    """Rename playerID to id and add the stripped last name as surname."""
    persons = read_source(spark, folder, PERSONS)
    return persons.select(
        F.col("playerID").alias("id"), "lastName", strip_spaces("lastName").alias("surname")
    )


def filter_null_keys_at(spark: SparkSession, folder: str) -> DataFrame:
    """Person rows that have at least one id, as (masterId, userName)."""
    people = resolve_entities(read_source(spark, folder, PERSONS))
    return people.where(F.col("masterId").isNotNull())


def first_by_key_at(spark: SparkSession, folder: str) -> DataFrame:
    """The lowest display name per resolved id."""
    people = resolve_entities(read_source(spark, folder, PERSONS))
    return first_by_key(people, "masterId", "userName", alias="Name")


def people_with_award_counts(persons: DataFrame, awards: DataFrame) -> DataFrame:
    """Each person row with the award count of its resolved id (null if none).

    Awards are counted per player first, so the join is one-to-one per row;
    rows without an id are spread over tasks rather than sent to one.
    """
    people = resolve_entities(persons)
    counts = occurrence_counts(awards, HOCKEY)
    return left_join_spreading_nulls(people, counts, "masterId", "playerID").select(
        "masterId", "userName", "Awards"
    )


def join_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row with its award count, null when it has none."""
    return people_with_award_counts(read_source(spark, folder, PERSONS), read_source(spark, folder, AWARDS))


def fill_nulls_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row with its award count, 0 when it has none."""
    joined = people_with_award_counts(read_source(spark, folder, PERSONS), read_source(spark, folder, AWARDS))
    return joined.select("masterId", F.coalesce("Awards", F.lit(0).cast("bigint")).alias("Awards"))


def duplicate_person_ids(persons: DataFrame) -> DataFrame:
    """Resolved ids carried by two or more person rows.

    ``rows`` counts them, ``names`` counts their distinct display names and
    ``exact_repeats`` says whether all of them are equal in every column.
    Rows are first reduced to one per distinct (id, whole row), so exact
    repeats are combined before the shuffle and no group is ever collected.
    """
    everything = F.struct(*[F.col(f"`{c}`") for c in persons.columns])
    rows = persons.select(
        first_present("playerID", "coachID", "hofID").alias("masterId"),
        display_name("firstName", "lastName").alias("userName"),
        everything.alias("_row"),
    ).where(F.col("masterId").isNotNull())
    distinct_rows = rows.groupBy("masterId", "_row").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("userName").alias("userName")
    )
    grouped = distinct_rows.groupBy("masterId").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("userName").alias("names"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "masterId", "rows", "names", (F.col("_distinct_rows") == 1).alias("exact_repeats")
    )


def duplicate_person_ids_at(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved person ids on more than one person row."""
    return duplicate_person_ids(read_source(spark, folder, PERSONS))


# DuckDB check statements (see statboard.plans.hockey).
PEOPLE_ROWS_SQL = PEOPLE_SQL
PERSON_IDS_SQL = "SELECT playerID, coachID, hofID, coalesce(playerID, coachID, hofID) AS masterId FROM persons"
JOINED_NAMES_SQL = "SELECT concat_ws(' ', firstName, lastName) AS joined FROM persons"
TRIMMED_NAMES_SQL = "SELECT trim(firstName, ' ') AS firstName, trim(lastName, ' ') AS lastName FROM persons"
RENAMED_SURNAMES_SQL = "SELECT playerID AS id, lastName, trim(lastName, ' ') AS surname FROM persons"
IDENTIFIED_PEOPLE_SQL = f"SELECT * FROM ({PEOPLE_SQL}) WHERE masterId IS NOT NULL"
NAME_PER_ID_SQL = f"SELECT masterId, min(userName) AS Name FROM ({PEOPLE_SQL}) GROUP BY masterId"
_AWARD_COUNTS_SQL = "SELECT playerID, count(*) AS Awards FROM awards_players GROUP BY playerID"
PEOPLE_WITH_AWARDS_SQL = (
    f"SELECT p.masterId, p.userName, a.Awards FROM ({PEOPLE_SQL}) p "
    f"LEFT JOIN ({_AWARD_COUNTS_SQL}) a ON a.playerID = p.masterId"
)
PEOPLE_WITH_AWARDS_OR_ZERO_SQL = (
    f"SELECT p.masterId, coalesce(a.Awards, 0) AS Awards FROM ({PEOPLE_SQL}) p "
    f"LEFT JOIN ({_AWARD_COUNTS_SQL}) a ON a.playerID = p.masterId"
)
DUPLICATE_PERSON_IDS_SQL = f"""
WITH rows AS (
  SELECT coalesce(playerID, coachID, hofID) AS masterId,
         trim(concat_ws(' ', firstName, lastName), ' ') AS userName,
         md5(concat_ws('|', {', '.join(f"coalesce(CAST({c} AS VARCHAR), '<null>')" for c in (
    "playerID", "coachID", "hofID", "firstName", "lastName", "nameNote", "nameNick", "pos", "shootCatch",
    "height", "weight", "birthYear", "birthCountry", "firstSeason", "lastSeason"))})) AS row_hash
  FROM persons)
SELECT masterId, count(*) AS rows, count(DISTINCT userName) AS names, count(DISTINCT row_hash) = 1 AS exact_repeats
FROM rows WHERE masterId IS NOT NULL GROUP BY masterId HAVING count(*) > 1
"""
