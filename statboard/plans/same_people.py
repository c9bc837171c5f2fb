"""People who may be listed under two ids: nearly the same name and birth year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.plans.hockey import PERSONS, read_source


def _clean(part: str) -> Column:
    return F.lower(F.btrim(part, F.lit(" \t")))


def _halves(length: Column, year: Column) -> list[Column]:
    """The first and the last half of a name, as those of a name of ``length`` letters, with its place and a year."""
    first = F.floor(length / 2).cast("int")
    return [
        F.struct(year.alias("year"), length.alias("length"), F.lit(side).alias("side"), half.alias("half"))
        for side, half in (("first", F.left("name", first)), ("last", F.right("name", length - first)))
    ]


def possible_same_person(persons: DataFrame) -> DataFrame:
    """Pairs of ids whose names differ by one letter at most and whose birth years by one.

    One edit leaves either the first or the last half of a name as it is, so
    names meet only where a half, their lengths and the years agree, and are
    compared exactly there.  That is done once for each name and year,
    however many people share them; their ids are attached afterwards.
    All sides of the joins grow with the people, and more than Spark expects
    of them, so none is broadcast.

    Returns ``id_a``, ``id_b`` (the lower id first) and ``edits``, 0 if the
    pair has rows with equal names, else 1.  Rows without an id, a birth year
    or either part of a name are left out.
    """
    ids = F.coalesce(*[F.nullif(F.col(c), F.lit("")) for c in ("playerID", "coachID", "hofID")])
    known = (
        persons.select(ids.alias("id"), F.col("birthYear").alias("born"), _clean("firstName").alias("first"), _clean("lastName").alias("last"))
        .where("id IS NOT NULL AND born IS NOT NULL AND first <> '' AND last <> ''")
        .select("id", "born", F.concat_ws(" ", "first", "last").alias("name"))
        .distinct()
        .checkpoint()
    )
    names = known.select("name", "born").distinct()
    length = F.length("name")
    # A name waits under its own length and year; it looks for names as long or a letter shorter, born a year around.
    waiting = names.select(F.struct("name", "born").alias("a"), F.explode(F.array(*_halves(length, F.col("born")))).alias("key"))
    looked_up = F.array(*[half for n in (length, length - 1) for shift in (-1, 0, 1) for half in _halves(n, F.col("born") + shift)])
    looking = names.select(F.struct("name", "born").alias("b"), F.explode(looked_up).alias("key"))
    edits = F.levenshtein("a.name", "b.name", 1)
    near = waiting.join(looking.hint("merge"), "key").select("a", "b", edits.alias("edits")).where("edits >= 0").distinct()

    def holders(side: str) -> DataFrame:
        return known.select(F.struct("name", "born").alias(side), F.col("id").alias(f"id_of_{side}")).hint("merge")

    pairs = near.join(holders("a"), "a").join(holders("b"), "b").where("id_of_a <> id_of_b")
    lower, higher = F.least("id_of_a", "id_of_b"), F.greatest("id_of_a", "id_of_b")
    return pairs.groupBy(lower.alias("id_a"), higher.alias("id_b")).agg(F.min("edits").alias("edits"))


def possible_same_person_at(spark: SparkSession, folder: str) -> DataFrame:
    """People of the folder who may be one person under two ids."""
    return possible_same_person(read_source(spark, folder, PERSONS))
