"""Delete runs of lines that an earlier place in the corpus already has.

Every run of ``GRAM`` consecutive lines has a hash.  Of each ``WINDOW``
consecutive hashes the smallest is chosen as a fingerprint (winnowing), so
two texts that share ``GRAM + WINDOW - 1`` lines in a row are certain to
share a fingerprint, while only some of the positions have to be joined.

A long line says as much as a run of short ones, so it is a run by itself
and always a fingerprint.

A fingerprint that occurs more than once is then extended both ways: line
by line, up to the distance at which the next fingerprint takes over, it is
looked up together with its neighbours, and the longest surroundings that
an earlier place has too are what is deleted.  Looking up surroundings by
hash compares a place with all earlier ones at once, so no pairs of places
are formed, however often a passage occurs.

Two things are certain: a long line, or a run of ``GRAM + WINDOW - 1`` lines
or more, that occurs earlier is deleted as a whole, and a short line is
deleted only as part of ``GRAM`` or more lines that occur earlier.  The first
place of every line stays.  Blank lines don't count, and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.llm.texts import table_at

#: Lines of a run that is hashed, and consecutive hashes of which one is a fingerprint.
GRAM = 3
WINDOW = 3
#: A line is long from so many words; or from so many characters, since not every script puts spaces between words.
LONG_WORDS = 20
LONG_CHARS = 200


def _is_long(line: Column) -> Column:
    # Possessive and anchored: a line is read once, whatever it holds.
    words = rf"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{LONG_WORDS - 1}}}[^\x20\x09-\x0D]"
    return (F.length(line) >= LONG_CHARS) | line.rlike(words)


def _fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, pos, size, g): the chosen runs of each text, by the number of their first line.

    ``size`` is the number of their lines and ``g`` their hash; ``left1``,
    ``right1`` and so on are the hashes of the lines around a run of short
    ones.  Blank lines are left out.
    """
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"),
        F.transform(
            F.filter(F.split(text_col, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            lambda line, i: F.struct(F.xxhash64(line).alias("h"), F.when(_is_long(line), i).alias("long")),
        ).alias("lines"),
    )
    lines = lines.select("doc", F.col("lines.h").alias("h"), F.array_compact("lines.long").alias("long"))

    def run(first: Column, size: int) -> Column:
        g = F.xxhash64(*[F.get("h", first + k) for k in range(size)])
        return F.struct(g.alias("g"), first.alias("pos"), F.lit(size).alias("size"))

    # A text of fewer lines has no place for a run; its sequence would count down.
    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size("h") - GRAM, F.lit(0))), lambda i: i + GRAM <= F.size("h"))
    runs = lines.withColumn("runs", F.transform(starts, lambda i: run(i, GRAM)))
    chosen = F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("runs") - WINDOW + 1, F.lit(1))),
            lambda i: F.array_min(F.slice("runs", i, WINDOW)),
        )
    )
    chosen = F.array_compact(F.concat(chosen, F.transform("long", lambda i: run(i, 1))))
    short = F.col("run.size") == GRAM
    return runs.select("doc", "h", F.explode(chosen).alias("run")).select(
        "doc",
        "run.*",
        *[F.when(short, F.get("h", F.col("run.pos") - k)).alias(f"left{k}") for k in range(1, WINDOW)],
        *[F.when(short, F.get("h", F.col("run.pos") + GRAM - 1 + k)).alias(f"right{k}") for k in range(1, WINDOW)],
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, first, last): ranges of non-blank lines, counted from 0, that an earlier place has too.

    Places are ordered by id, then by line.
    """
    found = _fingerprints(docs, id_col, text_col).checkpoint()
    repeated = found.groupBy("g").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("g").checkpoint()
    places = found.join(repeated, "g")
    # The fingerprint alone, and with one more neighbour each time to the left and to the right.
    end = F.col("pos") + F.col("size") - 1
    around = [F.struct(F.xxhash64("g").alias("key"), F.col("pos").alias("first"), end.alias("last"))]
    for side in ("left", "right"):
        for reach in range(1, WINDOW):
            names = [f"{side}{k}" for k in range(1, reach + 1)]
            around.append(
                F.when(
                    F.col(names[-1]).isNotNull(),
                    F.struct(
                        F.xxhash64("g", F.lit(side), *names).alias("key"),
                        (F.col("pos") - (reach if side == "left" else 0)).alias("first"),
                        (end + (reach if side == "right" else 0)).alias("last"),
                    ),
                )
            )
    keyed = places.select("doc", "pos", F.explode(F.array(*around)).alias("a")).where("a IS NOT NULL").select("doc", "pos", "a.*")
    earliest = keyed.groupBy("key").agg(F.min(F.struct("doc", "pos")).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Saved before the join, so that the join's hot keys can be split.
    return keyed.join(earliest.checkpoint(), "key").where(F.struct("doc", "pos") > F.col("origin")).select("doc", "first", "last")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated long lines and runs of lines deleted from the texts.

    Adds ``n_lines_removed``.  All rows and columns stay; a text of which
    nothing is left becomes empty, and a null text stays null.  Ids are
    expected to be unique: rows that repeat an id count as one place, and
    lose the same lines.  A row without an id is returned as it is.
    """
    gone = (
        repeated_lines(docs, id_col, text_col)
        .groupBy("doc")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("gone"))
    )
    row = docs.select(F.col(id_col).alias("doc"), F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    joined = row.join(gone, "doc", "left")
    lines = F.split(F.col("row")[text_col], "\n")
    filled = F.filter(
        F.transform(lines, lambda line, i: F.when(line.rlike(r"[^\x20\x09-\x0D]"), i)), lambda i: i.isNotNull()
    )
    # Numbers of non-blank lines become numbers of lines; what is left is put together again.
    removed = F.transform("gone", lambda n: F.get(filled, n))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    text = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )
    out = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "n_lines_removed"]
    return joined.select(*out, F.coalesce(F.size("gone"), F.lit(0)).alias("n_lines_removed"))


def line_dedup_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without the lines that earlier ones have."""
    return drop_repeated_lines(table_at(spark, folder, "documents"))
