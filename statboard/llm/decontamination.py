"""Find and remove passages of benchmark texts in training documents.

A benchmark text is cut into windows of ``WINDOW`` words; a shorter one is a
single window.  Their hashes are a small table, which goes to every task,
and the documents are scanned against it where they lie.  The scan moves in
steps: of a window of ten words, wherever it stands in a document, six words
in a row begin at a multiple of five.  So it is enough to look up six words
at every fifth place among all runs of six words of the benchmark.

Documents in which the scan finds something are looked at again: all their
windows are compared with those of the benchmark word by word, so texts that
share a few words only, or whose hashes happen to be equal, never count.

Upper and lower case A-Z are the same, and everything in ASCII other than
letters and digits only separates words.  All of it runs in Spark's own
functions.

Nulls, empty texts and texts without a word have no passages, on either
side.  Repeated rows each get the same result.  An item without an id marks
documents, but has no name to list.  Texts of any length are scanned whole:
the words of one document must fit into a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.llm.texts import table_at
from statboard.operators.joins import broadcast_if_bounded

#: Words in a row that make a passage.
WINDOW = 10
#: Window hashes that are sent to every task; beyond them, the windows of the documents are shuffled.
SENT = 2_000_000
#: A document goes as a whole when more than this share of its words, in percent, is in benchmark passages.
SPOILT = 50

#: What stands between words: everything in ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A word: letters, digits and all characters beyond ASCII.
TOKEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """The words of a text as they stand there.  Splitting is several times as fast as extracting."""
    return F.filter(F.split(text, BETWEEN), lambda w: w != "")


def _lowered(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _starts(words: Column | str, length: Column | int, step: int = 1) -> Column:
    """Places, from 0, at which a window of ``length`` words begins."""
    last = F.size(words) - length
    places = F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))
    return F.when(last >= 0, places).otherwise(F.array().cast("array<int>"))


def _looked_up(length: int) -> int:
    """Words that are looked up together to find windows of this length, at every ``length - this + 1`` places."""
    return length // 2 + 1


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """128 bits that tell rows with different ids or texts apart."""
    return [F.xxhash64(id_col, text_col).alias("k1"), F.xxhash64(F.lit(1), id_col, text_col).alias("k2")]


def _benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """(length, words, item): the windows of every item, their words joined by spaces."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(_lowered(F.col(text_col))).alias("w")).where("size(w) > 0")
    sized = items.withColumn("length", F.least(F.size("w"), F.lit(window)))
    texts = F.transform(_starts("w", F.col("length")), lambda i: F.array_join(F.slice("w", i + 1, F.col("length")), " "))
    return sized.select("length", F.explode(texts).alias("words"), "item").distinct()


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Which words of each document belong to passages of the benchmark.

    Returns one row per row of ``docs``: ``document`` (all its columns, as a
    struct), ``n_words``, ``hit`` (numbers of the words inside passages,
    from 0, sorted) and ``items`` (ids of the benchmark items they come from,
    as sorted strings).
    """
    windows = _benchmark_windows(benchmark, item_col, item_text_col, window).checkpoint()
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most ``window`` numbers
    texts = docs.select(*_row_key(id_col, text_col), F.col(text_col).alias("text"))

    passages = docs.sparkSession.createDataFrame([], "k1 bigint, k2 bigint, hit array<int>, items array<string>")
    if lengths:
        # The hash of a run is that of its words' hashes, so a word is hashed once and not in every run.
        def runs(words: str, length: int, step: int) -> Column:
            return F.transform(_starts(words, length, step), lambda i: F.xxhash64(F.slice(words, i + 1, length)))

        def placed(length: int) -> Column:
            return F.transform(
                _starts("w", length),
                lambda i: F.struct(
                    i.alias("first"), F.lit(length).alias("length"), F.array_join(F.slice("w", i + 1, length), " ").alias("words")
                ),
            )

        hashed = windows.select("length", F.transform(F.split("words", " "), lambda w: F.xxhash64(w)).alias("w"))
        pieces = [hashed.where(F.col("length") == n).select(F.explode(runs("w", _looked_up(n), 1)).alias("h")) for n in lengths]
        sought, _ = broadcast_if_bounded(reduce(DataFrame.unionByName, pieces).distinct(), SENT)
        hashed = texts.select("k1", "k2", F.transform(_words(_lowered(F.col("text"))), lambda w: F.xxhash64(w)).alias("w"))
        scan = F.concat(*[runs("w", _looked_up(n), n - _looked_up(n) + 1) for n in lengths])
        suspects = hashed.select("k1", "k2", F.explode(scan).alias("h")).join(sought, "h", "left_semi").select("k1", "k2")

        read = texts.join(broadcast_if_bounded(suspects.distinct().checkpoint())[0], ["k1", "k2"], "left_semi")
        read = read.select("k1", "k2", _words(_lowered(F.col("text"))).alias("w"))
        places = read.select("k1", "k2", F.explode(F.concat(*[placed(n) for n in lengths])).alias("p")).select("k1", "k2", "p.*")
        named = windows.groupBy("length", "words").agg(F.collect_set("item").alias("found_in"))
        verified = places.join(broadcast_if_bounded(named)[0], ["length", "words"])
        covered = F.flatten(F.collect_set(F.sequence("first", F.col("first") + F.col("length") - 1)))
        passages = verified.groupBy("k1", "k2").agg(
            F.array_sort(F.array_distinct(covered)).alias("hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("found_in")))).alias("items"),
        )
    rows = docs.select(
        *_row_key(id_col, text_col),
        F.struct(*[F.col(c) for c in docs.columns]).alias("document"),
        F.coalesce(F.size(_words(F.col(text_col))), F.lit(0)).cast("bigint").alias("n_words"),
    )
    return rows.join(broadcast_if_bounded(passages.checkpoint())[0], ["k1", "k2"], "left").select(
        "document",
        "n_words",
        F.coalesce("hit", F.array().cast("array<int>")).alias("hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    spoilt: int = SPOILT,
) -> DataFrame:
    """``docs`` without benchmark passages, and without documents that are mostly such passages.

    A passage goes with the characters between its words and those up to the
    next word.  Other texts stay as they are, and so do all other columns.
    """
    found = find_passages(docs, benchmark, id_col, text_col, item_col, item_text_col, window)
    found = found.where(100 * F.size("hit") <= spoilt * F.col("n_words"))
    text = F.col("document")[text_col]
    parts = F.arrays_zip(
        _words(text).alias("word"),
        F.slice(F.split(text, TOKEN), 2, F.greatest(F.col("n_words").cast("int"), F.lit(1))).alias("after"),
    )
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.col("n_words").cast("int") - 1), "hit"),
        lambda i: F.concat(F.get(parts, i)["word"], F.get(parts, i)["after"]),
    )
    clean = F.concat(F.get(F.split(text, TOKEN), F.lit(0)), F.array_join(kept, ""))
    out = [
        (F.when(F.size("hit") > 0, clean).otherwise(text) if c == text_col else F.col("document")[c]).alias(c)
        for c in docs.columns
    ]
    return found.select(*out)


def decontamination_at(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of the folder.

    ``n_hit`` counts the words inside passages, ``n_items`` the items they
    come from, and ``items_sha256`` is the hash of those items' ids.
    """
    found = find_passages(table_at(spark, folder, "documents"), table_at(spark, folder, "benchmark"))
    return found.select(
        F.col("document.doc_id").alias("doc_id"),
        "n_words",
        F.size("hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
        "items",
    )
