"""Group the spellings of a word: find rarer words one edit away from a common one.

The words are found through an index of grams of various lengths.  A gram
that many words share says little, so it is extended letter by letter until
few words share it, it has ``LONGEST`` letters, or half of the word is in it.
The dictionary of shared grams decides this.  A word is cut into the grams
that begin at its letters, without those that lie inside another one.

One edit touches few of a word's grams: those across the edited place, and
those after it that a changed gram may cover.  All of these end within a
stretch as long as the longest gram, so the most grams that end in such a
stretch are the word's bound.  As no gram holds more than half of the word,
its first and its last gram are never touched by the same edit.

Two words one edit apart therefore share a gram among the rarest
``bound + 1`` of each, at the same distance from the start or from the end.
Only these short lists are merged, and each pair in them is verified.

A word's form is its most frequent near word, if that is much more frequent
than the word itself.  Forms are followed from word to word up to the root.

Null and empty texts have no words.  Rows that repeat, also in all columns,
each count.  Texts of any length are read whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run of the letters a-z and U+00C0 to U+00FF, in UTF-8.
WORD = re.compile(rb"(?:[a-z]+|\xC3[\x80-\xBF])+")
#: Least number of letters of a word.
SHORTEST = 6
#: Least number of times that a word occurs.
LEAST_USES = 5
#: How many times as frequent as a word its form is, at least.
MORE_FREQUENT = 5
#: A gram is extended if more than this many words share it, and more than one word in ``ONE_IN``.
COMMON = 64
ONE_IN = 20_000
#: Letters in a gram.
LONGEST = 6


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8, with A-Z in lower case."""
    return WORD.findall((text or b"").lower())


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = SHORTEST, least_uses: int = LEAST_USES) -> DataFrame:
    """(word, n): the words of all texts that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                found.update(words_of(text))
            words = pa.array(found, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], names=["word", "n"])

    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word string, n bigint")
    counts = counts.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_uses)


def grams_of(word: str, shared: dict[str, int], longest: int) -> list[tuple[int, str]]:
    """(place, gram) of a word's grams, from left to right, without those inside another."""
    found, covered = [], 0
    for at in range(len(word) - 1):
        end = at + 2
        while end < min(at + longest, len(word)) and word[at:end] in shared:
            end += 1
        if end > covered:
            found.append((at, word[at:end]))
            covered = end
    return found


def most_touched(grams: list[tuple[int, str]], longest: int) -> int:
    """The most grams that end within ``longest`` letters in a row, which one edit may touch."""
    ends = [at + len(gram) for at, gram in grams]
    most = first = 0
    for last, end in enumerate(ends):
        while end - ends[first] >= longest:
            first += 1
        most = max(most, last - first + 1)
    return most


def rarest_grams(word: str, shared: dict[str, int], longest: int) -> list[tuple[int, str]]:
    """The grams of which one is left in place by any edit, in words of twice ``longest`` letters or more."""
    grams = grams_of(word, shared, longest)
    rarity = [(shared.get(gram, 0), gram) for _, gram in grams]
    last = sorted(rarity)[most_touched(grams, longest)]
    return [gram for gram, rare in zip(grams, rarity, strict=True) if rare <= last]


def index_keys(word: str, shared: dict[str, int]) -> tuple[list[str], list[str]]:
    """Keys for the two sides of a join in which a word meets all that are one edit away.

    Words of equal length meet in grams at the same place.  A shorter word,
    on the first side, meets one that has a letter more in grams as far from
    the start, or as far from the end.
    """
    size = len(word)
    own = rarest_grams(word, shared, min(LONGEST, size // 2))
    equal = [f"{size} {gram} {at}" for at, gram in own]
    shorter = {key for at, gram in own for key in (f"{size}+ {gram} {at}", f"{size}+ {gram} -{size - at}")}
    longer = set()
    if size > SHORTEST:
        own = rarest_grams(word, shared, min(LONGEST, (size - 1) // 2))
        longer = {key for at, gram in own for key in (f"{size - 1}+ {gram} {at}", f"{size - 1}+ {gram} -{size - at}")}
    return [*equal, *sorted(shorter)], [*equal, *sorted(longer)]


def near_words(words: DataFrame, common: int = COMMON) -> DataFrame:
    """(word, n, other, other_n): all ordered pairs of distinct words that one edit separates.

    ``words`` has one row per word, of ``SHORTEST`` letters or more, and its
    count ``n``.  An edit puts in, takes out or replaces one code point.
    """
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    sizes = F.array(*[F.lit(size) for size in range(2, LONGEST)])
    grams = F.flatten(F.transform(starts, lambda at: F.transform(sizes, lambda size: F.substring("word", at, size))))
    uses = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("uses"))
    # Every letter begins a gram of each size, so there are at most ONE_IN such grams for each letter of an average word.
    shared = {r.gram: r.uses for r in uses.where(F.col("uses") > max(common, words.count() // ONE_IN)).collect()}
    known = words.sparkSession.sparkContext.broadcast(shared)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*[index_keys(w, known.value) for w in batch["word"].to_pylist()], strict=True)
            sides = [pa.array(side, pa.list_(pa.string())) for side in keys] or [pa.array([], pa.list_(pa.string()))] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, *sides], names=["word", "n", "keys", "other_keys"])

    index = words.select("word", "n").mapInArrow(keyed, "word string, n bigint, keys array<string>, other_keys array<string>").checkpoint()
    first = index.select("word", "n", F.explode("keys").alias("key"))
    second = index.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode("other_keys").alias("key"))
    once = (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
    met = first.join(second, (first["key"] == second["key"]) & once & (F.levenshtein("word", "other", 1) == 1))
    pairs = met.select("word", "n", "other", "other_n").distinct()
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def follow_to_root(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps from ``word`` to ``form`` end.  The steps have no circles.

    Each round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, text_col: str = "text", least_uses: int = LEAST_USES, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """One row per word of the texts: what it probably is a spelling of.

    Returns ``word``; ``form``, its most frequent near word (ties: the first
    in code point order) if that occurs ``more_frequent`` times as often,
    else null; ``root``, the end of the forms, or the word itself; ``n``, how
    often it occurs; ``n_near``, its near words; and ``form_n``, how often the
    form occurs.
    """
    words = count_words(docs, text_col, least_uses=least_uses).checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("top")
    )
    known = words.join(near, "word", "left")
    is_form = -F.col("top.n") >= more_frequent * F.col("n")
    known = known.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("top.other")).alias("form"),
        F.when(is_form, -F.col("top.n")).alias("form_n"),
    ).checkpoint()
    roots = follow_to_root(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
