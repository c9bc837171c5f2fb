"""Tell prose from junk by how its characters and words are distributed.

For every language the operator learns two reference histograms from the
whole corpus: the shares of the character classes, and the shares of the
language's common words.  A text is compared with each language by the
Jensen-Shannon distance of both histograms, and it passes if one language
is near enough in both.  Short texts have noisy histograms, so each
comparison is made only from a minimum length.

A few plain rules about length and repetition come first; a text that fails
them is not kept, whatever its distributions look like.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.llm.texts import map_texts, run_hashes, table_at, word_hashes

#: Share of a language's words from which a word is common.
COMMON_SHARE = 0.002
#: Greatest distance from a language, for character classes and for common words.
CLASS_DISTANCE = 0.24
WORD_DISTANCE = 0.4
#: Characters and words from which the two comparisons are made.
MIN_CHARS = 250
MIN_WORDS = 50
#: The plain rules: fewest words, and most words in a hundred that stand in repeated windows.
LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: Character classes, by the first byte of a character's UTF-8 form; what no class lists is "other".
CLASSES = {
    "lower case": b"abcdefghijklmnopqrstuvwxyz",
    "upper case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "white space": SPACES,
    "punctuation": b".,;:?!'\"()-",
    "beyond ASCII": bytes(range(0xC0, 0x100)),
}


def class_counts(byte_counts: np.ndarray) -> np.ndarray:
    """Characters of each class and of none, from how often each byte value occurs."""
    counts = [int(byte_counts[list(members)].sum()) for members in CLASSES.values()]
    return np.array([*counts, _characters(byte_counts) - sum(counts)], float)


def _characters(byte_counts: np.ndarray) -> int:
    """Code points: all bytes but those that continue a character."""
    return int(byte_counts.sum() - byte_counts[0x80:0xC0].sum())


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms: 0 if alike, 1 if they share nothing."""
    p, q = p / p.sum(), q / q.sum()
    m = np.where(p + q > 0, (p + q) / 2, 1)

    def half(x: np.ndarray) -> float:
        return float((x * np.log2(np.where(x > 0, x / m, 1))).sum())

    return float(np.sqrt(max(0.0, (half(p) + half(q)) / 2)))


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, dict[str, float]]:
    """Each language's common words with their shares; a language has at most 1 / COMMON_SHARE."""
    words = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"),
        F.explode(F.split(F.lower(text_col), r"[\x20\x09-\x0D]+")).alias("word"),
    )
    counts = words.where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= COMMON_SHARE * F.col("total"))
    found: dict[str, dict[str, float]] = {}
    for row in common.collect():
        found.setdefault(row.lang, {})[row.word] = row.n / row.total
    return found


def class_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Characters of each class in all texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
                totals[lang] = totals.get(lang, 0) + class_counts(counts)
        if totals:
            yield pa.RecordBatch.from_pydict({"lang": list(totals), "counts": [t.tolist() for t in totals.values()]})

    texts = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("utf8")).dropna()
    parts = texts.mapInArrow(count, "lang string, counts array<double>")
    sums = [F.sum(F.col("counts")[i]).alias(f"c{i}") for i in range(len(CLASSES) + 1)]
    return {lang: np.array(counts) for lang, *counts in parts.groupBy("lang").agg(*sums).collect() if sum(counts)}


def repeated_words(hashes: np.ndarray, window: int = WINDOW) -> int:
    """Words that stand in a window of words found twice or more, the first included."""
    runs = run_hashes(hashes, window)
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def score_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Word, line and repetition counts of every text, its distances, and whether to keep it.

    Returns one row per document: the id; ``n_words``; ``word_chars``, the
    characters in words; ``n_symbols``; ``n_dup_lines``, lines equal to an
    earlier one; ``n_repeat_words``; ``base_failed`` by the plain rules;
    ``kept``; and ``class_distance`` and ``word_distance`` from the nearest
    language, null where the text is too short or no reference exists.  A
    null text has no words.  A document's own language label isn't used to
    judge it; where no document has a label, only the plain rules hold.
    """
    shares, classes = common_words(docs, text_col, lang_col), class_references(docs, text_col, lang_col)
    languages = [
        (classes[lang], words, np.array([*words.values(), 1 - sum(words.values())]))
        for lang, words in ((x, {w.encode(): s for w, s in shares.get(x, {}).items()}) for x in sorted(classes))
    ]
    common = {word for _, words, _ in languages for word in words}

    def distances(n_chars: int, counts: np.ndarray, words: list[bytes]) -> tuple[float | None, float | None]:
        """From the nearest language: the one whose worse excess over the limits is least."""
        by_class = n_chars >= MIN_CHARS
        by_word = len(words) >= MIN_WORDS
        found = Counter(w for w in words if w in common) if by_word else {}
        best, nearest = np.inf, (None, None)
        for reference, known, shares_of in languages:
            a = js_distance(counts, reference) if by_class else None
            b = None
            if by_word:
                own = np.array([*(found.get(w, 0) for w in known), 0], float)
                own[-1] = len(words) - own.sum()
                b = js_distance(own, shares_of)
            worse = max((a or 0) / CLASS_DISTANCE, (b or 0) / WORD_DISTANCE)
            if worse < best:
                best, nearest = worse, (a, b)
        return nearest

    def score(texts: list[bytes | None]):
        rows = []
        for data in texts:
            data = data or b""
            words = data.split()
            counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            n_chars = _characters(counts)
            lines = [line for line in data.split(b"\n") if line.strip()]
            repeats = repeated_words(word_hashes(words)) if len(words) > WINDOW else 0
            failed = len(words) < LEAST_WORDS or 100 * repeats > MOST_REPEATED * len(words)
            a, b = distances(n_chars, class_counts(counts), data.decode().lower().encode().split())
            near = (a is None or a <= CLASS_DISTANCE) and (b is None or b <= WORD_DISTANCE)
            rows.append(
                (
                    len(words), n_chars - int(counts[list(SPACES)].sum()), int(counts[list(SYMBOLS)].sum()),
                    len(lines) - len(set(lines)), repeats, failed, near and not failed, a, b,
                )
            )
        return zip(*rows, strict=True) if rows else [[]] * 9

    schema = (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, class_distance double, word_distance double"
    )
    return map_texts(docs, [id_col], text_col, schema, score)


def quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the folder."""
    return score_quality(table_at(spark, folder, "documents"))
