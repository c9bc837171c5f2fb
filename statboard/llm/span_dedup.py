"""Remove sentences that repeat a passage from elsewhere in the corpus.

A passage is a run of consecutive sentences.  A window of three sentences
slides over every text, one sentence at a time, and each of its places is
hashed.  So is the shortest run with enough words from every sentence on,
because two long sentences, or many very short ones, are passages too, and
every single sentence that is long.  All hashes are joined across the
corpus, and the sentences of every run that isn't the first of its kind are
removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from statboard.llm.texts import mixed, table_at

#: Sentences in the sliding window, and the words that it must hold.
WINDOW = 3
WINDOW_WORDS = 10
#: Words of a run of any other number of sentences, and of a single sentence that counts as a run.
RUN_WORDS = 25
LONG_SENTENCE = 40

#: A sentence ends after its closing marks before white space, or with its line.
SENTENCE_END = re.compile(rb"(?<=[.!?])[ \t]+|\s*\n\s*")
_STEP = 0x9E3779B97F4A7C15


def sentences(text: bytes) -> tuple[list[bytes], list[tuple[int, int]]]:
    """The sentences with a word in them, and where each begins and the next one may begin."""
    found, places, start = [], [], 0
    for m in SENTENCE_END.finditer(text):
        if m.start() > start:
            found.append(text[start : m.start()])
            places.append((start, m.end()))
        start = m.end()
    if text[start:].strip():
        found.append(text[start:])
        places.append((start, len(text)))
    return found, places


def passage_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last sentence of the runs that start at each sentence."""
    words = [s.lower().split() for s in sentences(text)[0]]
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = np.array([len(w) for w in words])
    hashes = np.array([xxhash.xxh3_64_intdigest(b" ".join(w)) for w in words], np.uint64)
    total = np.concatenate([[0], np.cumsum(lengths)])
    first = np.arange(n)
    last = np.maximum(np.searchsorted(total, total[:-1] + RUN_WORDS), first + 2) - 1
    alone = first[lengths >= LONG_SENTENCE]
    held = total[np.minimum(first + WINDOW, n)] - total[:-1]
    window = first[(held >= WINDOW_WORDS) & (last != first + WINDOW - 1)]
    last = np.concatenate([last, alone, window + WINDOW - 1])
    first = np.concatenate([first, alone, window])
    whole = last < n
    first, last = first[whole], last[whole]
    # A hash of any run from sums over all sentences: powers of an odd number weigh the places.
    up, down = (np.cumprod(np.full(n, step, np.uint64)) for step in (_STEP, pow(_STEP, -1, 2**64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up)])
    runs = mixed((sums[last + 1] - sums[first]) * down[first] + (last - first).astype(np.uint64))
    return runs.view(np.int64), first, last


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, first, last, origin): runs of sentences that occur earlier, and the id that has them first."""
    source = docs.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("utf8")
    )
    schema = StructType(
        [source.schema["doc"], StructField("run", LongType()), StructField("first", IntegerType()), StructField("last", IntegerType())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [passage_runs(t) for t in batch.column(1).to_pylist()]
            if not found:
                continue
            owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            runs, first, last = (np.concatenate(x) for x in zip(*found, strict=True))
            doc = batch.column(0).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [doc, pa.array(runs, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["doc", "run", "first", "last"]
            )

    runs = source.mapInArrow(cut, schema).checkpoint()
    origins = runs.groupBy("run").agg(F.min(F.struct("doc", "first")).alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Saved before the join, so that the join's hot keys can be split.
    later = runs.join(origins.checkpoint(), "run").where(F.struct("doc", "first") > F.col("origin"))
    return later.select("doc", "first", "last", F.col("origin.doc").alias("origin"))


def remove_sentences(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the sentences in the ranges, and how many those are."""
    places = sentences(text)[1]
    gone = {i for first, last in ranges for i in range(first, last + 1)}
    kept, at = [], 0
    for i in sorted(gone):
        kept.append(text[at : places[i][0]])
        at = places[i][1]
    return b"".join([*kept, text[at:]]), len(gone)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that occur earlier in the corpus.

    Returns the id, the remaining ``text``, ``n_removed`` (sentences) and
    ``repeats_of``, the sorted ids that have the removed passages first.
    "Earlier" means by id, then by place.  A null text stays null, a text
    made of repeats only becomes empty, and rows that repeat an id lose the
    same sentences.  A row without an id stays as it is.  Texts of any length
    are read whole, and other columns of ``docs`` play no part.
    """
    ranges = repeated_passages(docs, id_col, text_col).groupBy("doc").agg(
        F.collect_set(F.struct("first", "last")).alias("ranges"), F.sort_array(F.collect_set("origin")).alias("repeats_of")
    )
    joined = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("binary").alias("utf8")).join(ranges, "doc", "left")
    id_type = docs.schema[id_col].dataType
    schema = StructType(
        [StructField(id_col, id_type), StructField("text", StringType()), StructField("n_removed", IntegerType()), joined.schema["repeats_of"]]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, utf8, ranges, origins = batch.columns
            out = [
                (t, 0) if not r else remove_sentences(t, [(x["first"], x["last"]) for x in r])
                for t, r in zip(utf8.to_pylist(), ranges.to_pylist(), strict=True)
            ]
            texts = pa.array([t for t, _ in out], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([doc, texts, pa.array([n for _, n in out], pa.int32()), origins], names=schema.names)

    return joined.mapInArrow(cut, schema)


def span_dedup_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder without passages that earlier ones have."""
    return drop_repeated_passages(table_at(spark, folder, "documents"))
