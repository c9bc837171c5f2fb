"""Shared helpers for operators that look inside document texts.

Texts travel to Python as UTF-8 bytes in Arrow batches.  A word is a run of
bytes other than the six ASCII white-space characters, which is exactly how
``bytes.split`` cuts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A word, as a regular expression for SQL functions.
WORD = r"[^\x20\x09-\x0D]+"


def table_at(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text_col: str,
    schema: str,
    compute: Callable[[list[bytes | None]], Iterable],
) -> DataFrame:
    """One output row per document: the ``keep`` columns, then what ``compute`` adds.

    ``compute`` takes the texts of one Arrow batch and returns one sequence
    of values for each column of ``schema``, in order.
    """
    source = docs.select(*[F.col(c) for c in keep], F.col(text_col).cast("binary").alias("_utf8"))
    added = StructType.fromDDL(schema)
    out = StructType([*source.schema.fields[:-1], *added.fields])
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(batch.column(len(keep)).to_pylist())
            arrays = [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=out.names)

    return source.mapInArrow(run, out)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word; the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive values of ``h``, in order."""
    out = np.zeros(max(0, len(h) - length + 1), np.uint64)
    for i in range(length):
        out = mixed(out + h[i : i + len(out)] + np.uint64(i + 1))
    return out
