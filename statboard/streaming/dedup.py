"""Passing each distinct stat line on once, however often it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def distinct_lines_stream(lines: DataFrame) -> DataFrame:
    """Lines not seen before, all columns compared, null equal to null.

    Without a watermark the seen lines stay in the state store for good,
    so a repeat is dropped however late it comes; on a large stream use
    Spark's RocksDB state store provider to keep that state off the heap.
    """
    return lines.dropDuplicates()


def start_distinct_lines(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append each distinct line once to Parquet files in ``output``.

    The file sink commits each batch in its own log, so readers of
    ``output`` see every line exactly once, also across restarts.
    """
    return (
        distinct_lines_stream(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
