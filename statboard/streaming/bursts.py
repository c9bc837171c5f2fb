"""Each team's loads, grouped into bursts with at least a day's pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statboard.streaming.common import start, write_batch_partition
from statboard.streaming.windows import SHIFT

#: The longest time between two lines of a burst: a microsecond less than the pause of a day.
WITHIN = "86399999999 microseconds"
#: How far behind the newest load time a line may arrive and still count.
LATENESS = "7 days"
#: Columns of the result.
BURSTS = "tmID string, burst_start timestamp, burst_end timestamp, lines bigint"


def load_bursts_stream(lines: DataFrame, within: str = WITHIN, lateness: str = LATENESS) -> DataFrame:
    """Per team (null one group) and burst: its first and last load time, and its lines.

    A late line that fills a pause makes one burst of those on both sides.
    So a burst is only output once no line can come that would change it.
    """
    at = F.col("at")
    return (
        # Watermarks start in 1970, so times are moved ahead while they are grouped.
        lines.select("tmID", (F.col("loaded_at") + F.expr(SHIFT)).alias("at"))
        .withWatermark("at", lateness)
        .groupBy("tmID", F.session_window("at", within))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("lines"))
        .select(
            "tmID",
            (F.col("first") - F.expr(SHIFT)).alias("burst_start"),
            (F.col("last") - F.expr(SHIFT)).alias("burst_end"),
            "lines",
        )
    )


def start_load_bursts(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Add the finished bursts of every batch to ``output``, each batch once even if it is replayed."""
    return start(
        load_bursts_stream(lines),
        checkpoint,
        lambda batch, batch_id: write_batch_partition(batch, batch_id, output),
        output_mode="append",
    )
