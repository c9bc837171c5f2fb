"""Lines and goals per weekly load window, with a watermark for late lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statboard.functions.columns import goal_value
from statboard.streaming.common import start

WINDOW = "7 days"
# How far behind the newest load time a line may arrive and still count.
LATENESS = "28 days"
# A watermark starts at 1970-01-01 and would drop every earlier line, so load
# times are moved ahead by whole weeks while they are windowed.
SHIFT = "INTERVAL '70000' DAY"


def load_windows_stream(lines: DataFrame, window: str = WINDOW, lateness: str = LATENESS) -> DataFrame:
    """Per weekly window of ``loaded_at``: lines and readable goals.

    Lines older than the watermark (newest load time minus ``lateness``)
    when they arrive are dropped, which bounds the state to the open
    windows.
    """
    return (
        lines.withColumn("loaded_at", F.col("loaded_at") + F.expr(SHIFT))
        .withWatermark("loaded_at", lateness)
        .groupBy(F.window("loaded_at", window))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(goal_value("G")).alias("goals"))
        .select(
            (F.col("window.start") - F.expr(SHIFT)).alias("window_start"),
            (F.col("window.end") - F.expr(SHIFT)).alias("window_end"),
            "lines",
            "goals",
        )
    )


def start_load_windows(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Publish the windows that each batch changes, open ones included.

    A batch writes a folder of its own under ``output``, and writes the same
    one again if it is replayed.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return start(load_windows_stream(lines), checkpoint, publish, output_mode="update")


def read_load_windows(spark: SparkSession, output: str) -> DataFrame:
    """Every window with the counts that its latest batch gave it."""
    latest = F.max_by(F.struct("lines", "goals"), "batch").alias("latest")
    published = spark.read.parquet(output).groupBy("window_start", "window_end").agg(latest)
    return published.select("window_start", "window_end", "latest.lines", "latest.goals")
