"""Running totals per key, kept current from a stream.

The stream is aggregated by Spark's stateful aggregation (state in the
checkpoint folder); each micro-batch emits only the keys it changed, and
those rows are appended to a batch-partitioned upsert log.  The current
table is the newest row per key of the log.  Work per batch grows with the
batch, not with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statboard.functions.columns import goal_value
from statboard.streaming.common import latest_per_key, start, write_batch_partition


def career_goals_stream(lines: DataFrame) -> DataFrame:
    """Per non-null player: lines and readable goals so far."""
    return (
        lines.where(F.col("playerID").isNotNull())
        .groupBy("playerID")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(goal_value("G")).alias("goals"))
    )


def award_counts_stream(awards: DataFrame) -> DataFrame:
    """Per player id (null one group): award rows so far."""
    return awards.groupBy("playerID").agg(F.count(F.lit(1)).alias("Awards"))


def start_totals(totals: DataFrame, result: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Keep ``result`` (an upsert log) current with the changed totals."""
    return start(
        totals,
        checkpoint,
        lambda batch, batch_id: write_batch_partition(batch, batch_id, result),
        output_mode="update",
        name=name,
    )


def read_totals(spark: SparkSession, result: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current totals: the newest logged row of every key."""
    return latest_per_key(spark.read.parquet(result), keys, values)
