"""Applying stat-line revisions that arrive as a stream.

The target table is the merge of the base stat lines with the deciding
revision of every line key (see :mod:`statboard.plans.revisions`).  Both
the target and the table of deciding revisions ("winners") are partitioned
by a hash bucket of the line key.  Each micro-batch:

1. finds the deciding revision per key within the batch, and the buckets
   it touches;
2. re-decides those buckets' winners over the old winners and the batch
   (a maximum, so order of arrival and replays do not matter);
3. recomputes those buckets of the target from the base lines and the new
   winners, and replaces just those partitions;
4. replaces those buckets' winners.

Every step is a function of the base lines and the set of revisions seen,
so a batch replayed after a crash at any point rewrites the same rows.
Each touched bucket also gets a marker row, so a bucket whose lines were
all deleted is still replaced.

Rewriting touched buckets is copy-on-write: cheap when batches are small
relative to the bucket count.  When batches touch most buckets, skip the
target and read :func:`read_merged_lines` instead, which merges the base
lines with the winners at read time (the winners alone are kept current).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from statboard.plans.hockey import LINE_KEY
from statboard.plans.revisions import MERGED_COLUMNS, apply_revisions, deciding_revisions
from statboard.streaming.common import start

BUCKET = "_bucket"
MARKER = "_marker"
# Buckets of the line key; a batch rewrites only the buckets it touches.
DEFAULT_BUCKETS = 64
WINNER_COLUMNS = (*LINE_KEY, "revision_id", "revised_at", "op", "G", "A")


def bucket_of(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let writers keep a file open in each of ``folders`` partition folders.

    Otherwise a task has one file open at a time and sorts all its lines by
    folder first, which spills them to disk.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, folders + 1)  # a task that reaches this number sorts the rest
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write_buckets(df: DataFrame, path: str, buckets: int, mode: str = "overwrite") -> None:
    with unsorted_writes(df.sparkSession, buckets):
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def _with_markers(lines: DataFrame, buckets: DataFrame) -> DataFrame:
    marked = lines.withColumn(MARKER, F.lit(False))
    markers = buckets.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in lines.schema.fields if f.name != BUCKET],
        F.col(BUCKET),
        F.lit(True).alias(MARKER),
    )
    return marked.unionByName(markers)


def init_revision_target(
    lines: DataFrame,
    base: str,
    target: str,
    winners: str,
    revisions_schema: StructType,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Store the base lines and the starting target, both bucketed."""
    spark = lines.sparkSession
    keyed = lines.select(*[c for c in lines.columns]).withColumn(BUCKET, bucket_of(LINE_KEY, buckets))
    _write_buckets(keyed, base, buckets, mode="error")
    stored = spark.read.parquet(base)
    start_lines = stored.select(*lines.columns, F.lit(None).cast("bigint").alias("last_revision_id"), BUCKET)
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias(BUCKET))
    _write_buckets(_with_markers(start_lines, all_buckets), target, buckets, mode="error")
    empty = spark.createDataFrame([], revisions_schema).select(*WINNER_COLUMNS)
    empty.withColumn(BUCKET, F.lit(0)).write.mode("error").partitionBy(BUCKET).parquet(winners)


def merge_revision_batch(
    batch: DataFrame, base: str, target: str, winners: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Fold one batch of revisions into the winners and the target."""
    spark = batch.sparkSession
    fresh = deciding_revisions(batch).select(*WINNER_COLUMNS).withColumn(BUCKET, bucket_of(LINE_KEY, buckets))
    touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
    if not touched:
        return
    in_touched = F.col(BUCKET).isin(touched)
    old = spark.read.schema(fresh.schema).parquet(winners).where(in_touched)
    new_winners = (
        deciding_revisions(old.unionByName(fresh).drop(BUCKET))
        .select(*WINNER_COLUMNS)
        .withColumn(BUCKET, bucket_of(LINE_KEY, buckets))
        .checkpoint()
    )
    base_lines = spark.read.parquet(base).where(in_touched).drop(BUCKET)
    current = apply_revisions(base_lines, new_winners.drop(BUCKET)).withColumn(
        BUCKET, bucket_of(LINE_KEY, buckets)
    )
    touched_df = spark.createDataFrame([(int(b),) for b in touched], f"{BUCKET} int")
    _write_buckets(_with_markers(current, touched_df), target, buckets)
    _write_buckets(new_winners, winners, buckets)


def start_revision_upsert(
    revisions: DataFrame,
    base: str,
    target: str,
    winners: str,
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Merge each micro-batch of revisions into the target table."""
    return start(
        revisions,
        checkpoint,
        lambda batch, batch_id: merge_revision_batch(batch, base, target, winners, buckets),
        output_mode="append",
    )


def read_current_lines(spark: SparkSession, target: str) -> DataFrame:
    """The target table's stat lines, without the bucket markers."""
    return spark.read.parquet(target).where(~F.col(MARKER)).select(*MERGED_COLUMNS)


def read_merged_lines(spark: SparkSession, base: str, winners: str) -> DataFrame:
    """The current stat lines merged at read time from the base and the winners."""
    lines = spark.read.parquet(base).drop(BUCKET)
    deciders = spark.read.parquet(winners).drop(BUCKET)
    return apply_revisions(lines, deciders).select(*MERGED_COLUMNS)
