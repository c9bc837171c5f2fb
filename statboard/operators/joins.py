"""Joins that stay balanced at any scale.

* A side is broadcast only after a bounded count proves it has at most
  ``max_rows`` rows; otherwise Spark shuffles both sides.
* Keys holding a large share of one side's rows are found with a
  partially aggregated count and salted over several tasks
  (:func:`salted_left_join`).
* If the other side has few rows for those keys, they are broadcast, and
  the hot rows are not shuffled at all (:func:`left_join_hot_keys_apart`).
* Rows of the preserved side whose key is null, which can never match,
  are spread over tasks instead of all hashing to one
  (:func:`left_join_spreading_nulls`).
* Rows that surely have none of the keys on the other side are told apart
  by a broadcast map of bits, so they need no shuffle
  (:func:`split_by_keys`, :func:`filter_by_keys`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may have and still be broadcast to every task.
BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    Counts them all: every task sends one number, whatever the answer is.
    """
    return df.count() <= max_rows


def broadcast_if_bounded(
    df: DataFrame, max_rows: int = BROADCAST_ROWS, source: DataFrame | None = None
) -> tuple[DataFrame, bool]:
    """``df`` marked for broadcast when it is proven small, and whether it was.

    ``source`` is an input that ``df`` aggregates (so ``df`` has at most as
    many rows): it is checked first, with a scan that stops early, which
    spares running the aggregation just to count its output.
    """
    if (source is not None and has_at_most(source, max_rows)) or has_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False


# Bits in one row of a bit map, bits for each key, and the most rows of a map (128 MB).
MAP_ROW_BITS = 32_768
BITS_PER_KEY = 16
MAP_ROWS = 32_768


def split_by_keys(
    df: DataFrame, key: Column, keys: DataFrame, max_rows: int = BROADCAST_ROWS
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` whose ``key`` may be among ``keys``, and those whose key surely is not.

    ``keys`` has one column.  Every key sets the bit that its hash names in a
    map, whose size follows the number of keys.  About one in ``BITS_PER_KEY``
    rows without a key in ``keys`` still lands in the first part, more if
    there are so many keys that the map has reached its largest size.  A map
    of more than ``max_rows`` rows is not broadcast: all rows are in the first
    part then.
    """
    rows = min(-(-max(keys.count(), 1) * BITS_PER_KEY // MAP_ROW_BITS), MAP_ROWS)
    if rows > max_rows:
        return df, df.where(F.lit(False))

    def place(of: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(of), F.lit(rows * MAP_ROW_BITS))
        return F.floor(bit / MAP_ROW_BITS), F.pmod(bit, F.lit(MAP_ROW_BITS))

    row, bit = place(F.col(keys.columns[0]))
    bit_map = keys.select(row.alias("_map_row"), bit.alias("_bit")).groupBy("_map_row")
    bit_map = F.broadcast(bit_map.agg(F.bitmap_construct_agg("_bit").alias("_bits")).checkpoint())
    row, bit = place(key)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
    is_set = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    marked = df.join(bit_map, row == F.col("_map_row"), "left")
    return marked.where(is_set).select(df.columns), marked.where(~is_set).select(df.columns)


def filter_by_keys(
    df: DataFrame, key: str, keys: DataFrame, among: bool = True, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among ``keys``, or those whose key is not.

    ``keys`` has that one column and is read several times.  If it is too
    large to be broadcast, a map of bits is, and only rows whose key may be
    among the keys are shuffled.  So wide rows that have no such key stay
    where they are.
    """
    kind = "left_semi" if among else "left_anti"
    side, small = broadcast_if_bounded(keys, max_rows)
    if small:
        return df.join(side, key, kind)
    may_match, others = split_by_keys(df, F.col(key), keys, max_rows)
    found = may_match.join(keys, key, kind)
    return found if among else others.unionByName(found)


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    columns: Sequence[str] | None = None,
    max_rows: int = BROADCAST_ROWS,
    dim_source: DataFrame | None = None,
) -> DataFrame:
    """Many-to-one left join: each fact row gets ``columns`` of its dim row.

    ``dim`` must be unique on ``on``; no fact row is lost or multiplied, and
    a null or unknown key gives nulls.  The dim side is broadcast when it is
    proven to have at most ``max_rows`` rows (``dim_source``, the table it
    was aggregated from, if given, is checked first).
    """
    keys = [on] if isinstance(on, str) else list(on)
    wanted = [c for c in (columns or dim.columns) if c not in keys]
    side, small = broadcast_if_bounded(dim.select(*keys, *wanted), max_rows, dim_source)
    if small or len(keys) > 1:
        return facts.join(side, keys, "left")
    # Shuffled: keep facts with a null key from all landing on one task.
    key = keys[0]
    renamed = side.withColumnRenamed(key, "_dim_key_")
    joined = left_join_spreading_nulls(facts, renamed, key, "_dim_key_")
    return joined.select(key, *[c for c in facts.columns if c != key], *wanted)


# A key is hot when it holds more than 1/HOT_KEY_SHARE of all rows, so at
# most HOT_KEY_SHARE keys are ever hot and their table is safe to broadcast.
HOT_KEY_SHARE = 1000
# Buckets a hot key's rows are spread over.
SALT_BUCKETS = 32


def hot_keys(df: DataFrame, key: str, min_rows: int = 1, share: int = HOT_KEY_SHARE) -> DataFrame:
    """Keys holding more than ``max(min_rows, rows / share)`` rows of ``df``.

    There are at most ``share`` of them.  Counting is partially aggregated,
    so finding a hot key costs one partial row per task.
    """
    total = df.count()
    threshold = max(int(min_rows), total // max(int(share), 1))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > threshold).select(F.col(key).alias("_hot_key"))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    buckets: int = SALT_BUCKETS,
    min_hot_rows: int = 1,
    hot_side: str = "right",
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, safe for hot keys.

    Keys are hot on ``hot_side`` (see :func:`hot_keys`).  That side's rows
    of a hot key are spread over ``buckets`` salt values -- a hash of the
    whole row, so a retried task places rows identically -- and the other
    side's rows of that key are repeated once per salt.  Other keys join on
    salt 0.  With the left side salted every left row meets its key's right
    rows exactly once.  With the right side salted, a repeated left row
    that meets no right row is dropped: a hot key has right rows, so each
    left row still meets all of them once.  Rows with a null key, which
    can never match, are spread over the buckets too instead of all
    hashing to one task.  Returns the columns of both sides.
    """
    if hot_side not in ("left", "right"):
        raise ValueError("hot_side must be 'left' or 'right'")
    salted, repeated = (right, left) if hot_side == "right" else (left, right)
    salted_key, repeated_key = (right_key, left_key) if hot_side == "right" else (left_key, right_key)
    hot = F.broadcast(hot_keys(salted, salted_key, min_hot_rows).withColumn("_hot", F.lit(True)))
    salted_cols = salted.columns
    spread = (
        salted.join(hot, salted[salted_key] == hot["_hot_key"], "left")
        .withColumn(
            "_salt",
            F.when(
                F.col("_hot") | salted[salted_key].isNull(),
                F.pmod(F.xxhash64(*[salted[c] for c in salted_cols]), F.lit(buckets)),
            ).otherwise(F.lit(0)).cast("int"),
        )
        .select(*[salted[c] for c in salted_cols], "_salt")
    )
    copies = (
        repeated.join(hot, repeated[repeated_key] == hot["_hot_key"], "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                .when(
                    repeated[repeated_key].isNull(),
                    F.array(
                        F.pmod(F.xxhash64(*[repeated[c] for c in repeated.columns]), F.lit(buckets)).cast("int")
                    ),
                )
                .otherwise(F.array(F.lit(0)))
            ),
        )
        .withColumn("_repeated_hot", F.coalesce(F.col("_hot"), F.lit(False)))
        .drop("_hot_key", "_hot")
    )
    spread = spread.withColumnRenamed("_salt", "_spread_salt")
    copies = copies.withColumnRenamed("_salt", "_copy_salt")
    if hot_side == "left":
        condition = (spread[left_key] == copies[right_key]) & (spread["_spread_salt"] == copies["_copy_salt"])
        joined = spread.join(copies, condition, "left")
        return joined.drop("_spread_salt", "_copy_salt", "_repeated_hot")
    condition = (copies[left_key] == spread[right_key]) & (copies["_copy_salt"] == spread["_spread_salt"])
    joined = copies.join(spread, condition, "left")
    kept = joined.where(~F.col("_repeated_hot") | F.col("_spread_salt").isNotNull())
    return kept.drop("_spread_salt", "_copy_salt", "_repeated_hot")


def left_join_hot_keys_apart(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, hot right rows in place.

    The left rows of keys that are hot on the right side are broadcast once
    they are proven few, so only the other keys are shuffled.  If they are
    many, the hot keys are salted instead.  The two sides share no column
    name.  Returns the columns of both.
    """
    hot = F.broadcast(hot_keys(right, right_key).checkpoint())
    few, small = broadcast_if_bounded(left.join(hot, F.col(left_key) == F.col("_hot_key"), "left_semi"), max_rows)
    if not small:
        return salted_left_join(left, right, left_key, right_key)
    # A hot key has right rows, so none of its left rows is lost in an inner join.
    in_place = right.join(few, F.col(left_key) == F.col(right_key)).select(*left.columns, *right.columns)
    shuffled = left_join_spreading_nulls(
        left.join(hot, F.col(left_key) == F.col("_hot_key"), "left_anti"),
        right.join(hot, F.col(right_key) == F.col("_hot_key"), "left_anti"),
        left_key,
        right_key,
    )
    return in_place.unionByName(shuffled)


def left_join_spreading_nulls(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, null keys spread.

    A null key never matches, yet a shuffle sends every such row to the one
    task that owns the null hash.  Left rows with a null key get a salt
    from a hash of the row, every other row salt 0, and the join matches on
    (key, salt): matches are unchanged and the null-key rows pass through
    on many tasks.  Returns the columns of both sides.
    """
    spread = left.withColumn(
        "_lsalt",
        F.when(
            left[left_key].isNull(), F.pmod(F.xxhash64(*[left[c] for c in left.columns]), F.lit(buckets))
        ).otherwise(F.lit(0)).cast("int"),
    )
    keyed = right.withColumn("_rsalt", F.lit(0))
    condition = (spread[left_key] == keyed[right_key]) & (spread["_lsalt"] == keyed["_rsalt"])
    return spread.join(keyed, condition, "left").drop("_lsalt", "_rsalt")
