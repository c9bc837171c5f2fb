"""Grouping operators.

Every aggregate here is one of Spark's built-ins, so the physical plan
aggregates partially on the map side before the shuffle: a key that holds a
third of all rows still sends one partial row per map task, not its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_key(df: DataFrame, keys: Keys, alias: str = "count") -> DataFrame:
    """Rows per key; repeated rows count and a null key forms one group."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(alias))


def one_per_key(
    df: DataFrame,
    keys: Keys,
    value: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep one ``value`` per key, chosen repeatably.

    The value of the row with the lowest ``order_by`` wins, ties going to
    the lowest value; nulls come first in both orders.  Without
    ``order_by`` the lowest value wins.  The choice never depends on row
    order or partitioning.
    """
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(value).alias("_v")]
    # Struct comparison is field by field with nulls first, so min() picks
    # exactly the row the ordering above describes.
    return df.groupBy(*_keys(keys)).agg(F.min(F.struct(*fields)).getField("_v").alias(value))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; null is a value."""
    return df.select(*cols).distinct()


def sum_by_key(df: DataFrame, keys: Keys, value: Column | str, alias: str = "total") -> DataFrame:
    """Sum of the non-null values per key; null when a key has none."""
    return df.groupBy(*_keys(keys)).agg(F.sum(value).alias(alias))


def set_by_key(df: DataFrame, keys: Keys, value: str, alias: str | None = None) -> DataFrame:
    """The sorted distinct non-null values per key, as an array."""
    return df.groupBy(*_keys(keys)).agg(F.array_sort(F.collect_set(value)).alias(alias or value))


def first_by_key(df: DataFrame, keys: Keys, value: str, alias: str | None = None) -> DataFrame:
    """One value per key, chosen repeatably: the lowest in code point order."""
    return df.groupBy(*_keys(keys)).agg(F.min(value).alias(alias or value))


def summarize(df: DataFrame, keys: Keys, aggregates: Mapping[str, Column]) -> DataFrame:
    """Several aggregates in one grouping pass; null key parts group together."""
    return df.groupBy(*_keys(keys)).agg(*[expr.alias(name) for name, expr in aggregates.items()])
