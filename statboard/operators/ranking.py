"""Sorting, top-k and per-group top-k with repeatable tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(by: str, tie_break: Sequence[str] = ()) -> list[Column]:
    """``by`` descending, then each tie-break ascending with nulls last."""
    return [F.col(by).desc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tie_break]


def sort_ranked(df: DataFrame, by: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Every row, ordered by ``by`` descending then the tie-breaks.

    A global sort: Spark range-partitions on the sort key, so the order
    holds across partitions and under any input partitioning.
    """
    return df.orderBy(*ranking_order(by, tie_break))


def top_k(df: DataFrame, by: str, k: int, tie_break: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows of :func:`sort_ranked`.

    Sort and limit together plan as a take-ordered step: each task keeps
    its own ``k`` best rows and only those reach the final merge.
    """
    return df.orderBy(*ranking_order(by, tie_break)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    by: str,
    k: int,
    tie_break: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` best rows of every group, ranked 1, 2, 3 without gaps.

    ``row_number`` with a filter on it lets Spark insert a partial
    group limit before the shuffle, so each task ships at most ``k`` rows
    per group.
    """
    window = Window.partitionBy(*group).orderBy(*ranking_order(by, tie_break))
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
