"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("persons", "team_seasons", "scoring", "awards_players", "scoring_revisions")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def assert_same(df: DataFrame, folder: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = [tuple(normalize(v) for v in r) for r in duckdb_rows(folder, sql)]
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"


GOAL_VALUE_SQL_FOR_TESTS = (
    "CASE WHEN regexp_full_match(trim(G, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
    "THEN CAST(trim(G, ' ') AS DOUBLE) END"
)
