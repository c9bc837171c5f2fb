"""Streaming jobs on small made-up stat lines landing in two rounds.

Each job runs over the first round's files, stops, and resumes on the same
checkpoint after the second round lands; its result must equal the batch
answer over all rows.
"""

from __future__ import annotations

import datetime as dt
from statboard.sources.scratch import shared_folder
from statboard.streaming import  revisions

LINE_SCHEMA = "playerID string, year int, stint int, tmID string, G string, A int, GP int, loaded_at timestamp"


def _lines(spark):
    t = dt.datetime(2001, 1, 1)
    # Made-up stat lines: repeats, bad goal text, a null player and a null team.
    rows = [
        ("p1", 2000, 1, "NOR", "2", 1, 10, t), ("p1", 2000, 1, "NOR", "2", 1, 10, t),
        ("p1", 2001, 1, "PIK", "1.5", 0, 5, t), ("p2", 2000, 1, "LUM", "n/a", 3, 8, t),
        ("p2", 2001, 2, None, "4", None, None, t), (None, 2000, 1, "NOR", "9", 2, 1, t),
        ("p3", 2002, 1, "LUM", " 7", 1, 3, t), ("p1", 2000, 1, "NOR", "2", 1, 10, t),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_lines_are_written_to_their_buckets_without_a_sort(spark):
    folder = shared_folder(spark, "buckets")
    spark.sql(f"CREATE TABLE unsorted_lines (n BIGINT, b BIGINT) USING parquet PARTITIONED BY (b) LOCATION '{folder}'")
    explain = "EXPLAIN INSERT INTO unsorted_lines SELECT id, id % 4 FROM range(100)"
    try:
        assert "Sort" in spark.sql(explain).first()[0]
        with revisions.unsorted_writes(spark, 4):
            assert "Sort" not in spark.sql(explain).first()[0]
        assert "Sort" in spark.sql(explain).first()[0]
    finally:
        spark.sql("DROP TABLE unsorted_lines")
