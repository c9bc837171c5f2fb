"""The season release: reruns, the folders it writes, and tables without rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from statboard.plans import life_stories, releases
from statboard.plans.hockey import AWARDS, PERSONS, REVISIONS, SCORING, read_source
from statboard.sources.scratch import shared_folder


def test_a_rerun_replaces_the_release(spark, odd):
    scoring, revisions = read_source(spark, odd, SCORING), read_source(spark, odd, REVISIONS)
    path = shared_folder(spark, "release-test")
    accounts = [
        sorted(map(tuple, releases.account_by_season(releases.release_seasons(scoring, revisions, path)).collect())) for _ in range(2)
    ]
    assert accounts[0] == accounts[1] and accounts[0]
    for _, received, repeated, deleted, _, added, set_aside, published, _ in accounts[0]:
        assert received + added == repeated + deleted + set_aside + published
    assert sum(a[1] for a in accounts[0]) == scoring.count()
    waiting = spark.read.parquet(os.path.join(path, "outcome=set_aside"))
    assert waiting.count() == sum(a[6] for a in accounts[0]) == waiting.where("reason IS NOT NULL AND goals IS NULL").count()
    # Fewer lines the next time: seasons that are gone leave nothing behind.
    latest = scoring.agg(F.max("year")).first()[0]
    again = releases.release_seasons(scoring.where(F.col("year") == latest), revisions.limit(0), path)
    assert [r.year for r in again.select("year").distinct().collect()] == [latest]


def test_lines_that_no_revision_names_stay_out_of_the_join(spark, odd):
    settled = releases.settle_lines(read_source(spark, odd, SCORING), read_source(spark, odd, REVISIONS))
    plan = settled._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan[: plan.index("FullOuter")]


def test_tables_without_rows_give_none(spark, odd):
    persons, scoring, awards, revisions = (read_source(spark, odd, t).limit(0) for t in (PERSONS, SCORING, AWARDS, REVISIONS))
    path = shared_folder(spark, "release-test")
    assert releases.account_by_season(releases.release_seasons(scoring, revisions, path)).collect() == []
    assert life_stories.unified_careers(persons, scoring, awards).collect() == []
    assert life_stories.aging_curve(persons, scoring).collect() == []


def test_ids_link_people_through_further_rows(spark):
    rows = [("p2", "c1", None), (None, "c1", "h1"), ("p1", "", "h1"), ("p1", "", "h1"), (None, None, None), ("", "", ""), ("p3", "", None), (None, "p3", "a0")]
    persons = spark.createDataFrame(rows, "playerID string, coachID string, hofID string")
    lines = spark.createDataFrame([("p1", "2"), ("h1", "1.5"), ("p3", "x"), (None, "9"), ("", "9")], "playerID string, G string")
    awards = spark.createDataFrame([("c1",), ("c1",), ("zz",)], "playerID string")
    got = sorted(map(tuple, life_stories.unified_careers(persons, lines, awards).collect()))
    assert got == [("p1", ["c1", "h1", "p1", "p2"], 4, 2, 2, 3), ("p3", ["a0", "p3"], 2, 0, 1, 0)]
