"""The shuffle paths taken when a side is not proven small give the same rows."""

from __future__ import annotations

import pytest

from statboard.plans.hockey import REVISIONS, SCORING, TEAM_SEASONS, read_source
from statboard.plans.leaderboard import fact_summaries
from statboard.plans.lines import lines_with_team_names
from statboard.operators.joins import lookup
from statboard.plans.leaderboard import label_per_key
from statboard.plans.revisions import apply_revisions


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_revision_merge_without_broadcast(spark, odd):
    lines = read_source(spark, odd, SCORING)
    revisions = read_source(spark, odd, REVISIONS)
    broadcast = apply_revisions(lines, revisions)
    shuffled = apply_revisions(lines, revisions, max_rows=0)
    assert "strategy=broadcast" in broadcast._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" not in shuffled._jdf.queryExecution().optimizedPlan().toString()
    assert _sorted(broadcast) == _sorted(shuffled)


def test_fact_summaries_without_broadcast(spark, odd):
    scoring = read_source(spark, odd, SCORING)
    teams = read_source(spark, odd, TEAM_SEASONS)
    assert _sorted(fact_summaries(scoring, teams)) == _sorted(fact_summaries(scoring, teams, max_rows=0))


def test_team_lookup_without_broadcast(spark, odd):
    scoring = read_source(spark, odd, SCORING).select("playerID", "tmID", "G")
    teams = read_source(spark, odd, TEAM_SEASONS)
    names = label_per_key(teams)
    shuffled = lookup(scoring, names, "tmID", ["name"], max_rows=0)
    assert _sorted(lines_with_team_names(scoring, teams)) == _sorted(shuffled)


def test_salted_left_join_equals_plain_left_join(spark, odd):
    from pyspark.sql import functions as F

    from statboard.operators.joins import salted_left_join
    from statboard.plans.leaderboard import resolve_entities
    from statboard.plans.hockey import PERSONS

    people = resolve_entities(read_source(spark, odd, PERSONS))
    lines = read_source(spark, odd, SCORING).where(F.col("playerID").isNotNull()).select("playerID", "G", "tmID")
    plain = people.join(lines, people["masterId"] == lines["playerID"], "left").select(
        "masterId", "G", "tmID"
    )
    for buckets in (1, 4, 32):
        salted = salted_left_join(people, lines, "masterId", "playerID", buckets=buckets).select(
            "masterId", "G", "tmID"
        )
        assert _sorted(salted) == _sorted(plain)


def test_hot_keys_are_bounded(spark, odd):
    from statboard.operators.joins import hot_keys

    lines = read_source(spark, odd, SCORING)
    hot = [r[0] for r in hot_keys(lines, "playerID", share=20).collect()]
    assert "ostrava00" in hot and len(hot) <= 20


def test_salted_join_with_hot_left_side(spark, odd):
    from pyspark.sql import functions as F

    from statboard.operators.joins import salted_left_join

    lines = read_source(spark, odd, SCORING).select("playerID", "year", "G")
    totals = lines.groupBy(F.col("playerID").alias("_pid")).agg(F.count(F.lit(1)).alias("n"))
    plain = lines.join(totals, lines["playerID"] == totals["_pid"], "left").select("playerID", "year", "G", "n")
    for buckets in (1, 8):
        salted = salted_left_join(lines, totals, "playerID", "_pid", buckets=buckets, hot_side="left")
        assert _sorted(salted.select("playerID", "year", "G", "n")) == _sorted(plain)


def test_left_join_spreading_nulls_equals_plain_left_join(spark, odd):
    from statboard.operators.joins import left_join_spreading_nulls
    from statboard.plans.hockey import AWARDS, PERSONS
    from statboard.plans.leaderboard import occurrence_counts, resolve_entities

    people = resolve_entities(read_source(spark, odd, PERSONS))
    counts = occurrence_counts(read_source(spark, odd, AWARDS))
    plain = people.join(counts, people["masterId"] == counts["playerID"], "left")
    spread = left_join_spreading_nulls(people, counts, "masterId", "playerID")
    assert spread.columns == plain.columns
    assert people.where("masterId IS NULL").count() > 0
    assert _sorted(spread) == _sorted(plain)


def test_sql_route_without_broadcast(spark, odd):
    from statboard.plans.hockey import AWARDS, PERSONS
    from statboard.plans.leaderboard import leaderboard
    from statboard.plans.sql import leaderboard_sql

    persons = read_source(spark, odd, PERSONS)
    scoring = read_source(spark, odd, SCORING)
    teams = read_source(spark, odd, TEAM_SEASONS)
    awards = read_source(spark, odd, AWARDS)
    shuffled = leaderboard_sql(spark, persons, scoring, teams, awards, max_rows=0)
    assert "BROADCAST" not in str(shuffled._jdf.queryExecution().logical())
    assert [tuple(r) for r in shuffled.collect()] == [
        tuple(r) for r in leaderboard(persons, scoring, teams, awards).collect()
    ]


def test_size_proofs_on_made_up_rows(spark):
    from statboard.operators.joins import broadcast_if_bounded, has_at_most, hot_keys

    df = spark.range(100).selectExpr("CAST(id % 7 AS STRING) AS k")
    assert has_at_most(df, 100) and not has_at_most(df, 99)
    small = df.distinct()
    _, proven = broadcast_if_bounded(small, 7, source=df)
    assert proven
    _, proven = broadcast_if_bounded(small, 6, source=df)
    assert not proven
    # 100 rows over keys 0..6 (15 or 14 each), plus 60 copies of one key: only it is hot.
    skewed = df.unionByName(spark.range(60).selectExpr("'hot' AS k"))
    assert [r[0] for r in hot_keys(skewed, "k", share=4).collect()] == ["hot"]


@pytest.mark.parametrize("max_rows", [0, 200_000])
def test_joining_hot_keys_apart_equals_a_plain_left_join(spark, max_rows):
    from statboard.operators.joins import left_join_hot_keys_apart

    people = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3), ("none", 4), (None, 5)], "id string, n int")
    lines = spark.range(3000).selectExpr("if(id < 2990, 'hot', if(id < 2992, 'cold', if(id < 2994, NULL, concat('x', id)))) AS pid", "id AS line")
    got = left_join_hot_keys_apart(people, lines, "id", "pid", max_rows)
    want = people.join(lines, people["id"] == lines["pid"], "left")
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_hot_rows_are_joined_without_a_shuffle(spark):
    from statboard.operators.joins import left_join_hot_keys_apart

    people = spark.createDataFrame([("hot", 1)], "id string, n int")
    lines = spark.range(3000).selectExpr("'hot' AS pid", "id AS line")
    plan = left_join_hot_keys_apart(people, lines, "id", "pid")._jdf.queryExecution().sparkPlan().toString()
    in_place = plan[: plan.index("LeftOuter")]
    assert "BroadcastHashJoin" in in_place and "Inner" in in_place


def test_rows_without_a_key_are_told_apart(spark):
    from pyspark.sql import functions as F

    from statboard.operators.joins import split_by_keys

    df = spark.range(20_000).selectExpr("if(id % 50 = 0, NULL, concat('p', id)) AS player", "id % 7 AS year", "id")
    key = F.struct("player", "year")
    keys = df.where("id % 100 < 2").select(key.alias("key"))
    may_match, others = split_by_keys(df, key, keys)
    assert _sorted(may_match.unionByName(others)) == _sorted(df)
    assert others.join(keys, key == F.col("key"), "left_semi").isEmpty()
    assert others.count() > 17_000
    everything, nothing = split_by_keys(df, key, keys, max_rows=0)
    assert everything.count() == 20_000 and nothing.isEmpty()


def test_rows_without_a_sought_key_are_not_shuffled(spark):
    from statboard.operators.joins import filter_by_keys

    df = spark.range(20_000).selectExpr("if(id % 50 = 0, NULL, id % 9000) AS doc", "id AS text")
    keys = spark.range(0, 9000, 90).selectExpr("id AS doc").checkpoint()
    for among, kind in ((True, "left_semi"), (False, "left_anti")):
        found = filter_by_keys(df, "doc", keys, among, max_rows=10)
        assert _sorted(found) == _sorted(df.join(keys, "doc", kind)) == _sorted(filter_by_keys(df, "doc", keys, among))
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "_bits" in plan and "strategy=broadcast" in plan


def test_revision_merge_shuffles_only_lines_that_may_be_revised(spark, odd):
    lines = read_source(spark, odd, SCORING)
    revisions = read_source(spark, odd, REVISIONS)
    split = apply_revisions(lines, revisions, max_rows=100)
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert "FullOuter" in plan and "LeftSemi" not in plan
    assert _sorted(split) == _sorted(apply_revisions(lines, revisions))
