"""Plan properties that keep the jobs cheap at scale."""

from __future__ import annotations

import pytest

from statboard.plans import leaderboard, lines, people, revisions, teams


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_revision_ties_use_no_window(spark, sf001):
    plan = executed(revisions.revision_conflicts_at(spark, sf001))
    assert "Window" not in plan


@pytest.mark.parametrize(
    "job",
    [
        leaderboard.leaderboard_at,
        leaderboard.aggregate_multi_at,
        lines.join_facts_at,
        lines.quarantine_bad_goals_at,
        people.duplicate_person_ids_at,
        teams.award_counts_by_season_at,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = executed(job(spark, sf001))
    for python_step in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_step not in plan


def test_only_sums_per_player_are_shuffled_to_find_unmatched_ids(spark):
    scoring = spark.createDataFrame([("a", "1"), ("a", "x"), ("b", "2"), ("c", None), (None, "9")], "playerID string, G string")
    persons = spark.createDataFrame([("b", "a", None), ("b", None, None), (None, None, None)], "playerID string, coachID string, hofID string")
    unmatched = lines.unmatched_scoring_ids(scoring, persons)
    assert sorted(map(tuple, unmatched.collect())) == [("a", 2, 1.0), ("c", 1, None)]
    plan = unmatched._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate [playerID")
