"""The leaderboard's stages and edge cases on small hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from statboard.operators.tables import count_by_key
from statboard.plans.hockey import HOCKEY
from statboard.plans.leaderboard import career_totals, label_per_key, leaderboard, resolve_entities
from statboard.plans.lines import lines_with_team_names
from statboard.plans.sql import leaderboard_sql
from tests import fixtures as fx


def rows(df):
    return [tuple(r) for r in df.collect()]


def board(spark, **kw):
    persons, scoring, teams, awards = fx.frames(spark, **{k: v for k, v in kw.items() if k in (
        "persons", "teams", "scoring", "awards")})
    options = {k: v for k, v in kw.items() if k not in ("persons", "teams", "scoring", "awards")}
    return leaderboard(persons, scoring, teams, awards, **options)


def test_stage_award_counts(spark):
    _, _, _, awards = fx.frames(spark)
    got = dict(rows(count_by_key(awards, "playerID", "Awards")))
    assert got == {"hallbe01": 1, "nobody00": 1, "quisol1c": 2, "sandri02": 1}


def test_stage_team_names(spark):
    _, _, teams, _ = fx.frames(spark)
    assert dict(rows(label_per_key(teams, HOCKEY))) == {"LUM": "Lumen", "NOR": "Northgate Owls", "PIK": "Pike Harbor"}


def test_stage_people(spark):
    persons, _, _, _ = fx.frames(spark)
    names = dict(rows(resolve_entities(persons)))
    assert names.pop("quisol1c") == "Olav Quist" and names.pop("zemami1h") == "Mirka de Zema"
    assert names == {"hallbe01": "Berit Halloran", "sandri02": "Sandoval", "idlepa01": "Pax Idle"}


def test_stage_lines_with_team_names(spark):
    _, scoring, teams, _ = fx.frames(spark)
    got = rows(lines_with_team_names(scoring, teams).select("playerID", "G", "name"))
    assert len(got) == len(fx.SCORING)
    assert [g for p, g, n in sorted(got) if n == "Northgate Owls"] == ["0", "11", "5"]


def test_board_in_rank_order(spark):
    df = board(spark)
    assert df.columns == ["Name", "Awards", "Goals", "Teams"]
    assert df.schema.simpleString() == "struct<Name:string,Awards:bigint,Goals:int,Teams:array<string>>"
    assert rows(df) == [tuple(r) for r in fx.BOARD]


def test_sql_route_equals_dataframe_route(spark):
    persons, scoring, teams, awards = fx.frames(spark)
    assert rows(leaderboard_sql(spark, persons, scoring, teams, awards)) == [tuple(r) for r in fx.BOARD]


def test_people_without_id_form_one_group(spark):
    persons = fx.PERSONS + [(None, None, None, "Zed", "Two"), (None, None, None, "Ann", "One")]
    got = rows(board(spark, persons=persons))
    assert ("Ann One", 0, 0, []) in got
    assert len(got) == len(fx.BOARD) + 1
    assert ("Ann One", 0, 0, []) not in rows(board(spark, persons=persons, identified_only=True))


def test_empty_player_id_is_a_value(spark):
    persons = fx.PERSONS + [("", "coach9", None, "Empty", "Id")]
    persons_df, scoring, teams, awards = fx.frames(spark, persons=persons)
    totals = career_totals(persons_df, scoring, teams, awards)
    assert ("", "Empty Id", 0, 0, []) in rows(totals)


def test_person_without_lines(spark):
    persons = fx.PERSONS + [("player9", None, None, "No", "Lines")]
    assert ("No Lines", 0, 0, []) in rows(board(spark, persons=persons))


def test_unknown_team_counts_goals_but_adds_no_name(spark):
    scoring = fx.SCORING + [("quisol1c", 1989, "XXX", "4")]
    assert ("Olav Quist", 2, 13, ["Pike Harbor"]) in rows(board(spark, scoring=scoring))


def test_goal_text_that_is_not_a_number_is_skipped(spark):
    scoring = fx.SCORING + [("idlepa01", 1990, "LUM", g) for g in ("1.5", "1.9", "abc", "NaN", "3\n", None)]
    assert ("Pax Idle", 0, 3, ["Lumen"]) in rows(board(spark, scoring=scoring))


def test_fractions_add_up_exactly_by_both_routes(spark):
    scoring = [("idlepa01", 1990, "LUM", "0.1")] * 10
    persons, scoring_df, teams, awards = fx.frames(spark, scoring=scoring)
    for route in (leaderboard(persons, scoring_df, teams, awards), leaderboard_sql(spark, persons, scoring_df, teams, awards)):
        assert ("Pax Idle", 0, 1, ["Lumen"]) in rows(route)


def test_total_beyond_int_is_exact_as_bigint_and_an_error_as_int(spark):
    scoring = fx.SCORING + [("sandri02", 1992, "PIK", "3000000000")]
    persons, scoring_df, teams, awards = fx.frames(spark, scoring=scoring)
    totals = {r.masterId: r.Goals for r in career_totals(persons, scoring_df, teams, awards).collect()}
    assert totals["sandri02"] == 3_000_000_002
    with pytest.raises(Exception, match="out of int range"):
        leaderboard(persons, scoring_df, teams, awards).collect()


def test_tab_in_name_stays(spark):
    persons = fx.PERSONS + [("player8", None, None, "\tTabbed", "Name")]
    persons_df, _, _, _ = fx.frames(spark, persons=persons)
    assert ("player8", "\tTabbed Name") in rows(resolve_entities(persons_df))


def test_null_team_ids_never_match(spark):
    teams = fx.TEAMS + [(None, "Ghost Team", 1990)]
    scoring = fx.SCORING + [("sandri02", 1992, None, "3")]
    assert ("Sandoval", 1, 5, ["Pike Harbor"]) in rows(board(spark, teams=teams, scoring=scoring))


def test_team_name_from_lowest_year(spark):
    teams = fx.TEAMS + [("PIK", "Zed", 1987)]
    assert ("Olav Quist", 2, 9, ["Zed"]) in rows(board(spark, teams=teams))


def test_ties_go_to_lower_ids_under_any_partitioning(spark):
    persons = [(f"p{i:02d}", None, None, f"Tied{i:02d}", None) for i in range(12)]
    scoring = [(f"p{i:02d}", 2000, "LUM", "7") for i in range(12)]
    expected = [(f"Tied{i:02d}", 0, 7, ["Lumen"]) for i in range(10)]
    persons_df, scoring_df, teams, awards = fx.frames(spark, persons=persons, scoring=scoring)
    for parts in (1, 3, 7):
        got = leaderboard(persons_df.repartition(parts), scoring_df.repartition(parts), teams, awards)
        assert rows(got) == expected


def test_repeated_person_rows_multiply_goals_unless_deduplicated(spark):
    persons = fx.PERSONS + [fx.PERSONS[0]]
    got = {r[0]: r for r in rows(board(spark, persons=persons))}
    assert got["Berit Halloran"][1:3] == (1, 34)
    deduped = {r[1]: r for r in rows(board(spark, persons=persons, dedupe_people=True, keep_id=True))}
    assert deduped["Berit Halloran"][2:4] == (1, 17)


def test_lines_under_a_lower_priority_id_are_lost(spark):
    scoring = fx.SCORING + [("idlepa1c", 1992, "LUM", "9")]
    assert rows(board(spark, scoring=scoring)) == [tuple(r) for r in fx.BOARD]


def test_empty_inputs_give_no_rows_and_the_same_schema(spark):
    df = board(spark, persons=[], teams=[], scoring=[], awards=[])
    assert df.collect() == []
    assert df.schema == board(spark).schema


def test_plan_takes_ordered_rows_and_stays_in_the_jvm(spark):
    plan = board(spark)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_parquet_scan(spark, sf001):
    from statboard.plans.leaderboard import leaderboard_at

    text = leaderboard_at(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(playerID)]" in text
    assert "ReadSchema: struct<playerID:string,tmID:string,G:string>" in text


def test_nan_and_infinity_text_are_not_numbers(spark):
    from statboard.functions.columns import to_integer, to_number

    values = ["3", " 4", "1.5", "3.0", "-1.5", "+2", ".5", "NaN", "Infinity", "-", "", "abc", "1e5", None, "\t4", "3\n"]
    df = spark.createDataFrame([(v,) for v in values], "G string")
    got = [tuple(r) for r in df.select(to_number("G"), to_integer("G")).collect()]
    assert got == [
        (3.0, 3), (4.0, 4), (1.5, 1), (3.0, 3), (-1.5, -1), (2.0, 2), (0.5, 0),
        (None, None), (None, None), (None, None), (None, None), (None, None), (None, None),
        (None, None), (None, None), (None, None),
    ]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("2147483648",)], "G string").select(to_integer("G")).collect()
    long_texts = spark.createDataFrame([("1" * 400,), ("0" * 350 + "1.5",)], "G string")
    assert [r[0] for r in long_texts.select(to_number("G")).collect()] == [None, 1.5]


def test_array_to_text_skips_nulls_and_never_gives_null(spark):
    from statboard.functions.columns import array_to_text

    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "t array<string>")
    assert [r[0] for r in df.select(array_to_text("t")).collect()] == ["a, b", "", ""]


def test_display_name_strips_spaces_only(spark):
    from statboard.functions.columns import display_name

    df = spark.createDataFrame([("  A", "B  "), (None, None), ("\tC", None)], "f string, l string")
    assert [r[0] for r in df.select(display_name("f", "l")).collect()] == ["A B", "", "\tC"]
    assert df.select(F.lit(1)).count() == 3


VARIANTS = {
    "no_id_people": {"persons": fx.PERSONS + [(None, None, None, "Zed", "Two"), (None, None, None, "Ann", "One")]},
    "empty_id": {"persons": fx.PERSONS + [("", "coach9", None, "Empty", "Id")]},
    "unknown_team": {"scoring": fx.SCORING + [("quisol1c", 1989, "XXX", "4")]},
    "bad_goal_text": {"scoring": fx.SCORING + [("idlepa01", 1990, "LUM", g) for g in ("1.5", "abc", "NaN", None, " 4", "3\n")]},
    "null_team_ids": {"teams": fx.TEAMS + [(None, "Ghost", 1990)], "scoring": fx.SCORING + [("sandri02", 1992, None, "3")]},
    "renamed_team": {"teams": fx.TEAMS + [("PIK", "Zed", 1987), ("LUM", None, 1980)]},
    "repeated_person": {"persons": fx.PERSONS + [fx.PERSONS[0], fx.PERSONS[3]]},
    "ties": {
        "persons": [(f"p{i:02d}", None, None, f"Tied{i:02d}", None) for i in range(12)],
        "scoring": [(f"p{i:02d}", 2000, "LUM", "7") for i in range(12)],
    },
    "empty": {"persons": [], "teams": [], "scoring": [], "awards": []},
}


@pytest.mark.parametrize("variant", sorted(VARIANTS))
def test_sql_route_equals_dataframe_route_on_every_variant(spark, variant):
    persons, scoring, teams, awards = fx.frames(spark, **VARIANTS[variant])
    dataframe_route = leaderboard(persons, scoring, teams, awards)
    sql_route = leaderboard_sql(spark, persons, scoring, teams, awards)
    assert sql_route.schema == dataframe_route.schema
    assert rows(sql_route) == rows(dataframe_route)


def test_team_name_without_an_order_is_the_lowest_name(spark):
    from statboard.plans.hockey import LeaderboardSpec

    teams = fx.TEAMS + [("PIK", "Zed", 1987)]
    _, _, teams_df, _ = fx.frames(spark, teams=teams)
    unordered = label_per_key(teams_df, LeaderboardSpec(dim_order=None))
    assert dict(rows(unordered))["PIK"] == "Pike Harbor"
    assert dict(rows(label_per_key(teams_df, HOCKEY)))["PIK"] == "Zed"


def test_set_by_key_gives_sorted_distinct_values(spark):
    from statboard.operators.tables import set_by_key

    df = spark.createDataFrame(
        [("a", "y"), ("a", "x"), ("a", "y"), ("a", None), ("b", None), (None, "z")], "k string, v string"
    )
    got = dict(rows(set_by_key(df, "k", "v")))
    assert got == {"a": ["x", "y"], "b": [], None: ["z"]}
