"""Leaderboard on random small tables against a plain-Python brute force.

The tables are generated for the test: ids from a small pool (with nulls
and ''), repeated person rows, unknown and null team ids, and goal text
that is sometimes not a number.
"""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from statboard.plans.leaderboard import leaderboard
from statboard.plans.sql import leaderboard_sql
from tests import fixtures as fx

IDS = st.sampled_from([None, "", "a", "b", "c", "d", "e"])
TEAMS = st.sampled_from([None, "T1", "T2", "T3", "t1", "X9"])
NAMES = st.sampled_from([None, "", " Ann", "Bo ", "Cy", "\tDee"])
GOALS = st.sampled_from([None, "", "1", " 2", "3.5", "-1", "NaN", "n/a", "0.5", "10"])
TEAM_NAMES = st.sampled_from([None, "Alpha", "Beta", "beta", "Gamma  "])

persons_rows = st.lists(st.tuples(IDS, IDS, IDS, NAMES, NAMES), max_size=8)
scoring_rows = st.lists(st.tuples(IDS, st.integers(2000, 2003), TEAMS, GOALS), max_size=14)
team_rows = st.lists(st.tuples(TEAMS.filter(lambda t: t is not None), TEAM_NAMES, st.integers(1990, 1995)), max_size=6)
award_rows = st.lists(st.tuples(IDS, st.just("Cup"), st.integers(2000, 2003)), max_size=6)

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def goal(text):
    if text is None or not NUMBER.fullmatch(text.strip(" ")):
        return None
    value = float(text.strip(" "))
    return value if math.isfinite(value) else None


def brute_force(persons, scoring, teams, awards, k=10):
    names = {}
    for tm, name, year in teams:
        candidate = (year, name is not None, name or "")
        if tm not in names or candidate < names[tm][0]:
            names[tm] = (candidate, name)
    people = {}
    for pid, cid, hid, first, last in persons:
        master = next((x for x in (pid, cid, hid) if x is not None), None)
        user = " ".join(p for p in (first, last) if p is not None).strip(" ")
        people.setdefault(master, []).append(user)
    board = []
    for master, users in people.items():
        lines = [row for row in scoring if master is not None and row[0] == master]
        values = [goal(g) for _, _, _, g in lines if goal(g) is not None]
        total = sum(values) * len(users) if values else 0.0
        teams_of = sorted({names[tm][1] for _, _, tm, _ in lines if tm in names and names[tm][1] is not None})
        count = sum(1 for a in awards if master is not None and a[0] == master)
        board.append((master, min(users), count, int(total), teams_of))
    board.sort(key=lambda r: (-r[3], r[0] is None, r[0] or ""))
    return [r[1:] for r in board[:k]]


@settings(max_examples=12, deadline=None)
@given(persons_rows, scoring_rows, team_rows, award_rows)
def test_leaderboard_matches_brute_force(spark, persons, scoring, teams, awards):
    frames = fx.frames(spark, persons=persons, scoring=scoring, teams=teams, awards=awards)
    want = brute_force(persons, scoring, teams, awards)
    got = [tuple(r) for r in leaderboard(*frames).collect()]
    assert got == [tuple(r) for r in want]
    persons_df, scoring_df, teams_df, awards_df = frames
    via_sql = leaderboard_sql(spark, persons_df, scoring_df, teams_df, awards_df)
    assert [tuple(r) for r in via_sql.collect()] == got
