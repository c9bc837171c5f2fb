"""Jobs whose results no SQL statement gives: against plain Python on small made-up tables."""

from __future__ import annotations

import random

import numpy as np

from statboard.plans.influence import player_influence
from statboard.plans.rosters import PLAYERS_OVER_YEARS_SQL, players_over_years_at
from statboard.plans.same_people import possible_same_person
from tests.oracle import duckdb_rows

PERSONS = "playerID string, coachID string, hofID string, firstName string, lastName string, birthYear int"


def edits(a: str, b: str) -> int:
    """0 for equal texts, 1 for one edit, 2 for more."""
    if len(a) == len(b):
        return min(2, sum(x != y for x, y in zip(a, b, strict=True)))
    a, b = sorted((a, b), key=len)
    return 1 if len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b))) else 2


def test_possible_same_person_matches_all_pairs(spark):
    rng = random.Random(8)
    first, last = ["Al", "Åsa", "Al ", "\tAsa", "E", "", None], ["Berg", "berg", "Bergs", "Brg", "Borg", "X", " ", None]
    rows = [
        (rng.choice([f"p{i}", f"p{i // 2}", "", None]), rng.choice([f"c{i}", None]), None, rng.choice(first), rng.choice(last), rng.choice([1950, 1951, 1952, 1953, None]))
        for i in range(250)
    ]
    rows += rows[:20] + [(f"same{i}", None, None, "John", "Common", 1980) for i in range(30)]
    known = set()
    for player, coach, _, a, b, born in rows:
        a, b = [(part or "").strip(" \t").lower() for part in (a, b)]
        if (player or coach) and a and b and born:
            known.add((player or coach, f"{a} {b}", born))
    want: dict[tuple[str, str], int] = {}
    for i, name, born in known:
        for j, other, other_born in known:
            if i < j and abs(born - other_born) <= 1 and edits(name, other) < 2:
                want[i, j] = min(edits(name, other), want.get((i, j), 2))
    table = spark.createDataFrame(rows, PERSONS)
    got = [tuple(r) for r in possible_same_person(table).collect()]
    assert len(got) == len(want) > 435 and {(a, b): n for a, b, n in got} == want
    assert possible_same_person(table.limit(0)).collect() == []


def test_people_are_matched_without_broadcasts(spark):
    table = spark.createDataFrame([("p1", None, None, "Al", "Berg", 1950), ("p2", None, None, "Al", "Borg", 1951)], PERSONS)
    pairs = possible_same_person(table)
    assert "Broadcast" not in pairs._jdf.queryExecution().sparkPlan().toString()
    assert [tuple(r) for r in pairs.collect()] == [("p1", "p2", 1)]


def exact_influence(rows):
    games = {}
    for player, year, team, played in rows:
        if player is not None and team is not None:
            games[player, (team, year)] = games.get((player, (team, year)), 0) + (played or 0)
    games = {link: n for link, n in games.items() if n > 0}
    nodes = sorted({p for p, _ in games}) + sorted({s for _, s in games})
    place = {node: i for i, node in enumerate(nodes)}
    weight = np.zeros((len(nodes), len(nodes)))
    for (player, season), n in games.items():
        weight[place[player], place[season]] = weight[place[season], place[player]] = n
    passed_on = weight / weight.sum(axis=0)
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed_on, np.full(len(nodes), 0.15 / len(nodes)))
    assert abs(scores.sum() - 1) < 1e-9
    return {node: scores[i] for node, i in place.items() if isinstance(node, str)}


def test_player_influence_solves_the_equations(spark):
    rng = random.Random(9)
    rows = [(f"p{int(rng.paretovariate(0.7)) % 60}", 2000 + rng.randrange(12), rng.choice("ABC"), rng.choice([None, 0, 1, 5, 80])) for _ in range(500)]
    # A chain of players apart from the others, and rows that link nothing.
    rows += [(f"chain{i}", 1950 + i + j, "Z", 1 + 70 * j) for i in range(15) for j in (0, 1)]
    rows += [(None, 2000, "A", 9), ("p1", 2000, None, 9), ("idle", 2000, "A", 0), ("lone", 1900, "A", 1), *rows[:9]]
    table = spark.createDataFrame(rows, "playerID string, year int, tmID string, GP int")
    got, want = {r.playerID: r.score for r in player_influence(table).collect()}, exact_influence(rows)
    assert got.keys() == want.keys() and all(abs(got[p] - want[p]) <= 0.01 * want[p] for p in want)
    assert player_influence(table.limit(0)).collect() == []


def test_players_over_years_are_close(spark, sf001, odd):
    for folder in (sf001, odd):
        want = {(team, year): n for team, year, n in duckdb_rows(folder, PLAYERS_OVER_YEARS_SQL)}
        got = {(r.tmID, r.year): r.players for r in players_over_years_at(spark, folder).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.1 * n for k, n in want.items())


def test_rollup_spreads_over_tasks_as_lines_grow(spark):
    from statboard.plans.rosters import goals_rollup

    lines = spark.range(2000).selectExpr(
        "if(id % 3 = 0, NULL, concat('L', id % 2)) AS lgID", "cast(id % 5 AS int) AS year",
        "if(id % 11 = 0, NULL, concat('T', id % 7)) AS tmID", "if(id % 13 = 0, NULL, id % 90) AS playerID", "'2' AS G",
    )
    spread = goals_rollup(lines, per_task=100)
    assert sorted(spread.collect(), key=str) == sorted(goals_rollup(lines).collect(), key=str)
    assert spread.where("level = 3").first()[3:] == (3, 2000, 90, 4000.0)
    plan = spread._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 2 and plan.count(", 21") >= 2


def test_influence_needs_few_rounds_in_a_long_chain(spark, monkeypatch):
    # Each player links two seasons, with more and more games.
    chain = spark.range(80).selectExpr(
        "concat('p', floor(id / 2)) AS playerID", "'T' AS tmID", "cast(ceil(id / 2) AS int) AS year", "cast(1 + id * id AS int) AS GP"
    )
    frame = type(chain)
    saved, checkpoint = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: saved.append(1) or checkpoint(df, *a))
    assert player_influence(chain).count() == 40
    # Four tables, then one for each round.
    assert len(saved) <= 4 + 15
