"""Career reports on small made-up stat lines, and against plain Python."""

from __future__ import annotations

from collections import defaultdict

from statboard.plans import careers
from statboard.plans.hockey import SCORING, SCORING_TYPES, read_source
from statboard.sources.scratch import shared_folder

PERSON = "playerID string, coachID string, hofID string"


def stat_lines(spark, rows):
    """Made-up lines of (playerID, year, tmID, G); the other columns are null."""
    lines = spark.createDataFrame(rows, "playerID string, year int, tmID string, G string")
    given = lines.columns
    return lines.selectExpr(*[c if c in given else f"CAST(NULL AS {t}) AS {c}" for c, t in SCORING_TYPES.items()])


def shortest_paths(rows, start):
    """Links from ``start`` to every player, by a plain breadth-first search."""
    members, joined = defaultdict(set), defaultdict(set)
    for player, team in rows:
        members[team].add(player)
        joined[player].add(team)
    found, frontier = {start: 0}, [start]
    while frontier:
        near = {p for f in frontier for team in joined[f] for p in members[team]} - found.keys()
        found |= {p: found[frontier[0]] + 1 for p in near}
        frontier = list(near)
    return found


def distances(spark, lines):
    found = careers.links_to_top_scorer(lines, shared_folder(spark, "links-test"))
    return {r.playerID: r.links for r in found.collect()}


def test_links_equal_a_breadth_first_search(spark, odd):
    lines = read_source(spark, odd, SCORING)
    found = distances(spark, lines)
    start = next(p for p, links in found.items() if links == 0)
    rows = lines.where("playerID IS NOT NULL AND tmID IS NOT NULL").select("playerID", "tmID", "year").collect()
    expected = shortest_paths([(r.playerID, (r.tmID, r.year)) for r in rows], start)
    assert len(found) == lines.where("playerID IS NOT NULL").select("playerID").distinct().count()
    assert {p: n for p, n in found.items() if n is not None} == expected


def test_links_along_a_chain_and_without_a_path(spark):
    chain = [(f"p{i}", 2000 + i + j, "AAA", "9" if i == 0 else "1") for i in range(7) for j in (0, 1)]
    lines = stat_lines(spark, [*chain, ("alone", 2000, None, "1"), ("other", 2000, "BBB", None), (None, 2000, "BBB", "99")])
    assert distances(spark, lines) == {f"p{i}": i for i in range(7)} | {"alone": None, "other": None}
    assert distances(spark, lines.limit(0)) == {}


def test_repaired_ids_stay_when_repaired_again(spark):
    persons = spark.createDataFrame(
        [("ann", "annc", None), ("ann", "annc", None), ("", "bobc", "bobh"), ("cyd", "bobc", "shared"), ("ada", None, "shared"), (None, None, "")],
        PERSON,
    )
    ids = ["ann", "annc", "bobc", "bobh", "shared", "nobody", "", None, "annc"]
    lines = stat_lines(spark, [(i, 2000, "AAA", "1") for i in ids])
    repaired = careers.repair_player_ids(lines, persons)
    # "bobc" is the main id of one person, so it stays although another one carries it too.
    expected = {"annc": "ann", "bobh": "bobc", "shared": "ada"}
    got = [(r.filed_as, r.playerID) for r in repaired.collect()]
    assert sorted(got, key=str) == sorted([(i, expected.get(i, i)) for i in ids], key=str)
    again = careers.repair_player_ids(repaired, persons)
    assert again.where("NOT (playerID <=> filed_as)").count() == 0 and again.count() == len(ids)


def test_reports_on_empty_tables(spark, odd):
    lines = read_source(spark, odd, SCORING).limit(0)
    assert careers.leaderboard_history(lines).collect() == []
    assert careers.era_adjusted_goals(lines).collect() == []


def test_a_season_without_goals_or_games_adds_nothing(spark):
    lines = stat_lines(spark, [("ann", 2000, "AAA", "4"), ("ann", 2001, "AAA", "0"), ("ann", 2002, "AAA", "3")])
    games = lines.selectExpr("* EXCEPT (GP)", "CASE year WHEN 2002 THEN NULL ELSE 2 END AS GP")
    # All seasons: 7 goals in 4 games; the season of 2000: 4 goals in 2 games.
    assert [tuple(r) for r in careers.era_adjusted_goals(games).collect()] == [("ann", 7.0, 4 * (7 / 4) / (4 / 2))]
