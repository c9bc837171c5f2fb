"""Similar careers against a comparison of all pairs, however far the search widens."""

from __future__ import annotations

import random

import pytest

from statboard.plans.similar_careers import similar_careers


def all_pairs(careers: dict[str, tuple[int, int, int]]) -> set:
    found = set()
    for player, own in careers.items():
        others = sorted((sum(abs(x - y) for x, y in zip(own, totals, strict=True)), p) for p, totals in careers.items() if p != player)
        found |= {(player, i + 1, p, d) for i, (d, p) in enumerate(others[:5])}
    return found


@pytest.mark.parametrize("few", [5, 100])
def test_equals_all_pairs(spark, few):
    rng = random.Random(few)
    # Many players at one point, a dense group, a sparse one, totals below zero, and one player far away.
    careers = {f"p{i:03}": (0, 0, 0) for i in range(40)}
    careers |= {f"q{i:03}": tuple(rng.randrange(8) for _ in range(3)) for i in range(120)}
    careers |= {f"Q{i:03}": tuple(rng.randrange(-300, 300) for _ in range(3)) for i in range(60)} | {"é": (90_000, 5, 7)}
    rows = [(p, g, f" {s}.5 " if s >= 0 else str(s), a) for p, (g, s, a) in careers.items()]
    rows += [(None, 5, "5", 5), ("p001", None, "n/a", None), ("p002", 0, None, 0)]
    scoring = spark.createDataFrame(rows, "playerID string, GP int, G string, A int").repartition(3)
    found = similar_careers(scoring, few).collect()
    assert len(found) == 5 * len(careers) and {tuple(r) for r in found} == all_pairs(careers)


@pytest.mark.parametrize("players", [0, 1, 4])
def test_fewer_than_five_others_are_all_listed(spark, players):
    rows = [(f"p{i}", i, "1", 0) for i in range(players)]
    scoring = spark.createDataFrame(rows, "playerID string, GP int, G string, A int")
    assert {tuple(r) for r in similar_careers(scoring).collect()} == all_pairs({p: (g, 1, 0) for p, g, _, _ in rows})
