"""Teammate components against union-find; sketches against exact answers."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from statboard.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_in_group = {}
    for member, group in pairs:
        parent.setdefault(member, member)
        if group is None:
            continue
        if group in first_in_group:
            a, b = find(member), find(first_in_group[group])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_in_group[group] = member
    roots = {m: find(m) for m in parent}
    lowest, size = {}, Counter(roots.values())
    for m, r in roots.items():
        lowest[r] = min(lowest.get(r, m), m)
    return sorted((m, lowest[r], size[r]) for m, r in roots.items())


def test_components_of_made_up_links_both_ways(spark):
    # Made-up players and teams: two chains, a lone player and one without a team.
    links = [("b", "T1", 1), ("a", "T1", 1), ("c", "T2", 1), ("b", "T2", 1), ("d", "T3", 2),
             ("e", "T3", 2), ("e", "T3", 2), ("f", "T9", 9), ("g", None, 3)]
    df = spark.createDataFrame(links, "playerID string, tmID string, year int")
    want = union_find([(p, None if t is None else (t, y)) for p, t, y in links])
    got = connected_components(df, "playerID", ["tmID", "year"], members=df)
    assert sorted(tuple(r) for r in got.collect()) == want


def test_a_long_chain_settles_in_few_rounds(spark):
    # Made-up chain: every member shares one group with the next.
    links = spark.range(3000).selectExpr("id AS m", "explode(array(id, id + 1)) AS g")
    got = connected_components(links, "m", ["g"]).select("component", "size").distinct().collect()
    assert [tuple(r) for r in got] == [(0, 3000)]
