"""Revision merges on random small tables against a plain-Python brute force.

Lines and revisions are generated for the test over a tiny key space, so
keys repeat, key parts are null, revision times tie and deletes, updates
and inserts mix.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from statboard.plans.revisions import apply_revisions

LINE_SCHEMA = "playerID string, year int, stint int, tmID string, G string, A int, GP int, loaded_at timestamp"
REVISION_SCHEMA = (
    "revision_id bigint, playerID string, year int, stint int, tmID string, op string, G string, A int, "
    "revised_at timestamp"
)
BASE = dt.datetime(2020, 1, 1)

keys = st.tuples(st.sampled_from([None, "p", "q"]), st.just(2000), st.sampled_from([1, 2]), st.sampled_from([None, "T"]))
lines = st.lists(
    st.tuples(keys, st.sampled_from(["1", "2", None]), st.sampled_from([0, 1, None]), st.integers(0, 3)), max_size=10
)
revisions = st.lists(
    st.tuples(keys, st.sampled_from(["update", "insert", "delete"]), st.sampled_from(["5", "x"]),
              st.sampled_from([7, None]), st.integers(0, 2)),
    max_size=8,
)


def brute_force(line_rows, revision_rows):
    decider = {}
    for rid, (key, op, g, a, t) in enumerate(revision_rows, start=1):
        rank = (t, rid)
        if key not in decider or rank > decider[key][0]:
            decider[key] = (rank, rid, op, g, a)
    out = []
    present = set()
    for key, g, a, gp in line_rows:
        present.add(key)
        d = decider.get(key)
        if d is None:
            out.append((*key, g, a, gp, BASE, None))
        elif d[2] != "delete":
            out.append((*key, d[3], d[4], gp, BASE, d[1]))
    for key, (_, rid, op, g, a) in decider.items():
        if key not in present and op != "delete":
            out.append((*key, g, a, None, None, rid))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None)
@given(lines, revisions)
def test_merge_matches_brute_force(spark, line_rows, revision_rows):
    lines_df = spark.createDataFrame([(*k, g, a, gp, BASE) for k, g, a, gp in line_rows], LINE_SCHEMA)
    revs_df = spark.createDataFrame(
        [(rid, *k, op, None if op == "delete" else g, None if op == "delete" else a,
          BASE + dt.timedelta(days=t))
         for rid, (k, op, g, a, t) in enumerate(revision_rows, start=1)],
        REVISION_SCHEMA,
    )
    want = brute_force(
        line_rows,
        [(k, op, None if op == "delete" else g, None if op == "delete" else a, t) for k, op, g, a, t in revision_rows],
    )
    for max_rows in (200_000, 0):
        got = sorted((tuple(r) for r in apply_revisions(lines_df, revs_df, max_rows=max_rows).collect()), key=str)
        assert got == want
