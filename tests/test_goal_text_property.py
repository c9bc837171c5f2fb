"""The goal-text parser agrees with a plain-Python statement of its rule."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from statboard.functions.columns import to_integer, to_number

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected(text):
    if text is None:
        return None
    stripped = text.strip(" ")
    if not NUMBER.fullmatch(stripped):
        return None
    value = float(stripped)
    return value if math.isfinite(value) else None


pieces = st.sampled_from(["", " ", "  ", "\t", "+", "-", ".", "0", "1", "7", "9", "42", "e", "NaN", "x", "1.5"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=6).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_to_number_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "G string")
    got = [tuple(r) for r in df.select(to_number("G"), to_integer("G", "bigint")).collect()]
    want = [(expected(v), None if expected(v) is None else int(expected(v))) for v in values]
    assert got == want
