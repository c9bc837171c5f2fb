"""Benchmark passages in documents, against a plain scan of small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from statboard.llm.decontamination import find_passages, remove_passages

WORDS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokens(text):
    return [w.translate(LOWER) for w in WORDS.findall(text or "")]


def plain_hits(text, items, window=10):
    """Words inside passages, and the items they come from."""
    words, hit, found = tokens(text), set(), set()
    for item_id, item in items:
        own = tokens(item)
        n = min(window, len(own))
        passages = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in passages:
                hit |= set(range(i, i + n))
                found |= {str(item_id)} if item_id is not None else set()
    return sorted(hit), sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    word = lambda: rng.choice(["Ab", "c", "É1", "é1", "日本", "x9", "Q"]) + str(rng.randrange(6))
    run = lambda n: [word() for _ in range(n)]
    items = [(i, run(n)) for i, n in enumerate([1, 3, 9, 10, 11, 25, 40, 12])]
    docs = [None, "", " .,! ", "\N{GRINNING FACE}"]
    for _ in range(150):
        own, (_, item) = run(rng.randrange(0, 60)), rng.choice(items)
        at, first = rng.randrange(len(own) + 1), rng.randrange(len(item))
        own[at:at] = item[first : first + rng.randrange(1, 16)]
        docs.append(rng.choice(["", "..."]) + rng.choice([" ", ", ", "\n- "]).join(own).upper())
    joined = [(i, "; ".join(words)) for i, words in items] + [(None, "nameless item words"), (98, None), (99, "?!")]
    docs += ["a nameless item words b", docs[9], "x " * 30_000 + " ".join(items[5][1]) + " y" * 30_000]
    return docs, joined


def test_passages_match_a_plain_scan(spark, texts):
    docs, items = texts
    rows = [(i % 140 or None, t) for i, t in enumerate(docs)]  # a few ids are null or repeated
    table = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "7 AS n_words", "8 AS k1", "9 AS hit")
    benchmark = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "1 AS words", "2 AS item")
    got = sorted(
        ((r.document.doc_id or 0, r.document.text or "", r.n_words, r.hit, r.items) for r in find_passages(table, benchmark).collect()),
    )
    assert got == sorted((i or 0, t or "", len(tokens(t)), *plain_hits(t, items)) for i, t in rows)
    assert any(hit for *_, hit, _ in got) and not all(hit for *_, hit, _ in got)
    assert find_passages(table.limit(0), benchmark).collect() == []
    assert all(not r.hit and not r.items for r in find_passages(table, benchmark.limit(0)).collect())


def test_passages_go_and_clean_texts_stay(spark):
    item = "one two three four five six seven eight nine ten eleven"
    own = "Own words - all of them, and some more words to keep this one."
    docs = [(1, own), (2, f"{own} {item.upper()}! {own}"), (3, f"See: {item}"), (4, None), (5, ""), (6, "one two three")]
    table = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("doc_id", "text", "'s' AS document")
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    got = {r.doc_id: (r.text, r.document) for r in remove_passages(table, benchmark).collect()}
    assert got == {1: (own, "s"), 2: (f"{own} {own}", "s"), 4: (None, "s"), 5: ("", "s"), 6: ("one two three", "s")}
