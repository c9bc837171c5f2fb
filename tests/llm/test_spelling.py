"""Spellings against a comparison of all pairs of small made-up vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter

from statboard.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def edited(rng, word):
    at, letter = rng.randrange(len(word) + 1), rng.choice("abcé")
    return word[:at] + rng.choice(["", letter, letter + word[at : at + 1]]) + word[at + 1 :]


def vocabulary(rng, size, letters):
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(6, 16))) for _ in range(size)}
    return sorted(words | {w for word in words for w in (edited(rng, word), edited(rng, edited(rng, word))) if len(w) >= 6})


def test_near_words_match_all_pairs(spark):
    rng = random.Random(1)
    # Few letters: most grams are shared by many words and are extended.
    for letters, common in (("ab", 3), ("abcé", 8), ("abcdefghijklmnop", 2), ("abcdefghijklmnop", 10**6)):
        words = [*vocabulary(rng, 150, letters), "a" * 300, "a" * 301, "a" * 150 + "b" + "a" * 150]
        table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
        got = [(r.word, r.other) for r in spelling.near_words(table, common).collect()]
        assert len(got) == len(set(got)) and set(got) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark):
    rng = random.Random(2)
    words = vocabulary(rng, 60, "abcdé")
    uses = {w: rng.choice([1, 4, 5, 6, 25, 30, 150, 800]) for w in words}
    uses |= {"chainaa": 5, "chainab": 25, "chainbb": 125, "chainbbb": 625, "short": 900, "tiesxa": 30, "tiesxb": 30, "tiesxc": 6}
    written = [w.upper().replace("É", "é") if rng.random() < 0.2 else w for w, n in uses.items() for _ in range(n)]
    rng.shuffle(written)
    texts = [None, "", "1 2", *(rng.choice([" ", ", ", "7", "\n日"]).join(written[i : i + 300]) for i in range(0, len(written), 300))]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("*", "1 AS word", "2 AS n")

    counts = Counter(w.lower() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(docs).collect()}
    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert got["chainaa"][:2] == ("chainab", "chainbbb") and got["tiesxc"][0] == "tiesxa"
    assert spelling.group_spellings(docs.limit(0)).collect() == []
