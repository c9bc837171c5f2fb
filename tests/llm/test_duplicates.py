"""Deduplication operators against brute force on small made-up corpora."""

from __future__ import annotations

import random

import numpy as np
import pytest

from statboard.llm import line_dedup, shingle_join, span_dedup, vector_dedup


def roots(ids, linked):
    """Smallest id of each id's component, by plain union."""
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def near_copies(rng, groups, copies, words):
    texts = [None, "", "  ", "one", "ONE", "one two"]
    for _ in range(groups):
        base = [str(rng.randrange(10**6)) for _ in range(rng.randrange(1, words))]
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                edited[rng.randrange(len(base))] = str(rng.randrange(10**6))
            texts.append(" ".join(edited))
    return texts


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 256), (5, 80, 4)])
def test_near_duplicate_classes_match_brute_force(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)  # small blocks: families are cut
    monkeypatch.setattr(shingle_join, "MAP_BLOCK", 2 * block)
    texts = near_copies(random.Random(words), 8, 12, 150)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    similar = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS doc", "2 AS hash")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_classes(docs, words=words, percent=percent).collect()}
    want = roots(range(len(texts)), similar)
    assert got == {i: (len(sets[i]), want[i]) for i in want}
    assert shingle_join.near_duplicate_classes(docs.limit(0)).collect() == []


def test_every_level_has_fragments_enough():
    for percent in (70, 80, 90, 100):
        for size in (1, 2, 3, 4, 5, 6, 7, 9, 12, 17, 31, 64, 200, 5000):
            shingles = np.random.default_rng(size).integers(0, 2**63, size).astype(np.uint64)
            assert len(shingle_join.fragment_hashes(shingles, percent))


def test_repeated_runs_of_lines_go_and_first_places_stay(spark):
    rng = random.Random(2)
    texts = [None, "", "\n\n", "a\nb"]
    for _ in range(60):
        lines = [rng.choice("abcdefgh") + str(rng.randrange(3)) for _ in range(rng.randrange(1, 12))]
        if rng.random() < 0.5:
            source = (rng.choice(texts) or "").split("\n")
            lines[3:3] = source[: rng.randrange(3, 12)]
        texts.append("\n".join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 AS doc", "2 AS n_lines_removed")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    seen_short, seen_long = set(), set()  # runs that occurred earlier, of 3 and of 5 lines
    for i, text in enumerate(texts):
        lines = [x for x in (text or "").split("\n") if x.strip()]
        may, must = set(), set()
        for at in range(len(lines)):
            for length, seen, marked in ((3, seen_short, may), (5, seen_long, must)):
                run = tuple(lines[at : at + length])
                if len(run) == length:
                    marked |= set(range(at, at + length)) if run in seen else set()
                    seen.add(run)
        assert len(must) <= got[i].n_lines_removed <= len(may)
        left = [x for x in (got[i].text or "").split("\n") if x.strip()]
        assert len(left) == len(lines) - got[i].n_lines_removed
        if not may:
            assert got[i].text == text
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


def test_a_repeated_long_line_goes_by_itself(spark):
    # Made-up paragraphs: one of many words, and one in a script without spaces.
    long, unspaced = " ".join(f"w{i}" for i in range(line_dedup.LONG_WORDS)), "日本語の文" * (line_dedup.LONG_CHARS // 5)
    almost = long.rpartition(" ")[0]
    texts = [f"{long}\n{almost}", long, f"own\n\n{long}", f"{long}\nshort\n{unspaced}", almost, unspaced, f"short\n{long}\n{long}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [(r.text, r.n_lines_removed) for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert got == [(texts[0], 0), ("", 1), ("own\n", 1), (f"short\n{unspaced}", 1), (almost, 0), ("", 1), ("short", 2)]


def test_passages_are_removed_from_all_but_the_first_place(spark):
    # Made-up sentences of six words each.
    rng = random.Random(4)
    sentence = lambda: " ".join(f"w{rng.randrange(10**5)}" for _ in range(6)) + "."
    passage = " ".join(sentence() for _ in range(9))
    own = [(" ".join(sentence() for _ in range(4)), " ".join(sentence() for _ in range(3))) for _ in range(3)]
    texts = [None, "", *(f"{a} {passage}\n{b}" for a, b in own), passage, "Hi. Hi. Hi."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.text, r.n_removed, r.repeats_of) for r in span_dedup.drop_repeated_passages(docs).collect()}
    assert got[0][0] is None and got[2][:2] == (texts[2], 0) and got[6][0] == texts[6]
    for i in (3, 4):
        assert got[i][0].split() == " ".join(own[i - 2]).split() and got[i][1:] == (9, [2])
    assert got[5] == ("", 9, [2])


def test_near_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE", 40)  # small tiles: lists are cut
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    x = np.vstack([base, base[:40] + 0.1 * rng.normal(size=(40, 16)), base[0] + 0.2 * rng.normal(size=(150, 16)), base[:5]])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0], [1.0, 2.0, 0.0]]
    rows = [*enumerate(x.tolist()), *enumerate(odd, start=len(x))]
    vectors = spark.createDataFrame(rows, "vec_id int, embedding array<double>").selectExpr("*", "1 AS id", "2 AS list")
    got = {r.vec_id: r for r in vector_dedup.link_vectors(vectors).collect()}
    want = roots(range(len(rows)), zip(*(side.tolist() for side in np.nonzero(near)), strict=True))
    found = sum(got[i].n_links for i in got)
    assert 0.95 * near.sum() <= found <= near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(x), len(rows)))
    assert np.mean([got[i].component_id == want[i] for i in want]) > 0.95
    assert vector_dedup.link_vectors(vectors.limit(0)).collect() == []


def test_vectors_of_every_length_and_size_link(spark):
    rows = [[1.0, 2.0], [1.0, 2.1], [1e200, 2e200], [5e-324, 1e-323], [1e-200, -1e-200], [3.0], [-4.0], [7.0], *([float(i), 1.0, 0.0] for i in range(-3, 0))]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id int, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.link_vectors(vectors).collect()}
    assert got == {0: (3, 0), 1: (3, 0), 2: (3, 0), 3: (3, 0), 4: (0, 4), 5: (1, 5), 6: (0, 6), 7: (1, 5), 8: (1, 8), 9: (2, 8), 10: (1, 8)}


def test_repeated_sentences_match_brute_force(spark):
    # Made-up sentences of one to thirty words, many of them repeated.
    rng = random.Random(6)
    known = [" ".join(f"w{rng.randrange(10**4)}" for _ in range(rng.choice([1, 2, 3, 6, 15, 30, 45]))) + "." for _ in range(40)]
    texts = []
    for _ in range(80):
        at = rng.randrange(len(known))
        texts.append([*known[at : at + rng.randrange(1, 9)], *rng.sample(known, 3)])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string").selectExpr("*", "1 AS doc", "2 AS run")
    got = {r.doc_id: (r.n_removed, r.text) for r in span_dedup.drop_repeated_passages(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        gone = set()
        lengths = [len(s.split()) for s in text]
        for a in range(len(text)):
            # Three sentences, one long one, and the shortest run of two or more with enough words.
            enough = [b for b in range(a + 2, len(text) + 1) if sum(lengths[a:b]) >= span_dedup.RUN_WORDS][:1]
            three = [a + 3] if a + 3 <= len(text) and sum(lengths[a : a + 3]) >= span_dedup.WINDOW_WORDS else []
            for b in {*enough, *three, *([a + 1] if lengths[a] >= span_dedup.LONG_SENTENCE else [])}:
                run = tuple(text[a:b])
                gone |= set(range(a, b)) if run in seen else set()
                seen.add(run)
        assert got[i] == (len(gone), got[i][1]), i
        assert got[i][1].split() == " ".join(s for k, s in enumerate(text) if k not in gone).split()
    assert span_dedup.drop_repeated_passages(docs.limit(0)).collect() == []
