"""Mixing and packing on made-up documents, and the whole pipeline."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from statboard.llm import mixing, packing


def corpus(spark, n=900):
    rng = random.Random(7)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)) + f" d{i}", rng.choice(["a", "a", "a", "b", "c", "d", None])) for i in range(n)]
    rows += [(n, None, "a"), (n + 1, "", "b"), (n + 2, "x " * 5000, "c"), (n + 3, rows[0][1], rows[0][2])]
    return spark.createDataFrame(rows, "doc_id int, text string, source string").selectExpr("*", "1 AS size", "2 AS bin")


def test_targets_share_out_what_small_sources_lack():
    assert mixing.source_targets({"a": 10, "b": 1000, None: 990}) == {"a": 30.0, "b": 1970 * 2 / 3, None: 1970 / 3}
    assert mixing.source_targets({"a": 0}) == {"a": 0.0} and mixing.source_targets({}) == {}


def test_quotas_of_shards_add_up():
    quotas = np.array([500, 3, 0, 77])
    split = mixing.split_quotas(quotas, 7, np.random.default_rng(1))
    assert split.shape == (7, 4) and (split.sum(axis=0) == quotas).all()
    assert split.sum(axis=1).max() - split.sum(axis=1).min() <= 7


def test_nearest_sum_matches_all_subsets():
    rng = random.Random(11)
    for _ in range(200):
        sizes = [rng.choice([0, 1, rng.randrange(60)]) for _ in range(rng.randrange(8))]
        wanted = rng.random() * 1.2 * sum(sizes)
        chosen = mixing.nearest_sum(sizes, wanted)
        sums = [sum(s for i, s in enumerate(sizes) if subset >> i & 1) for subset in range(2 ** len(sizes))]
        assert len(set(chosen)) == len(chosen)
        assert abs(sum(sizes[i] for i in chosen) - wanted) == min(abs(s - wanted) for s in sums)


def test_targets_are_met_when_blocks_hold_many_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 4)  # blocks are divided several times
    planned = mixing.plan_mix(corpus(spark), shard_words=5000).collect()
    for source in "abcd":
        taken = sum(r.mix_size * len(r.mix_draws) for r in planned if r.source == source)
        target = next(r.mix_target for r in planned if r.source == source)
        assert abs(taken - target) <= 0.01 * target
    shards = [s for r in planned for s in r.mix_draws]
    assert len(set(shards)) >= mixing.FEWEST_SHARDS


def test_rows_that_repeat_an_id_are_mixed_too(spark):
    docs = spark.range(1500).selectExpr("if(id < 900, null, id) AS doc_id", "'two words' AS text", "if(id % 3 = 0, 'a', 'b') AS source")
    planned = mixing.plan_mix(docs).collect()
    assert len(planned) == 1500 and all(r.mix_size == 2 and len(r.mix_draws) <= 3 for r in planned)


def test_mixed_documents_keep_columns_of_any_name(spark):
    names = ["mix_size", "mix_draws", "document", "id", "shard", "order", "pass", "_source", "_path"]
    docs = corpus(spark, 40).selectExpr("*", *[f"doc_id AS {c}" for c in names])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert all(r[c] == r.doc_id for r in mixed.collect() for c in names)


def test_each_source_comes_near_its_target(spark):
    docs = corpus(spark)
    planned = mixing.plan_mix(docs, shard_words=5000)
    rows = planned.collect()
    taken, targets = defaultdict(int), {}
    for r in rows:
        assert len(r.mix_draws) <= 3 and r.mix_size == len((r.text or "").split())
        taken[r.source] += r.mix_size * len(r.mix_draws)
        targets[r.source] = r.mix_target
    assert len(rows) == docs.count()
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] for s in targets)
    assert sorted(map(str, mixing.plan_mix(docs.repartition(5), shard_words=5000).collect())) == sorted(map(str, rows))
    mixed = mixing.mixed_documents(docs, shard_words=5000)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.mix_draws) for r in rows)
    assert mixing.mixed_documents(docs.limit(0)).collect() == []


def test_packing_keeps_every_word_and_every_constraint(spark):
    docs = corpus(spark)
    packed = packing.pack_documents(docs, capacity=200, group_chars=20_000).collect()
    texts, bins = defaultdict(list), defaultdict(list)
    for r in packed:
        texts[r.doc_id].append((r.first_word, r.text))
        bins[r.bin_id].append(r)
        assert r.n_words == len(r.text.split())
    source, words = {}, {}
    for r in docs.collect():
        source[r.doc_id], words[r.doc_id] = r.source, (r.text or "").split()
        assert "".join(t for _, t in sorted(texts[r.doc_id])) == (r.text if words[r.doc_id] else "")
    for rows in bins.values():
        assert sum(r.n_words for r in rows) <= 200 and sorted(r.slot for r in rows) == list(range(len(rows)))
        named = [source[r.doc_id] for r in rows if source[r.doc_id]]
        assert len(named) == len(set(named)) and len({tuple(words[r.doc_id]) for r in rows}) == len(rows)
    assert packing.pack_documents(docs.limit(0)).collect() == []


def test_near_copies_never_share_a_bin(spark):
    docs = spark.range(12).selectExpr("if(id < 6, id, null) AS doc_id", "concat(array_join(sequence(1, 60), ' '), ' end', id) AS text", "concat('s', id) AS source")
    assert packing.pack_documents(docs).select("bin_id").distinct().count() == 12


def test_classes_among_texts_equal_those_of_all_pairs():
    rng = random.Random(5)
    texts = [b"", b"One two", b"one  two", b"one three"]
    for family in range(40):
        words = [f"{family}w{rng.randrange(80)}" for _ in range(rng.randrange(8, 120))]
        for _ in range(rng.randrange(1, 12)):
            # Each text changes the one before, so that the ends of a chain are no near copies.
            words = [w if rng.random() > 0.015 else f"x{rng.randrange(10**6)}" for w in words]
            texts.append(" ".join(words + ["a shared closing line that everybody has"] * rng.randrange(2)).encode())
    rng.shuffle(texts)
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    found = packing.classes_among(texts)
    assert len(set(label)) < len(texts) - 20
    assert len(set(found)) == len(set(label)) == len(set(zip(found, label, strict=True)))
    assert packing.classes_among([]) == []


def test_a_document_goes_to_the_tightest_bin_without_a_conflict():
    # Sizes with source and duplicate bits; bins have 10 words.  The third item fits bin 0 exactly
    # but shares its source, and the last one fits bin 1 exactly but is a duplicate there.
    assert packing.best_fit([(7, 1, 1), (5, 2, 2), (3, 1, 4), (3, 4, 8), (2, 8, 2)], 10) == [0, 1, 1, 0, 2]


def test_a_large_source_may_fill_its_bins(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "concat('d', id, repeat(' w', 19)) AS text", "if(id % 10 < 7, 'large', concat('s', id % 10)) AS source")
    strict = packing.pack_documents(docs, capacity=200)
    split = packing.pack_documents(docs, capacity=200, split_large_sources=True)
    assert strict.select("bin_id").distinct().count() >= 280
    assert split.select("bin_id").distinct().count() <= 50 and split.count() == 400
    assert split.groupBy("bin_id").sum("n_words").where("`sum(n_words)` > 200").count() == 0


def test_items_of_a_large_source_take_its_bits_in_turn():
    assert packing.source_bits(["a", None, "b", "a", "a"]) == [1, 0, 2, 1, 1]
    assert packing.source_bits(["a", "b", "a", "a", "a"], 2) == [1, 16, 2, 4, 8]
