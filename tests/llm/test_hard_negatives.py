"""Hard negatives against a plain ranking of small made-up tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statboard.llm import hard_negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (40, 7, 33), (65, 33, 97), (128, 64, 128)])
def test_strassen_is_exact(shape):
    rng = np.random.default_rng(3)
    a = rng.integers(-(2**27), 2**27, shape[:2])
    b = rng.integers(-(2**27), 2**27, shape[1:])
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain(rows):
    """(anchor, positive, rank, negative, scores) for every tenth id."""
    whole = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and abs(x) < hard_negatives.LARGEST for x in vector):
            whole.setdefault(i, []).append((label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in ((i, min(v)) for i, v in whole.items())}
    found = set()
    for i, (label, vector) in whole.items():
        score = {j: sum(a * b for a, b in zip(vector, other, strict=False)) for j, (_, other) in whole.items()}
        order = sorted(whole, key=lambda j: (-score[j], j))
        for p in [j for j in order if whole[j][0] == label and j != i][:5] if i % 10 == 0 else []:
            hard = [j for j in order if whole[j][0] != label and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            found |= {(i, p, rank, j, score[p], score[j]) for rank, j in enumerate(hard[:5], 1)}
    return found


def test_hard_negatives_match_a_plain_ranking(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", 50)  # several tiles to a block
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 20)) / 4
    vectors = np.round(centres[rng.integers(6, size=240)] + rng.normal(size=(240, 20)) / 20, 2)  # rounded, so scores tie
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(None, [1.0], 0), (1000, None, 1), (1010, [1.0], None), (1020, [float("nan")], 0), (1030, [None, 1.0], 0)]
    rows += [(1040, [1e300], 0), (1050, [], 1), (1060, [0.5] * 7, 2), *rows[:20], (30, [0.0, 1.0], 0), (-10, vectors[0].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 AS id", "'x' AS score")
    for block in (60, 8192):
        got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block=block).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows)
    assert len(got) > 50
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
