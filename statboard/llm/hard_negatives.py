"""Mine hard negatives: rows of another label that score almost like a positive.

Vectors become whole numbers, and a score is the exact inner product of two
of them.  For every anchor, the closest rows of its own label are its
positives.  A hard negative of a positive scores no higher, and not much
lower, than that positive does.

Anchors and candidates are dealt into blocks, and one task multiplies a
block of anchors with a block of candidates.  It uses Strassen's method:
seven products of half the size instead of eight, on 64-bit integers, with
a row or column of zeros where a side is odd.  Additions are exact, so
regrouping them changes nothing.

Of each block a task passes on only the best few rows per anchor, first for
the positives, then for the window below each positive's score.  The best of
all blocks are among these, so the partial lists can be merged in any order.

Rows without an id or a label take no part, nor do rows whose vector is null
or has a part that is null, not finite, or ``LARGEST`` or more in size, for
which scores could leave 64 bits.  Of rows that repeat an id, the one with
the lowest label and vector counts.  A shorter vector is taken to go on with
zeros, as an empty one does throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A part x of a vector becomes floor(SCALE * x).
SCALE = 256
#: Size that parts of a vector stay below.
LARGEST = 65_536
#: Rows in a block of anchors or of candidates.
BLOCK = 8192
#: Rows that are multiplied at once within a block, on either side.
TILE = 1024
#: Strassen's method divides matrices down to this size.
LEAF = 16


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c], out[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    out[r:, :c], out[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


def whole_numbers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row of int64 for each vector, filled up with zeros to ``width``."""
    column = vectors.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    values = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out[np.arange(width) < lengths[:, None]] = values.astype(np.int64)
    return out


def best(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the places ``among``, by falling score, then by place."""
    if len(among) > count:
        least = np.partition(scores[among], -count)[-count]
        among = among[scores[among] >= least]
    return among[np.argsort(-scores[among], kind="stable")][:count]


def _blocks(rows: DataFrame, anchors: DataFrame, block: int) -> DataFrame:
    """Every block of anchors beside every block of candidates, as groups (i, j)."""
    i_blocks, j_blocks = -(-anchors.count() // block) or 1, -(-rows.count() // block) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select(dealt(j_blocks).alias("j"), "id", "label", "vector", F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("positives"))
    return (
        anchors.select(dealt(i_blocks).alias("i"), "id", "label", "vector", "positives")
        .select(every(j_blocks).alias("j"), "*")
        .unionByName(candidates.select(every(i_blocks).alias("i"), "*"))
    )


def _products(table: pa.Table) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
    """(anchors, candidates, scores) for tiles of a group; the candidates by rising id."""
    is_anchor = table["positives"].is_valid()
    sides = table.filter(is_anchor), table.filter(pc.invert(is_anchor)).sort_by("id")
    width = pc.max(pc.list_value_length(table["vector"])).as_py() or 0
    for a in range(0, len(sides[0]), TILE):
        anchors = sides[0].slice(a, TILE)
        left = whole_numbers(anchors["vector"], width)
        for c in range(0, len(sides[1]), TILE):
            candidates = sides[1].slice(c, TILE)
            yield anchors, candidates, strassen(left, whole_numbers(candidates["vector"], width).T)


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    block: int = BLOCK,
) -> DataFrame:
    """The first ``negatives`` rows of another label for each anchor and positive.

    ``is_anchor`` chooses the anchors by id.  Their positives are the first
    ``positives`` other rows of the same label.  Negatives score at least
    ``least`` percent of the positive's score and at most as much.  Higher
    scores come first, and equal ones by id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.  A positive without such rows has none to return.
    """
    sound = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    rows = (
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & sound)
        .select(
            F.col(id_col).cast("bigint").alias("id"),
            is_anchor.alias("anchor"),
            F.struct(F.col(label_col).cast("string").alias("label"), F.col(vector_col).alias("vector")).alias("row"),
        )
        .groupBy("id")
        .agg(F.min("row").alias("row"), F.max("anchor").alias("anchor"))
        .select("id", "row.*", "anchor")
        .checkpoint()
    )
    anchors = rows.where("anchor").withColumn("positives", F.array().cast("array<struct<id:bigint,score:bigint>>"))

    def same_label(table: pa.Table) -> pa.Table:
        found = []
        for left, right, scores in _products(table):
            ids, labels = right["id"].to_numpy(), np.array(right["label"].to_pylist(), object)
            for row, (anchor, label) in enumerate(zip(left["id"].to_pylist(), left["label"].to_pylist(), strict=True)):
                top = best(scores[row], np.flatnonzero((labels == label) & (ids != anchor)), positives)
                found += [(anchor, int(ids[at]), int(scores[row, at])) for at in top]
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], names=["id", "other", "score"])

    near = _blocks(rows, anchors, block).groupBy("i", "j").applyInArrow(same_label, "id bigint, other bigint, score bigint")
    near = _first(near, ["id"], positives).groupBy("id").agg(F.collect_list(F.struct(F.col("other").alias("id"), "score")).alias("positives"))
    anchors = anchors.drop("positives").join(near, "id").checkpoint()

    def in_windows(table: pa.Table) -> pa.Table:
        found = []
        for left, right, scores in _products(table):
            ids, labels = right["id"].to_numpy(), np.array(right["label"].to_pylist(), object)
            for row, (anchor, label, windows) in enumerate(zip(*[left[c].to_pylist() for c in ("id", "label", "positives")], strict=True)):
                others = np.flatnonzero(labels != label)
                own = scores[row][others]
                for positive in windows:
                    low, high = -(-least * positive["score"] // 100), positive["score"]
                    top = best(scores[row], others[(own >= low) & (own <= high)], negatives)
                    found += [(anchor, positive["id"], high, int(ids[at]), int(scores[row, at])) for at in top]
        names = ["id", "positive", "positive_score", "other", "score"]
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in range(5)], names=names)

    schema = "id bigint, positive bigint, positive_score bigint, other bigint, score bigint"
    hard = _blocks(rows, anchors, block).groupBy("i", "j").applyInArrow(in_windows, schema)
    return _first(hard, ["id", "positive"], negatives).select(
        F.col("id").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("other").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
