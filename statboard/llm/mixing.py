"""Mix the sources of a corpus to target weights, dealt out to output shards.

Each source is cut into blocks by a hash of the document id.  A target says
how many words of a source the mix takes: whole passes over all its blocks,
then blocks in a random order as long as they fit.  The next block is
divided into blocks of its own, and so on, until blocks are about as small
as documents.  Of the last few of these, those are taken that together come
nearest to the target.

A splitting tree deals the blocks to output shards.  Its root holds how many
blocks of each source the mix has in all.  At every node the two halves of
the shards below it draw their shares without replacement, by the
multivariate hypergeometric distribution.  So every shard gets exact quotas
that add up to the whole mix, and each one looks like a random sample of it.
The shards then take their quotas from the permuted blocks of each source
in turn, so no two shards take the same block of the same pass.  Only the
rows of one shard have to be shuffled among themselves.

The driver handles counts of blocks only: at most ``BLOCKS`` for a source
and level, of which there are few.  Sources are expected to be few enough
for that, thousands at most.  All draws follow from the seed, so a rerun
gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.llm.texts import table_at
from statboard.operators.joins import BROADCAST_ROWS

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A target asks for at most so many times the words that a source has.
MOST_PASSES = 3
#: Blocks that a source, or a divided block, is cut into.
BLOCKS = 512
#: Small blocks on either side of the target among which the last choice is made.
CHOICE = 16
#: Words of an output shard, about, and the least number of shards, so that small mixes too are read in parallel.
SHARD_WORDS = 50_000_000
FEWEST_SHARDS = 8


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, passes: int = MOST_PASSES) -> dict[str | None, float]:
    """Words to take of each source: all words shared out by weight.

    What would go beyond ``passes`` times a source's size is shared out
    again among the others.  Sources go by code point, null last.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), [s for s in names if sizes[s]]
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > passes * sizes[s]]
        for s in full or open_:
            targets[s] = float(passes * sizes[s]) if full else unit * weight[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return {s: targets.get(s, 0.0) for s in names}


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by recursive halving."""
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.vstack([split_quotas(drawn, half, rng), split_quotas(quotas - drawn, shards - half, rng)])


def nearest_sum(sizes: Sequence[int], wanted: float) -> list[int]:
    """Places of the sizes that together come nearest to ``wanted``."""
    sums = [1]  # bit n is set if some of the sizes so far add up to n
    for size in sizes:
        sums.append(sums[-1] | sums[-1] << size)
    floor = max(0, int(wanted))
    total = (sums[-1] & ((1 << (floor + 1)) - 1)).bit_length() - 1
    above = sums[-1] >> (floor + 1)
    if above:
        higher = floor + (above & -above).bit_length()
        total = higher if higher - wanted < wanted - total else total
    chosen = []
    for place in reversed(range(len(sizes))):
        if not sums[place] >> total & 1:
            chosen.append(place)
            total -= sizes[place]
    return chosen


def draw_blocks(words: dict[int, int], documents: int, wanted: float, rng: np.random.Generator) -> tuple[list[int], int | None, float]:
    """Blocks to take in full, one to divide if any, and the words wanted of that one."""
    if wanted < 0.5:
        return [], None, 0.0
    taken, rest, left = [], [sorted(words)[i] for i in rng.permutation(len(words))], wanted
    while rest and words[rest[0]] <= left:
        left -= words[rest[0]]
        taken.append(rest.pop(0))
    # Rows that repeat an id stay in one block, however often it is divided.
    if documents > BLOCKS and len(words) > 1:
        return taken, rest[0] if rest else None, left
    sure, open_ = taken[:-CHOICE], taken[-CHOICE:] + rest[:CHOICE]
    chosen = nearest_sum([words[b] for b in open_], wanted - sum(words[b] for b in sure))
    return sure + [open_[i] for i in chosen], None, 0.0


def _path(id_col: str, seed: int, level: int) -> Column:
    """The block of a document at every level down to this one."""
    return F.concat_ws(".", *[F.pmod(F.xxhash64(F.col(id_col), F.lit(seed), F.lit(i)), F.lit(BLOCKS)) for i in range(level)])


def _planned(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> DataFrame:
    """(document, id, mix_size, mix_source_size, mix_target, mix_draws); see :func:`plan_mix`."""
    spark = docs.sparkSession
    words = F.filter(F.split(text_col, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    sized = docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("document"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.size(words), F.lit(0)).cast("bigint").alias("mix_size"),
    )

    def small(rows: list[tuple], schema: str) -> DataFrame:
        table = spark.createDataFrame(rows, schema)
        return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table

    def counted(rows: DataFrame, level: int) -> dict[str | None, tuple[dict[int, int], int]]:
        """Words of each block by source, and the source's documents."""
        found: dict[str | None, tuple[dict[int, int], int]] = {}
        block = F.substring_index(_path("id", seed, level), ".", -1).cast("int")
        for r in rows.groupBy("source", block.alias("block")).agg(F.sum("mix_size").alias("words"), F.count(F.lit(1)).alias("n")).collect():
            blocks, n = found.get(r.source, ({}, 0))
            found[r.source] = (blocks | {r.block: r.words}, n + r.n)
        return found

    blocks = counted(sized, 1)
    sizes = {s: sum(b.values()) for s, (b, _) in blocks.items()}
    targets = source_targets(sizes, weights)
    rng = np.random.default_rng(seed)

    # Each source's blocks in the order in which shards take them, one that is divided last.
    queues: dict[str | None, list[int]] = {}
    divided: dict[str | None, tuple[str, float]] = {}
    for source, target in targets.items():
        own = sorted(blocks[source][0])
        passes = int(target // sizes[source]) if sizes[source] else 0
        queue = [own[i] for _ in range(passes) for i in rng.permutation(len(own))]
        taken, last, left = draw_blocks(*blocks[source], target - passes * sizes[source], rng)
        queues[source] = queue + taken
        if last is not None:
            queues[source].append(last)
            divided[source] = (str(last), left)

    shards = max(FEWEST_SHARDS, round(sum(sizes.values()) / shard_words))
    table, shard_of = [], {}
    if queues:
        quotas = split_quotas(np.array([len(q) for q in queues.values()], np.int64), shards, rng)
        for column, (source, queue) in enumerate(queues.items()):
            taken_by: dict[int, list[int]] = {b: [] for b in blocks[source][0]}
            for block, shard in zip(queue, np.repeat(np.arange(shards), quotas[:, column]).tolist(), strict=True):
                taken_by[block].append(shard)
            if source in divided:
                shard_of[source] = taken_by[queue[-1]].pop()
            table += [(source, str(b), sizes[source], targets[source], t) for b, t in taken_by.items()]
    dealt = small(table, "_source string, _path string, mix_source_size bigint, mix_target double, mix_draws array<int>")

    def at(level: int) -> Column:
        return F.col("source").eqNullSafe(F.col("_source")) & (_path("id", seed, level) == F.col("_path"))

    planned, level = sized.join(dealt, at(1)).drop("_source", "_path"), 1
    while divided:
        inside = sized.join(small([(s, path) for s, (path, _) in divided.items()], "_source string, _path string"), at(level))
        level += 1
        more, deeper = [], {}
        for source, (own, n) in counted(inside, level).items():
            path, wanted = divided[source]
            taken, last, left = draw_blocks(own, n, wanted, rng)
            more += [(source, f"{path}.{b}", shard_of[source]) for b in taken]
            if last is not None:
                deeper[source] = (f"{path}.{last}", left)
        also = small(more, "_source string, _path string, _shard int")
        planned = planned.join(also, at(level), "left").withColumn(
            "mix_draws", F.when(F.col("_shard").isNull(), F.col("mix_draws")).otherwise(F.array_append("mix_draws", F.col("_shard")))
        )
        planned, divided = planned.drop("_source", "_path", "_shard"), deeper
    return planned


def plan_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with what the mix takes of each row.

    Adds ``mix_size``, the words of the text (null: 0); ``mix_source_size``
    and ``mix_target`` of its source; and ``mix_draws``, one output shard for
    each time that the document is taken, empty if it isn't.  Columns of
    ``docs`` with these names are replaced.  Null is a source of its own.
    Rows that repeat an id fall into the same block and are taken together,
    as are rows without an id.  A text of any length counts in full, and is
    taken whole or not at all.

    ``options`` are ``text_col``, ``source_col``, ``weights``, ``shard_words``
    and ``seed``.
    """
    added = ["mix_size", "mix_source_size", "mix_target", "mix_draws"]
    own = [F.col("document")[c].alias(c) for c in docs.columns if c not in added]
    return _planned(docs, id_col, **options).select(*own, *added)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", seed: int = 0, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time that it is taken, shard by shard in random order."""
    drawn = _planned(docs, id_col, seed=seed, **options).select("document", "id", F.posexplode("mix_draws").alias("pass", "shard"))
    # Rows of a shard stand together, and one shard may take several tasks.
    spread = drawn.withColumn("order", F.xxhash64("id", "pass", F.lit(seed + 2))).repartitionByRange("shard", "order")
    return spread.sortWithinPartitions("shard", "order").select("document.*")


def mixing_at(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all documents takes of each one."""
    planned = plan_mix(table_at(spark, folder, "documents"))
    return planned.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.size("mix_draws")).alias("taken"),
        F.col("mix_draws").alias("shards"),
    )
