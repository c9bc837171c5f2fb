"""Exact near-duplicate classes by the Jaccard similarity of word shingles.

All shingles of the corpus have one global order, that of their hashes.
The order is cut into fragments, which splits every document's shingle set
vertically: the parts in different fragments are compared independently.

Candidates.  Two sets with enough similarity differ in at most ``d``
shingles, a number that follows from their sizes.  Cut into more than ``d``
fragments, they have at least one fragment exactly in common, so each
non-empty fragment is hashed whole and joined by that hash.  A passage that
thousands of documents share makes no candidates, because a document's own
text falls into the same fragments.

Filter.  Documents that share a fragment form a family under the smallest
of them.  Every document has a map of bits, of which each shingle flips one.
The bits in which two maps differ never outnumber the shingles in which the
sets differ, so pairs with too many are dropped without losing a link.  Texts
are shuffled only for documents that still have a possible partner.

Counting.  The shingles of a family are compared fragment by fragment of the
global order: each fragment gives partial overlaps, and their sum per pair
decides exactly.  A task returns a spanning forest of the links it finds,
never the pairs.

A large family is compared with its smallest document first.  Those that are
linked to it are one class, so pairs among them need no comparison.  Only the
others meet the whole family, block by block, and no task holds more than two
blocks.  A group of near copies so costs work in proportion to its size.

Documents with equal sets are collapsed to one representative first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from statboard.llm.graphs import spanning_labels
from statboard.llm.texts import map_texts, mixed, run_hashes, table_at, word_hashes
from statboard.operators.components import linked_components
from statboard.operators.joins import filter_by_keys

#: Each size level reaches this many times the size of the one below.
LEVEL = 1.5
#: Documents in a block of a large family.
BLOCK = 256
#: Shingles in a block, about, if its documents are long.
BLOCK_SHINGLES = 500_000
#: Distinct shingles in a fragment when overlaps are counted.
COUNTED = 4096
#: Bits in the map of a document, and documents in a block of maps, which are much smaller than texts.
MAP_BITS = 1024
MAP_BLOCK = 8192


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of the whole text if it has fewer."""
    hashes = word_hashes((text or b"").lower().split())
    if not len(hashes):
        return hashes
    return np.unique(run_hashes(hashes, min(words, len(hashes))))


def bit_map(shingles: np.ndarray) -> bytes:
    """A map of bits, of which each shingle flips one."""
    flips = np.bincount((shingles % np.uint64(MAP_BITS)).astype(np.intp), minlength=MAP_BITS)
    return np.packbits(flips % 2 == 1).tobytes()


def may_be_similar(maps: np.ndarray, sizes: np.ndarray, other_maps: np.ndarray, other_sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets can be similar enough, by their maps and sizes; the arrays are broadcast."""
    differing = np.bitwise_count(maps ^ other_maps).sum(axis=-1, dtype=np.int64)
    small, large = np.minimum(sizes, other_sizes), np.maximum(sizes, other_sizes)
    return (differing * (100 + percent) <= (sizes + other_sizes) * (100 - percent)) & (100 * small >= percent * large)


def level_of(size: int) -> int:
    """The level of a set of this size: level n holds sizes up to LEVEL ** (n + 1)."""
    level = max(0, int(np.log(size) / np.log(LEVEL)) - 1)
    while size > int(LEVEL ** (level + 1)):
        level += 1
    return level


@cache
def fragments_of(level: int, percent: int) -> tuple[int, int]:
    """Fragments for the sets of a level, and how many of them may differ in a similar pair.

    There are so many that the smallest set with a partner at this level is
    expected to fill more than may differ.
    """
    most = int(LEVEL ** (level + 1))
    differing = 2 * most * (100 - percent) // (100 + percent)
    fewest = -(-percent * (int(LEVEL**level) + 1) // 100)
    fragments = differing + 1
    while differing and fragments * (1 - np.exp(-fewest / fragments)) < differing + 0.5:
        fragments += 1
    return fragments, differing


def fragment_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes under which a set meets every set that is similar enough.

    The larger set of a pair fixes the level, so a set goes to its own level
    and to each one that a larger partner may have.  Fragments that hold
    nothing say nothing and are left out.  If a set has so many of them that
    a partner might share no others, the shingles are dealt out anew: a
    partner in the same position does the same, so they meet there.
    """
    size, found = len(shingles), []
    for level in range(level_of(size), level_of(100 * size // percent) + 1):
        fragments, differing = fragments_of(level, percent)
        for deal in count():
            salt = np.uint64((level << 32) + (deal << 16) + 1)
            values = mixed(shingles + salt)
            place = ((values >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            sums = np.zeros(fragments, np.uint64)
            np.add.at(sums, place.astype(np.intp), values)
            filled = np.flatnonzero(sums)
            found.append(mixed(sums[filled] + mixed(filled.astype(np.uint64) + salt)))
            if len(filled) > differing:
                break
    return np.concatenate(found).view(np.int64)


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the pairs of sets that are similar enough.

    Partial overlaps are counted for one fragment of the shingle order at a
    time, and summed per pair.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Shingles that only one set has add to no overlap; the others are numbered in order.
    common = uses > 1
    column = (np.cumsum(common) - 1)[place]
    owner, column = owner[common[place]], column[common[place]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), COUNTED):
        part = slice(*np.searchsorted(column, (start, start + COUNTED)))
        held = np.zeros((len(sets), COUNTED), np.float32)
        held[owner[part], column[part] - start] = 1
        shared += held @ held.T
    similar = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes - shared.astype(np.int64))
    return np.nonzero(np.triu(similar, 1))


def _maps(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _text_blocks(rows: Column) -> Column:
    """Blocks for the texts of a family's rows: by their number, and by their shingles."""
    size = F.sum(F.when(rows, F.col("n_shingles")))
    return F.ceil(F.greatest(F.count_if(rows) / BLOCK, F.coalesce(size, F.lit(0)) / BLOCK_SHINGLES)).cast("int")


def _map_blocks(rows: Column) -> Column:
    """Blocks for the maps of a family's rows."""
    return F.ceil(F.count_if(rows) / MAP_BLOCK).cast("int")


def _tiles(families: DataFrame, blocks_of: Callable[[Column], Column]) -> DataFrame:
    """Groups (first, i, j) in which every open document of a family meets all others of it.

    ``families`` has ``first``, ``doc``, ``n_shingles`` and ``open``.  A small
    family is one group.
    """
    blocks = families.groupBy("first").agg(blocks_of(F.lit(True)).alias("blocks"), blocks_of(F.col("open")).alias("open_blocks"))
    own = lambda n: F.pmod(F.xxhash64("doc"), F.greatest(F.col(n), F.lit(1))).cast("int")
    place = lambda i, j: F.struct(i.alias("i"), j.alias("j"))
    rows = families.join(blocks.where("open_blocks > 0"), "first").withColumns({"own": own("blocks"), "own_open": own("open_blocks")})
    among_open = F.transform(F.sequence(F.lit(0), F.col("open_blocks") - 1), lambda i: place(i, F.col("own")))
    beside_all = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: place(F.col("own_open"), j))
    places = F.when(F.col("open"), F.array_union(among_open, beside_all)).otherwise(among_open)
    return rows.select(*families.columns, F.inline(places))


def _links_to_first(large: DataFrame, maps: DataFrame, texts_of: Callable[[DataFrame], DataFrame], words: int, percent: int) -> DataFrame:
    """Links (a, b) between the smallest document of each large family and those similar to it."""
    named = maps.select(F.col("doc").alias("first"), F.col("map").alias("first_map"), F.col("n_shingles").alias("first_size"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(_maps(batch[m]), batch[n].to_numpy()) for m, n in (("map", "n_shingles"), ("first_map", "first_size"))]
            yield batch.select(["first", "doc"]).filter(pa.array(may_be_similar(*sides[0], *sides[1], percent)))

    pair = StructType([large.schema["first"], large.schema["doc"]])
    near_first = large.join(named, "first").where("doc <> first").mapInArrow(near, pair).checkpoint()
    # The first document goes along with each block of the others.
    count = near_first.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).checkpoint()
    others = near_first.join(count, "first").select("first", "doc", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int").alias("block"))
    firsts = count.select("first", F.col("first").alias("doc"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    rows = others.unionByName(firsts)

    def compare(table: pa.Table) -> pa.Table:
        first = table["first"][0]
        one = shingle_set(table.filter(pc.equal(table["doc"], first))["utf8"][0].as_py(), words)
        similar = []
        for doc, text in zip(table["doc"].to_pylist(), table["utf8"], strict=True):
            other = shingle_set(text.as_py(), words)
            shared = len(np.intersect1d(one, other, assume_unique=True))
            if doc != first.as_py() and 100 * shared >= percent * (len(one) + len(other) - shared):
                similar.append(doc)
        kind = table["doc"].type
        return pa.table([pa.array(similar, kind), pa.array([first.as_py()] * len(similar), kind)], names=["a", "b"])

    link = StructType([StructField(c, large.schema["doc"].dataType) for c in "ab"])
    return rows.join(texts_of(rows), "doc").groupBy("first", "block").applyInArrow(compare, link)


def _links(families: DataFrame, maps: DataFrame, texts_of: Callable[[DataFrame], DataFrame], words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each family (first, doc).

    ``maps`` has ``n_shingles`` and the ``map`` of each document.  Texts are
    cut into shingles where they are compared: shingle hashes don't compress
    and take several times the room.
    """
    doc_type = families.schema["doc"].dataType
    link = StructType([StructField(c, doc_type) for c in "ab"])
    rows = families.join(maps, "doc").checkpoint()
    large = rows.groupBy("first").agg(_text_blocks(F.lit(True)).alias("blocks")).where("blocks > 1").select("first").checkpoint()
    if large.isEmpty():
        found = rows.sparkSession.createDataFrame([], link)
        rows = rows.withColumn("open", F.lit(True))
    else:
        found = _links_to_first(rows.join(large, "first", "left_semi"), maps, texts_of, words, percent).checkpoint()
        linked = found.select(F.col("b").alias("first"), F.col("a").alias("doc"), F.lit(True).alias("linked"))
        # The first document itself has met everybody.
        met = F.coalesce(F.col("linked"), F.lit(False)) | ((F.col("doc") == F.col("first")) & F.col("large"))
        rows = (
            rows.join(large.withColumn("large", F.lit(True)), "first", "left")
            .join(linked, ["first", "doc"], "left")
            .withColumn("open", ~F.coalesce(met, F.lit(False)))
            .select("first", "doc", "n_shingles", "map", "open")
        )
    possible = StructType([StructField("first", doc_type), StructField("doc", doc_type), *rows.schema.fields[2:3], *rows.select("open").schema.fields])

    def with_partner(table: pa.Table) -> pa.Table:
        maps, sizes = _maps(table["map"]), table["n_shingles"].to_numpy()
        is_open, kept = table["open"].to_numpy(), []
        for i in range(len(sizes)):
            # Pairs of which neither document is open are known already.
            partners = may_be_similar(maps[i], sizes[i], maps, sizes, percent) & (is_open | is_open[i])
            partners[i] = False
            kept.append(partners.any())
        return table.select(["first", "doc", "n_shingles", "open"]).filter(pa.array(kept, pa.bool_()))

    rows = rows.select("first", "doc", "n_shingles", "open", "map")
    left = _tiles(rows, _map_blocks).groupBy("first", "i", "j").applyInArrow(with_partner, possible).distinct().checkpoint()

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc")
        sets = [shingle_set(t.as_py(), words) for t in table["utf8"]]
        label = spanning_labels(len(sets), *similar_pairs(sets, percent))
        linked = np.flatnonzero(label != np.arange(len(sets)))
        return pa.table([table["doc"].take(linked), table["doc"].take(label[linked])], names=["a", "b"])

    return found.unionByName(_tiles(left, _text_blocks).join(texts_of(left), "doc").groupBy("first", "i", "j").applyInArrow(compare, link))


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The class of near duplicates that every document belongs to.

    Two documents are linked when their shingle sets, in lower case (A-Z),
    have a Jaccard similarity of ``percent`` in a hundred or more.  Returns
    one row per document: the id, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to.  Null and empty texts have no shingles
    and no links.  A row without an id gets the class of an equal text that
    has one, else null; rows that repeat an id count as one document.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be from 70 to 100: less similar sets need not share a fragment")

    def describe(texts: list[bytes | None]):
        sets = [shingle_set(t, words) for t in texts]
        keys = [np.array([s.sum(), np.bitwise_xor.reduce(mixed(s))]).tobytes() if len(s) else None for s in sets]
        return [len(s) for s in sets], keys, [bit_map(s) for s in sets]

    described = map_texts(docs, [id_col], text_col, "n_shingles bigint, set_key binary, map binary", describe)
    described = described.withColumnRenamed(id_col, "doc").checkpoint()
    same = (
        described.where("set_key IS NOT NULL AND doc IS NOT NULL")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc").alias("rep"), F.min("map").alias("map"))
        .checkpoint()
    )

    def fragments(texts: list[bytes | None]):
        sets = [shingle_set(t, words) for t in texts]
        return [[fragment_hashes(s, percent) if len(s) else None for s in sets]]

    # One of each set of equal documents goes on; the others are few, or they are joined away.
    texts = docs.select(id_col, text_col)
    copies = described.join(same.select(F.col("rep").alias("doc")), "doc", "left_anti").select(F.col("doc").alias(id_col))
    distinct = filter_by_keys(texts, id_col, copies.checkpoint(), among=False)
    # Dealt out by hash once, for the grouping and for the join.  A document puts one row into a
    # group and very many into the table, so no group is a large part of it.
    hashed = (
        map_texts(distinct, [id_col], text_col, "fragments array<bigint>", fragments)
        .select(F.col(id_col).alias("doc"), F.explode("fragments").alias("hash"))
        .repartition("hash")
    )
    shared = hashed.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    families = hashed.join(shared, "hash").select("first", "doc").distinct().checkpoint()

    def texts_of(rows: DataFrame) -> DataFrame:
        """(doc, utf8) of the documents in ``rows``."""
        wanted = rows.select(F.col("doc").alias(id_col)).distinct().checkpoint()
        found = filter_by_keys(texts, id_col, wanted).groupBy(F.col(id_col).alias("doc"))
        return found.agg(F.min(F.col(text_col).cast("binary")).alias("utf8"))

    maps = same.select(F.col("rep").alias("doc"), "n_shingles", "map")
    links = _links(families, maps, texts_of, words, percent).checkpoint()
    classes = linked_components(links, "a", "b").select(F.col("node").alias("rep"), "component")
    classes = same.join(classes, "rep", "left").select("set_key", "n_shingles", F.coalesce("component", "rep").alias("component_id"))
    return described.drop("map").join(classes, ["set_key", "n_shingles"], "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")
    )


def row_key(id_col: str, text_col: str) -> Column:
    """What tells the rows of documents apart, whether or not they have an id of their own."""
    return F.xxhash64(id_col, text_col)


def classes_of_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(row, copies): the class of every row that has near duplicates, by its ``row_key``.

    Rows without an id, and different texts under one id, have classes of
    their own.  Rows equal in id and text count as one.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    classes = near_duplicate_classes(keyed, "row", "text", words, percent)
    others = classes.where("row <> component_id").groupBy("row").agg(F.min("component_id").alias("copies")).checkpoint()
    firsts = others.select(F.col("copies").alias("row"), "copies").distinct()
    return others.unionByName(firsts).checkpoint()


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_classes(table_at(spark, folder, "documents"), words=3, percent=90)
