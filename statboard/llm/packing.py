"""Pack documents into training sequences of a fixed length, best fit first.

A sequence holds at most one document of each group of duplicates, and few
of each source (one, unless large sources are split), so that a model never
sees copies, or one source only, in a single context.  Each open sequence ("bin") carries both sets as
bitmaps.  The bins are kept in the order of the room they have left; the
search starts at the tightest bin that a document fits into and goes on to
the next roomier one until it finds a bin without a conflict.  If there is
none, a new bin is opened.

A source with more documents than there are bins would leave bins half
empty.  ``split_large_sources`` gives such a source several bits, so that a
bin may hold several of its documents, though not any number of them.

Duplicates are texts with the same words, and near copies: documents that
share four fifths of their five-word shingles, directly or through others
that are packed with them.  Only documents of one group can meet in a bin, so
near copies are looked for there, where the texts already are.

Documents longer than a bin are cut between words: full pieces fill bins of
their own and the rest is packed like any other document.

Documents are dealt out at random to groups of bounded size, which are
packed independently; the number of groups grows with the corpus.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from statboard.llm.shingle_join import shingle_set
from statboard.llm.texts import WORD, table_at

#: Words in a sequence.
CAPACITY = 2048
#: Characters of the documents that are packed together, about.
GROUP_CHARS = 4_000_000

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def best_fit(items: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """The bin of each item; items are (size, source bits, duplicate bits) in the order of packing."""
    room: list[tuple[int, int]] = []  # (room left, bin), sorted
    held: list[tuple[int, int]] = []  # bitmaps of each bin
    placed = []
    for size, source, copies in items:
        at = bisect_left(room, (size, -1))
        while at < len(room) and (held[room[at][1]][0] & source or held[room[at][1]][1] & copies):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
            held[number] = (held[number][0] | source, held[number][1] | copies)
        else:
            left, number = capacity, len(held)
            held.append((source, copies))
        if left > size:
            insort(room, (left - size, number))
        placed.append(number)
    return placed


def source_bits(sources: list[str | None], bins: int | None = None) -> list[int]:
    """The bit of each item's source, 0 for null.

    A source with more items than ``bins`` has several, which its items take
    in turn: as many as a bin must hold of it, and one to leave a choice.
    """
    counts, seen, used = Counter(sources), Counter(), 0
    first: dict[str, int] = {}
    found = []
    for source in sources:
        if source is None:
            found.append(0)
            continue
        ways = counts[source] // bins + 2 if bins and counts[source] > bins else 1
        if source not in first:
            first[source], used = used, used + ways
        found.append(1 << (first[source] + seen[source] % ways))
        seen[source] += 1
    return found


def classes_among(texts: list[bytes], words: int = 5, percent: int = 80) -> list[int]:
    """The class of near copies that each text belongs to, as the index of one of its texts.

    Texts are linked if their sets of ``words``-word shingles, in lower case
    (A-Z), have a Jaccard similarity of ``percent`` in a hundred or more.
    """
    seen: dict[bytes, int] = {}
    sets = [shingle_set(t, words) for t in texts]
    same = [seen.setdefault(s.tobytes(), i) for i, s in enumerate(sets)]
    if len(seen) < 2:
        return same
    distinct = np.fromiter(seen.values(), np.intp, len(seen))
    sizes = np.array([len(sets[i]) for i in distinct])
    owner = np.repeat(np.arange(len(distinct)), sizes)
    _, shingle, uses = np.unique(np.concatenate([sets[i] for i in distinct]), return_inverse=True, return_counts=True)
    # A near copy has most of its shingles in common with other texts, which few texts have.
    common = uses[shingle] > 1
    waiting = 100 * np.bincount(owner[common], minlength=len(distinct)) >= percent * sizes
    common &= waiting[owner]
    owner, shingle = owner[common], shingle[common]
    held = np.split(shingle, np.searchsorted(owner, np.arange(1, len(distinct))))
    label = np.arange(len(distinct))
    marked = np.zeros(len(uses), bool)
    for first in np.flatnonzero(waiting):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        while reached:
            # Only texts that no class has reached yet are compared with the next one of this class.
            one = reached.pop()
            marked[held[one]] = True
            shared = np.bincount(owner[marked[shingle]], minlength=len(distinct))
            marked[held[one]] = False
            near = np.flatnonzero(waiting & (100 * shared >= percent * (sizes + sizes[one] - shared)))
            if len(near):
                label[near], waiting[near] = first, False
                reached += near.tolist()
                left = waiting[owner]
                owner, shingle = owner[left], shingle[left]
    of_set = dict(zip(distinct.tolist(), distinct[label].tolist(), strict=True))
    return [of_set[i] for i in same]


def pieces(text: bytes, capacity: int) -> list[tuple[int, int, bytes]]:
    """(first word, words, text) of the parts of a text that fit into a bin; joined they are the text."""
    starts = [m.start() for m in _WORD.finditer(text)]
    cuts = [0, *(starts[i] for i in range(capacity, len(starts), capacity)), len(text)]
    return [
        (i * capacity, min(capacity, len(starts) - i * capacity), text[a:b])
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    capacity: int = CAPACITY,
    group_chars: int = GROUP_CHARS,
    split_large_sources: bool = False,
    near_copies: bool = True,
) -> DataFrame:
    """All words of all texts, in bins of at most ``capacity`` words.

    Returns a row for each piece of a document: ``bin_id``, ``slot`` (its
    place in the bin, from 0), the id, ``first_word`` and ``n_words`` of the
    piece, and its ``text``.  Without ``near_copies`` only texts with the same
    words are duplicates, which is enough for documents that have no near
    copies.  A null source conflicts with nothing.  Texts that are null or
    have no word are left out, having nothing to pack; repeated rows are all
    packed.
    """
    total = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    groups = -(-total // group_chars) or 1
    rows = docs.where(F.col(text_col).rlike(WORD)).select(
        F.pmod(F.xxhash64(id_col, text_col, F.monotonically_increasing_id()), F.lit(groups)).alias("group"),
        F.col(id_col).alias("doc"),
        F.col(source_col).cast("string").alias("source"),
        F.col(text_col).cast("binary").alias("utf8"),
    )
    schema = StructType(
        [
            StructField("bin_id", LongType()),
            StructField("slot", IntegerType()),
            StructField(id_col, docs.schema[id_col].dataType),
            StructField("first_word", LongType()),
            StructField("n_words", LongType()),
            StructField("text", StringType()),
        ]
    )

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        copies: dict[bytes | int, int] = {}
        items = []
        sources, texts = (table[c].to_pylist() for c in ("source", "utf8"))
        classes = classes_among(texts) if near_copies else [b" ".join(t.lower().split()) for t in texts]
        for row, (source, text, alike) in enumerate(zip(sources, texts, classes, strict=True)):
            copy_bits = 1 << copies.setdefault(alike, len(copies))
            items += [(n, source, copy_bits, row, first, part) for first, n, part in pieces(text, capacity)]
        items.sort(key=lambda i: (-i[0], i[5], i[4]))  # large ones first; ties by content
        shared = [i for i in items if i[0] < capacity]  # full pieces have a bin of their own
        fewest = -(-sum(i[0] for i in shared) // capacity) if split_large_sources else None
        bits = [0] * (len(items) - len(shared)) + source_bits([i[1] for i in shared], fewest)
        bins = best_fit([(i[0], b, i[2]) for i, b in zip(items, bits, strict=True)], capacity)
        slots: dict[int, int] = {}
        slot = [slots.update({b: slots.get(b, -1) + 1}) or slots[b] for b in bins]
        columns = [
            pa.array([key[0].as_py() + b * groups for b in bins], pa.int64()),
            pa.array(slot, pa.int32()),
            table["doc"].take(pa.array([i[3] for i in items], pa.int64())).combine_chunks(),
            pa.array([i[4] for i in items], pa.int64()),
            pa.array([i[0] for i in items], pa.int64()),
            pa.array([i[5] for i in items], pa.binary()).cast(pa.string()),
        ]
        return pa.table(columns, names=schema.names)

    return rows.groupBy("group").applyInArrow(pack, schema)


def packing_at(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder packed into sequences."""
    return pack_documents(table_at(spark, folder, "documents"), split_large_sources=True)
