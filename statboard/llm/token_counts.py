"""Count the tokens of whole texts, however long they are.

Ordinary texts are counted piece by piece: this kind of tokenizer never
joins what white space separates, so a piece between white space has the
same tokens wherever it stands, and each distinct piece is encoded once.

A huge document is encoded in overlapping chunks with offsets instead.  Two
neighbouring chunks are spliced where both see the same thing: white space,
and after it several tokens with equal ids and positions.  A chunk that
starts in the middle of a word disagrees with its neighbour only until the
first such place.  Where an overlap holds none, it is widened, up to the
rest of the text, so the count is exact in every case.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.llm.texts import map_texts, table_at

#: Code points from which a document is encoded in overlapping chunks, and their size.
CHUNK = 32_768
OVERLAP = 512
#: Equal tokens in a row that prove two chunks to be in step.
AGREE = 4
#: Pieces remembered by a task; when there are more, it starts afresh.
REMEMBERED = 1_000_000
#: Pieces encoded in one go.
TOGETHER = 500
#: Tokens above which a text is reported as over the limit.
LIMIT = 2048


@cache
def tokenizer(path: str):
    """The tokenizer in a .json file, single-threaded since Spark runs the tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


@cache
def _known_pieces(path: str) -> dict[bytes, int]:
    """Tokens of the pieces that this worker has met so far."""
    return {}


def _count_pieces(pieces: list[bytes], encoder) -> list[int]:
    """Tokens of each piece; many are encoded as one text, and told apart by their offsets."""
    texts = [p.decode() for p in pieces]
    groups = [texts[i : i + TOGETHER] for i in range(0, len(texts), TOGETHER)]
    counts: list[int] = []
    for group, found in zip(groups, encoder.encode_batch([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
        ends = np.cumsum([len(t) + 1 for t in group])
        starts = np.array([start for start, _ in found.offsets], np.int64)
        counts += np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(group)).tolist()
    return counts


def count_in_chunks(text: str, encode, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, from overlapping chunks spliced where they agree.

    ``encode`` maps a text to a list of (id, start, end).
    """
    total, start, spliced = 0, 0, 0  # the tokens before ``spliced`` are in the total
    here = encode(text[:chunk])
    while start + chunk < len(text):
        wide = overlap
        while True:
            begin = start + chunk - wide
            if begin <= start:  # no common place in the whole chunk: make the chunk itself longer
                chunk *= 2
                here = [t for t in encode(text[start : start + chunk]) if start + t[1] >= spliced]
                break
            after = encode(text[begin : begin + chunk])
            cut = _common_place(text, here, start, after, begin)
            if cut:
                total += cut[0]
                here, start = after[cut[1] :], begin
                spliced = start + here[0][1]
                break
            wide *= 2
    return total + len(here)


def _common_place(text: str, left, left_at: int, right, right_at: int) -> tuple[int, int] | None:
    """Indexes in both encodings of the first token from which they agree, after white space."""
    places = {(i, s + left_at, e + left_at): n for n, (i, s, e) in enumerate(left)}
    for k in range(len(right) - AGREE + 1):
        token, s, e = right[k]
        n = places.get((token, s + right_at, e + right_at))
        if n is None or not text[s + right_at - 1].isspace() or s == 0:
            continue
        same = [(i, a + left_at, b + left_at) for i, a, b in left[n : n + AGREE]]
        if same == [(i, a + right_at, b + right_at) for i, a, b in right[k : k + AGREE]]:
            return n, k
    return None


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = LIMIT,
    chunk: int = CHUNK,
    overlap: int = OVERLAP,
) -> DataFrame:
    """UTF-8 bytes and tokens of every text, one row per document.

    ``tokenizer_path`` names a tokenizer file that every executor can read,
    whose rules never join characters across white space.  Returns the id,
    ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens).  No special tokens are added; their strings inside a text are
    treated as the tokenizer does by default.  A null text counts as empty.
    """

    def count(texts: list[bytes | None]):
        encoder, known = tokenizer(tokenizer_path), _known_pieces(tokenizer_path)

        def with_offsets(part: str):
            found = encoder.encode(part, add_special_tokens=False)
            return [(i, *o) for i, o in zip(found.ids, found.offsets, strict=True)]

        totals = []
        for data in texts:
            data = data or b""
            if len(data) > chunk and len(text := data.decode()) > chunk:
                totals.append(count_in_chunks(text, with_offsets, chunk, overlap))
                continue
            pieces = data.split()
            fresh = list({p for p in pieces if p not in known})
            if len(known) + len(fresh) > REMEMBERED:
                known.clear()
                fresh = list(set(pieces))
            known.update(zip(fresh, _count_pieces(fresh, encoder), strict=True))
            totals.append(sum(map(known.__getitem__, pieces)))
        return [len(t or b"") for t in texts], totals

    counted = map_texts(docs, [id_col], text_col, "n_bytes bigint, n_tokens bigint", count)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, by the word-level vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table_at(spark, folder, "documents"), path)
