"""Link near-duplicate embeddings with an inverted index of quantised vectors.

Coarse centroids cut the space into lists, and every vector is filed in the
list of its nearest centroid.  What is left of it after subtracting the
centroid is cut into subspaces and stored as one code for each.  A search
looks into the lists nearest to the query.  There, a table of distances from
the query to all codewords gives each filed vector's distance by lookups
alone.  The error of every code is stored with it, so the lookup rules out
only vectors that cannot be near enough; the rest is decided by the exact
cosine in double precision.

Every vector is filed and every vector searches.  A list is cut into tiles
of bounded size, each compared by one task, however many vectors it holds.
Tiles return a count for each vector and a spanning forest of its links,
never the pairs themselves.  Equal vectors are collapsed before the search.
Vectors of each length have centroids and lists of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statboard.llm.graphs import spanning_labels
from statboard.llm.texts import table_at
from statboard.operators.components import linked_components

#: Vectors of each length that the centroids and codewords are fitted on, at most.
SAMPLE = 16_384
#: Lists that a search looks into.
PROBES = 8
#: Subspaces, and codewords in each.
SUBSPACES = 8
CODEWORDS = 64
#: Filed vectors, and searching vectors, in a tile.
TILE = 2_000


def to_unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, whatever their size; the first step is exact and keeps squares in range."""
    x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(x: np.ndarray, centres: np.ndarray, k: int = 1) -> np.ndarray:
    """Indexes of the k nearest centres of each row of x, the nearest first."""
    distance = (centres * centres).sum(axis=1) - 2 * x @ centres.T
    if k == 1:
        return distance.argmin(axis=1)[:, None]
    return np.argsort(distance, axis=1, kind="stable")[:, :k]


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest(x, centres)[:, 0]
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


class Quantiser:
    """Coarse centroids, and the codewords of what they leave over."""

    def __init__(self, sample: np.ndarray, lists: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.centres = k_means(sample, lists, rng)
        rest = sample - self.centres[nearest(sample, self.centres)[:, 0]]
        self.columns = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.codewords = [k_means(np.ascontiguousarray(rest[:, c]), CODEWORDS, rng) for c in self.columns]

    def encode(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code for each subspace, and the distance from the vector to what its codes stand for."""
        rest = x - self.centres[home]
        codes = np.stack([nearest(rest[:, c], w)[:, 0] for c, w in zip(self.columns, self.codewords, strict=True)], axis=1)
        left = [rest[:, c] - w[codes[:, i]] for i, (c, w) in enumerate(zip(self.columns, self.codewords, strict=True))]
        return codes.astype(np.uint8), np.sqrt(sum((d * d).sum(axis=1) for d in left))

    def distances(self, queries: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """From each query to what each row of codes stands for, by table lookup."""
        rest, total = queries - self.centres[home], 0
        for i, (c, w) in enumerate(zip(self.columns, self.codewords, strict=True)):
            table = ((rest[:, c][:, None, :] - w[None, :, :]) ** 2).sum(axis=2)
            total = total + table[:, codes[:, i]]
        return np.sqrt(total)


def link_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, probes: int = PROBES
) -> DataFrame:
    """The number of near duplicates of every vector, and the class they form.

    Returns one row per vector: the id, ``n_links`` (other vectors found
    with at least this cosine), ``component_id`` (the smallest id that links
    lead to) and ``kept``, whether it is that one.  Vectors that are null,
    zero or empty, or that hold null or non-finite parts, link with nothing;
    others only with vectors of their own length.  Rows that repeat an id
    count one by one.  All links reported are exact; how many are found
    depends on ``probes``.  Other columns of ``vectors`` play no part.
    """
    spark = vectors.sparkSession
    v = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), v.alias("v"), usable.alias("usable"))
    keyed = rows.withColumn("key", F.when(F.col("usable"), F.struct(F.size("v").alias("size"), F.xxhash64("v"), F.xxhash64(F.reverse("v")))))
    classes = keyed.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"))
    classes = classes.checkpoint()
    counts = {r["size"]: r["count"] for r in classes.groupBy("key.size").count().collect()}
    if not counts:
        alone = vectors.select(id_col, F.lit(0).cast("bigint").alias("n_links"), F.col(id_col).alias("component_id"))
        return alone.withColumn("kept", F.lit(True))

    quantisers = {}
    for size, n in counts.items():
        drawn = classes.where(F.col("key.size") == size).select("v", F.xxhash64("id", F.lit("sample")).alias("h")).orderBy("h").limit(SAMPLE)
        sample = to_unit(np.array([r.v for r in drawn.collect()]))
        quantisers[size] = Quantiser(sample, max(1, min(int(np.sqrt(n)), len(sample) // 16)))
    quantisers = spark.sparkContext.broadcast(quantisers)

    def file(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                part, q = batch.filter(pa.array(sizes == size)), quantisers.value[size]
                x = to_unit(np.array(part.column(2).flatten()).reshape(-1, size))
                lists = nearest(x, q.centres, min(probes, len(q.centres)))
                codes, errors = q.encode(x, lists[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), part.column(1), pa.array(np.full(len(x), size), pa.int32()),
                        pa.array([r.tobytes() for r in x], pa.binary()),
                        pa.array(lists.astype(np.int32).tolist(), pa.list_(pa.int32())),
                        pa.array([r.tobytes() for r in codes], pa.binary()), pa.array(errors, pa.float64()),
                    ],
                    names=["id", "copies", "size", "x", "lists", "codes", "error"],
                )

    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, copies bigint, size int, x binary, lists array<int>, codes binary, error double"
    filed = classes.select("id", "copies", "v").mapInArrow(file, schema).checkpoint()

    # How many tiles each list needs to each side; one row for each list.
    per_list = filed.select("size", F.posexplode("lists").alias("probe", "list")).groupBy("size", "list").agg(
        F.count_if(F.col("probe") == 0).alias("held"), F.count(F.lit(1)).alias("seeking")
    )
    tiles = per_list.where("held > 0").select(
        "size", "list", F.ceil(F.col("held") / TILE).cast("int").alias("down"), F.ceil(F.col("seeking") / TILE).cast("int").alias("across")
    )
    entries = filed.select("*", F.posexplode("lists").alias("probe", "list")).join(F.broadcast(tiles), ["size", "list"])

    def dealt(role: str, own: str, other: str):
        place = F.pmod(F.xxhash64("id", F.lit(role)), F.col(own)).cast("int")
        sides = {own: place, other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        columns = [sides[c].alias(f"tile_{c}") for c in ("down", "across")]
        return entries.where("probe = 0" if role == "held" else "true").select(
            "size", "list", *columns, F.lit(role == "held").alias("held"), "id", "copies", "x", "lists", "codes", "error"
        )

    reach = np.sqrt(2 - 2 * cosine)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        size, home = key[0].as_py(), key[1].as_py()
        q = quantisers.value[size]
        held, seeking = (table.filter(f) for f in (table["held"], pc.invert(table["held"])))
        counts: dict = {}
        if held.num_rows and seeking.num_rows:
            x, y = (np.frombuffer(b"".join(t["x"].to_pylist()), np.float64).reshape(-1, size) for t in (held, seeking))
            codes = np.frombuffer(b"".join(held["codes"].to_pylist()), np.uint8).reshape(held.num_rows, -1)
            bounds = reach + held["error"].to_numpy() + 1e-9
            ids, seekers = held["id"].to_pylist(), seeking["id"].to_pylist()
            found = []
            for start in range(0, len(y), 250):
                block = y[start : start + 250]
                a, b = np.nonzero(q.distances(block, home, codes) <= bounds)
                for part in range(0, len(a), 100_000):
                    i, j = a[part : part + 100_000], b[part : part + 100_000]
                    near = np.einsum("ij,ij->i", block[i], x[j]) >= cosine
                    found.append(np.stack([i[near] + start, j[near]]))
            a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
            number = {v: k for k, v in enumerate(sorted({*ids, *seekers}))}
            of_held, of_seeking = np.array([number[v] for v in ids]), np.array([number[v] for v in seekers])
            other = of_seeking[a] != of_held[b]
            a, b = a[other], b[other]
            # A pair counts for the seeker here, and for the filed vector unless that one finds it by itself.
            probed = np.array(held["lists"].to_pylist())
            homes = np.array([r[0] for r in seeking["lists"].to_pylist()])
            unseen = ~(probed[b] == homes[a][:, None]).any(axis=1)
            links = np.bincount(of_seeking[a], held["copies"].to_numpy()[b], len(number))
            links += np.bincount(of_held[b[unseen]], seeking["copies"].to_numpy()[a[unseen]], len(number))
            label = spanning_labels(len(number), of_seeking[a], of_held[b])
            names = list(number)
            counts = {names[k]: (int(links[k]), names[label[k]]) for k in np.flatnonzero((links > 0) | (label != np.arange(len(number))))}
        columns = [list(counts), [c[0] for c in counts.values()], [c[1] for c in counts.values()]]
        kind = table["id"].type
        return pa.table([pa.array(columns[0], kind), pa.array(columns[1], pa.int64()), pa.array(columns[2], kind)], names=["id", "links", "to"])

    found = (
        dealt("held", "down", "across")
        .unionByName(dealt("seeking", "across", "down"))
        .groupBy("size", "list", "tile_down", "tile_across")
        .applyInArrow(compare, f"id {id_type}, links bigint, to {id_type}")
        .checkpoint()
    )
    linked = linked_components(found, "id", "to").withColumnRenamed("node", "id")
    summed = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (
        classes.select("key", "id", "copies")
        .join(summed, "id", "left")
        .join(linked, "id", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return (
        keyed.select("id", "key")
        .join(result, "key", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def near_vectors_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings of the folder, whatever their labels."""
    return link_vectors(table_at(spark, folder, "embeddings"))
