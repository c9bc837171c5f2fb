"""Connected components of large graphs, as iterative Spark joins.

The graph is kept as one table of edges from a larger id to a smaller one.
Each round hangs every vertex's neighbours under the smallest vertex it
knows, first for the larger neighbours and then for the smaller ones (the
"large star, small star" method of Kiveris et al., 2014).  Paths shorten by
a constant factor a round, so the number of rounds grows with the logarithm
of the longest path, and the table never holds more edges than the input.
When a round changes nothing, every vertex points at the smallest id of its
component.

Minima are partially aggregated before they are shuffled, and they are
joined back with plain joins, whose hot keys adaptive execution can split.
Every round ends in a checkpoint in the shared folder: that cuts the
lineage, so a lost executor costs at most one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Components of the graph whose undirected edges are ``links``.

    Returns ``(node, component)`` for every id that has a link to another
    one; ``component`` is the smallest id that can be reached.  Repeated
    links, loops and links with a null end are allowed and add nothing.
    """
    edges = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") > F.col("lo")))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(edges)
    while before[0]:
        edges = _under_smaller(_under_larger(edges)).checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def connected_components(
    edges: DataFrame,
    member: str,
    group: Sequence[str],
    members: DataFrame | None = None,
) -> DataFrame:
    """Label every member with the lowest member id of its component.

    ``edges`` has one row per (member, group...) link (repeats allowed):
    members that share a group are connected.  Linking each member to the
    lowest member of its group keeps that connectivity with one edge a
    link.  ``members`` optionally adds members without links, who stay
    alone.  Returns ``(member, component, size)``.
    """
    present = edges.select(member, *group).where(_all_present([member, *group]))
    links = present.distinct().checkpoint()
    lowest = links.groupBy(*group).agg(F.min(member).alias("_lowest"))
    labels = linked_components(links.join(lowest, list(group)), member, "_lowest")
    everyone = links.select(member)
    if members is not None:
        everyone = everyone.unionByName(members.select(member).where(F.col(member).isNotNull()))
    labelled = (
        everyone.distinct()
        .join(labels.withColumnRenamed("node", member), member, "left")
        .select(member, F.coalesce("component", member).alias("component"))
        .checkpoint()
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select(member, "component", "size")


def _under_larger(edges: DataFrame) -> DataFrame:
    """Hang each vertex's larger neighbours under the smallest vertex it knows."""
    known = edges.select(F.col("hi").alias("v"), F.col("lo").alias("w")).unionByName(
        edges.select(F.col("lo").alias("v"), F.col("lo").alias("w"))
    )
    least = known.groupBy("v").agg(F.min("w").alias("m"))
    return edges.join(least, F.col("lo") == F.col("v")).select("hi", F.col("m").alias("lo")).distinct()


def _under_smaller(edges: DataFrame) -> DataFrame:
    """Hang each vertex and its smaller neighbours under the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m")).withColumnRenamed("hi", "v")
    moved = edges.join(least, F.col("hi") == F.col("v")).where(F.col("lo") != F.col("m"))
    return (
        least.select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .unionByName(moved.select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    """Row count and order-free hash of the edges, to see whether a round changed them."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
    return row[0], row[1]


def _all_present(cols: Sequence[str]) -> Column:
    condition = F.lit(True)
    for c in cols:
        condition = condition & F.col(c).isNotNull()
    return condition
