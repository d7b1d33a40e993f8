"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of one sortable type, a link per row in either direction.
    Links to itself and links with a null are ignored; repeated links change nothing.
    Returns ``node, root``, a row per node that has a link (the root included).

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    node it knows.  The number of rounds grows with the logarithm of the component size, no
    component is ever gathered in one place, and each round ends in the shared checkpoint
    folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges, seen = checkpoint(edges), None
    while (now := _signature(edges)) != seen:
        edges, seen = checkpoint(_small_star(_large_star(edges))), now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours and itself to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("root"))
    moved = edges.join(smallest, "u").where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return moved.union(smallest).distinct()
