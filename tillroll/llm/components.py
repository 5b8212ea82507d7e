"""Connected components of a graph of links, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.workspace import Workspace


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Join every node's neighbours (only the larger, or only the smaller ones) to the
    smallest node among them and the node itself."""
    both = edges.union(edges.select("v", "u")) if larger else edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = both.join(least, "u")
    if larger:
        found = linked.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        found = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
    return found.filter("u != v").distinct()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of the links (u, v): the smallest node reachable.

    Alternates two steps that hang neighbours on smaller nodes until every node hangs on
    the smallest of its component; the number of steps grows with the logarithm of the
    nodes. Each pair of steps is written, so a lost executor costs one of them.
    Nodes without a link to another node have no row.
    """
    edges = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    seen, turn = None, 0
    while True:
        edges = work.save(edges, f"links-{turn}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen or not now[0]:
            break
        seen, turn = now, turn + 1
        edges = _stars(_stars(edges, larger=True), larger=False)
    hung = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return hung.union(edges.select("v", "v").distinct())
