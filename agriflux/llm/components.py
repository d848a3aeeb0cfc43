"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agriflux.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with its component's smallest node: ``node, component``.

    Alternating star contraction: each node hands its larger neighbours to its smallest one, then
    its smaller ones, until only stars around the smallest nodes are left. Chains shorten by half
    or more each time, so even long ones take few passes. Each pass is written to the shared
    folder, which keeps lineage short and survives lost executors. Joins shuffle, as written links
    take up far less room than in memory: sending them to every task could fill the driver. Nodes
    without a link to another node, and null nodes, are not returned.
    """
    edges = (links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    edges, before = materialize(edges), None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = materialize(_small_stars(_large_stars(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _large_stars(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("b"), F.least("a", "least").alias("least"))
    return edges.join(least.hint("merge"), "b").select("a", F.col("least").alias("b")).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least.hint("merge"), "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
