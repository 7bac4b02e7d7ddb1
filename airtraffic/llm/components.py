"""Connected groups of a large graph, by alternating star contractions.

Each pass re-links every node's neighbours to the smallest node it knows, so long chains
shorten geometrically and every group ends as a star around its smallest node. A pass is
two grouped minima and two joins of written tables; no group is gathered in one task, and
adaptive execution can split the join of a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two long columns, a and b; direction, repeats, self-links and links with
    a null end don't matter. Returns (node, component) for each node that has a link to another
    node, itself included; nodes without such a link don't appear.
    """
    edges = _tidy(links.select("a", "b"))
    before = None
    while (state := _state(edges)) != before:
        before = state
        edges = _small_star(_large_star(edges))
    members = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _tidy(links: DataFrame) -> DataFrame:
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    return stored(pairs.distinct(), "links")


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them: equal when a pass changed nothing."""
    sums = [F.sum(F.pmod(F.xxhash64("hi", "lo", F.lit(k)), F.lit(1 << 31))) for k in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *sums).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node that it knows."""
    lowest = stored(edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("lowest")), "lowest")
    moved = edges.join(lowest, F.col("lo") == F.col("node"), "left")
    return _tidy(moved.select(F.col("hi").alias("a"), F.coalesce("lowest", "lo").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = stored(edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("lowest")), "lowest")
    moved = edges.join(lowest, F.col("hi") == F.col("node")).select(F.col("lo").alias("a"), F.col("lowest").alias("b"))
    return _tidy(moved.unionByName(lowest.select(F.col("node").alias("a"), F.col("lowest").alias("b"))))
