"""Distributed connected components by alternating large-star and small-star steps.

Every step is a group-by and a join on node ids.  No node's neighbours are ever
gathered in one place: the smallest neighbour is a partial aggregate, and it is
joined back to the edges, where adaptive execution can split a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(least, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: ``node, component``.

    ``edges`` has two columns of one orderable type.  The component is named by
    its smallest node.  Edges with a null end and self-links are ignored; no
    edges give no rows.  Each round is written to the session's checkpoint
    folder, so a lost executor costs one round at most.
    """
    u, v = edges.columns
    pairs = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"), F.col(u).alias("a"), F.col(v).alias("b"))
    now = pairs.where("a != b").select("u", "v").distinct().checkpoint()
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen[0] == 0 or seen == state:
            break
        state = seen
        now = _small_star(_large_star(now)).checkpoint()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select("v", "v").distinct())
