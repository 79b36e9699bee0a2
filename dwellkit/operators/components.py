"""Connected components of an undirected graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every vertex of
    ``edges``, whose two columns hold comparable ids of one type.

    Each round links every vertex's larger neighbours to its smallest one, and
    then every vertex and its smaller neighbours to the smallest of these, until
    each component is a star around its smallest member. Path lengths shrink by
    a factor each round, so long chains take few rounds. Neighbours are never
    gathered: a round is aggregations and joins, and only a count and a checksum
    of the edges reach the driver. Every round is checkpointed.
    """
    a, b = edges.columns
    u, v, m = F.col("u"), F.col("v"), F.col("m")
    stars = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    before = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
        both = stars.unionByName(stars.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where(v > u).select(v.alias("u"), F.least(u, m).alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        inner = large.join(least, "u").where(v != m).select(v.alias("u"), m.alias("v"))
        stars = inner.unionByName(least.select("u", m.alias("v"))).distinct().checkpoint()
    members = stars.select(u.alias("node"), v.alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
