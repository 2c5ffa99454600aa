"""Connected components of large graphs of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach, as ``node`` and ``component``.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest neighbour, then its smaller ones. Paths shrink
    fast, so long chains take few rounds. Each round is checkpointed.
    """
    edges = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").where("b > m").select("b", "m").union(least)
        edges = checkpointed(near.toDF("a", "b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
