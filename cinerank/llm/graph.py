"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (``a``, ``b``): ``node`` and ``component``, the smallest node it is connected with.

    Each round links every node's larger neighbours, then its smaller ones, to the smallest node
    near it, which halves distances about each time.  Every round is a grouped minimum and a join,
    written to the shared store.  An edge from a node to itself makes it a component of its own.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").filter("b >= a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        links = stored(joined.select("a", F.col("low").alias("b")).unionByName(
            joined.filter("b <= a").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
        before = now
