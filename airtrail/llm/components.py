"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.llm.common import saved


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]


def components(links: DataFrame, name: str = "links") -> DataFrame:
    """Columns `node` and `root` for every node of `links` (columns `a` and `b`).

    The root is the smallest node of the component.  Large-star and small-star
    steps take turns: each links the neighbours of a node to the smallest of them.
    A chain halves with each turn, so the rounds grow with the logarithm of its
    length.  Neighbour lists are never gathered; a node's smallest neighbour is
    aggregated and joined back.  Each round is saved in the shared folder.
    """
    edges = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    seen = _digest(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = saved(large, name)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))).where("a <> b").distinct()
        edges = saved(small, name)
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
