"""Connected components of a link table, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.work import per_key, staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (a, b: long) with their component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Both keep
    components whole and end with each node linked to the smallest one.  The
    link table never grows, every step is one join on the node, and its result
    is written to the shared work folder.  Returns (node, component), without
    nodes that have no link; loops and repeated links do no harm.
    """
    edges = _settle(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi != lo"))
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("node", "other")
        least = per_key(both, ["node"], F.min("other").alias("best"))
        larger = both.join(least, "node").where("other > node").select(
            F.col("other").alias("hi"), F.least("best", "node").alias("lo"))
        star = _settle(larger)
        least = per_key(star, ["hi"], F.min("lo").alias("best"))
        smaller = star.join(least, "hi").select(F.explode(F.array(
            F.struct(F.col("lo").alias("hi"), F.col("best").alias("lo")),
            F.struct(F.col("hi"), F.col("best").alias("lo")))).alias("e")).select("e.*")
        edges = _settle(smaller.where("hi != lo"))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct())


def _settle(edges: DataFrame) -> DataFrame:
    return staged(edges.distinct(), "links")
