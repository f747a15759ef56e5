"""Connected components of a graph of long ids, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import settled


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, from edges ``a``, ``b``.

    Each round links every node's neighbours to its smallest one, first the
    larger neighbours and then the smaller. The graph becomes one star per
    component after few rounds, about the logarithm of its diameter. Nodes
    without an edge to another node are not returned.
    """
    edges = settled(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")).toDF("a", "b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a <> b").distinct()
        smaller = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = smaller.groupBy("a").agg(F.min("b").alias("least"))
        linked = smaller.join(least, "a").select(F.col("b").alias("x"), "least", "a")
        edges = settled(
            linked.select(F.explode(F.array("x", "a")).alias("a"), F.col("least").alias("b")).filter("a <> b").distinct(),
            "edges",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
