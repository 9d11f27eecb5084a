"""Connected components of a large graph given as an edge table.

Every node takes the smallest id it can reach.  Each round links the larger
neighbours of a node to its smallest one (large star), then the smaller ones
(small star); the number of edges never grows, and the rounds needed rise with
the logarithm of the longest path.  Rounds are written to the shared checkpoint
folder, so a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow.session import stage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a").where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger id ``a`` to the smaller ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every id found in the columns ``a`` and ``b`` of ``edges``.

    Repeated edges and edges from a node to itself are allowed; NULL ends are ignored.
    """
    now = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct(), "components")
    mark = None
    while True:
        now = stage(_small_star(_large_star(now)), "components")
        # The sum of the smaller ends falls with every change, so it only stays the same at the end.
        new = now.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")),
                      F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    linked = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return linked.unionByName(linked.select(F.col("component").alias("node"), "component").distinct())
