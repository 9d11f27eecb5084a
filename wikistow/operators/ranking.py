"""The importance of titles, from the link graph of the archived wiki."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow.session import stage

#: Share of a title's rank that follows its links.
DAMPING = 0.85
#: Steps over the graph in one job.
STEPS = 4


def page_rank(archive: DataFrame, links: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Rank every archived or linked title: ``title, rank, archived``.

    Rank reaches a title evenly through its links; titles that link to none
    share theirs with all.  Repeated links count once, links from a title to
    itself not at all.  Ranks sum to 1, and each is right to ``tolerance`` of its value.
    """
    # Titles without links only scale all ranks alike, so they need no sum of their own: it is enough to
    # add up what one unit per title passes on in 0, 1, 2, ... steps, and to divide by the total in the end.
    stored = archive.select("title").distinct().withColumn("archived", F.lit(True))
    titles = stored.join(links.select(F.col("target_title").alias("title")).distinct(), "title", "full").select(
        "title", F.coalesce("archived", F.lit(False)).alias("archived"), F.monotonically_increasing_id().alias("id"))
    titles = stage(titles, "titles")
    number = titles.select("title", "id")
    edges = (links.join(archive.select("page_id", "title"), "page_id").where("title <> target_title")
             .select("title", "target_title").distinct()
             .join(number.withColumnRenamed("id", "source"), "title")
             .join(number.select(F.col("title").alias("target_title"), F.col("id").alias("target")), "target_title"))
    edges = stage(edges.select("source", "target"), "title-links")
    out = edges.groupBy("source").agg((F.lit(DAMPING) / F.count("*")).alias("weight"))
    # Kept in memory by source, so that no step moves the links again.
    edges = edges.join(out, "source").repartition("source").persist(StorageLevel.MEMORY_AND_DISK)
    ranks = titles.select("id", F.lit(1.0).alias("rank"), F.lit(1.0).alias("passed"))
    while True:
        for _ in range(STEPS):
            passed = (edges.join(ranks.select(F.col("id").alias("source"), "passed"), "source")
                      .groupBy(F.col("target").alias("id")).agg(F.sum(F.col("passed") * F.col("weight")).alias("_next")))
            ranks = ranks.withColumnRenamed("passed", "_last").join(passed, "id", "left").select(
                "id", (F.col("rank") + F.coalesce("_next", F.lit(0.0))).alias("rank"),
                F.coalesce("_next", F.lit(0.0)).alias("passed"), "_last")
            last, ranks = ranks, ranks.drop("_last")
        last = stage(last, "ranks")
        ranks = last.drop("_last")
        # What a step passes on shrinks at least by this factor in every later step, which bounds all that is still missing.
        shrinks, left = last.agg(F.max(F.try_divide("passed", "_last")), F.max(F.col("passed") / F.col("rank"))).first()
        if not left or (shrinks < 1 and left * shrinks / (1 - shrinks) <= tolerance):
            break
    edges.unpersist()
    total = ranks.agg(F.sum("rank")).first()[0] or 1.0
    return titles.join(ranks, "id").select("title", (F.col("rank") / F.lit(total)).alias("rank"), "archived")
