"""When each request of all runs may go out to the one site that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikistow.functions.scans import running_max_before, running_sum


def request_schedule(runs: DataFrame, cutoff: DataFrame, limited: DataFrame, gap_micros: int = 1_000_000) -> DataFrame:
    """The earliest time for each request: ``run_id, ns_ord, batch_no, pos, kind, send_at``.

    All requests form one queue: runs in order, then namespaces, each with its
    listing batches before its pages.  None goes out before its run starts, nor
    sooner than ``gap_micros`` after the one before it.

    A request's place in the queue follows from the number of requests of earlier
    runs and namespaces.  Only those counts are scanned in order, never the requests.
    ``runs`` has ``run_id, started_at, seq``.
    """
    scan = ["run_id", "ns_ord"]
    counts = (cutoff.select(*scan, F.lit(1).alias("_lists")).unionByName(limited.select(*scan, F.lit(0).alias("_lists")))
              .groupBy(*scan).agg(F.sum("_lists").alias("_lists"), F.count("*").alias("_n")))
    # As many rows per run as it has namespaces.
    earlier = Window.partitionBy("run_id").orderBy("ns_ord").rowsBetween(Window.unboundedPreceding, -1)
    scans = counts.withColumn("_in_run", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    sizes = runs.join(counts.groupBy("run_id").agg(F.sum("_n").alias("_n")), "run_id").select(
        "run_id", "seq", F.unix_micros("started_at").alias("_start"), "_n")
    queue = running_sum(sizes, [], "seq", {"_until": "_n"}).withColumn("_first", F.col("_until") - F.col("_n"))
    # The request at place i waits for the latest "start of a run up to its own, plus the gaps since that run's first request".
    queue = queue.withColumn("_lead", F.col("_start") - F.col("_first") * gap_micros)
    queue = running_max_before(queue, ["seq"], "_lead", "_before").select(
        "run_id", "_first", F.greatest("_lead", "_before").alias("_lead"))
    places = scans.join(queue, "run_id")
    # A scan keeps its batches without gaps, so their numbers are their places.
    listing = cutoff.select(*scan, "batch_no", F.lit(None).cast("int").alias("pos"), F.lit("listing").alias("kind"),
                            F.col("batch_no").cast("long").alias("_at"))
    pages = limited.join(counts.select(*scan, "_lists"), scan).select(
        *scan, "batch_no", "pos", F.lit("revision").alias("kind"), (F.col("_lists") + F.col("rank") - 1).alias("_at"))
    place = F.col("_first") + F.col("_in_run") + F.col("_at")
    return listing.unionByName(pages).join(places.select(*scan, "_first", "_in_run", "_lead"), scan).select(
        *scan, "batch_no", "pos", "kind", F.timestamp_micros(F.col("_lead") + place * gap_micros).alias("send_at"))
