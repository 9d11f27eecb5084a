"""Archive a wiki site request by request: list, limit, fetch, decode, upsert.

All requests go through a ``RequestLog``, which keeps each answer as it arrives.  After a crash
the same call walks through the kept answers and sends only the requests that are left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow.functions import escape
from wikistow.operators import listing, merge, revisions
from wikistow.session import scratch_path
from wikistow.sources.request_log import RequestLog

_SCAN = ["run_id", "api_url", "user_agent", "namespaces", "page_limit"]
#: State of a listing: its place, the entries before this batch and hashes of the URLs asked for.
_STATE = ["ns_ord", "batch_no", "listed", "asked", "url"]


def scan_listings(log: RequestLog, scans: DataFrame) -> DataFrame:
    """List the namespaces of every scan, one after another, and return a row per batch asked for.

    ``scans`` has run_id, api_url, user_agent, namespaces and page_limit.  A listing ends like
    that of a landed run.  It fails as ``loop`` where its cursor leads back to a URL that it has
    asked for.  A failed listing ends its scan.  Each pass asks for the next batch of all scans.

    Columns: those of ``scans``, ns_ord, namespace, batch_no, url, status, body, error, failure,
    listed (entries in the batches before), allpages (the entries) and answered_at.
    """
    path, passes = scratch_path(log.spark, "listings"), 0
    turn = _open_listing(scans.select(*_SCAN, F.lit(0).alias("ns_ord")))
    while passes == 0 or not turn.isEmpty():
        answers = turn.join(log.follow(turn), ["run_id", "url"])
        _judge(answers).write.parquet(f"{path}/{passes}")
        turn = _next_turn(log.spark.read.parquet(f"{path}/{passes}"))
        passes += 1
    return log.spark.read.parquet(*[f"{path}/{i}" for i in range(passes)]).drop("asked", "next_url")


def _open_listing(scans: DataFrame) -> DataFrame:
    """The first request for the namespace at ``ns_ord``, for scans that have one there."""
    namespace = F.get("namespaces", F.col("ns_ord"))
    return scans.where(F.col("ns_ord") < F.size("namespaces")).select(
        *_SCAN, "ns_ord", F.lit(0).alias("batch_no"), F.lit(0).cast("long").alias("listed"),
        F.array().cast("array<bigint>").alias("asked"), escape.listing_url(F.col("api_url"), namespace).alias("url"))


def _judge(answers: DataFrame) -> DataFrame:
    """Decode a batch and find the URL that its listing goes on with, if any."""
    kept = [*_SCAN, "listed", "asked", "url", "status", "answer", "error", "answered_at"]
    body = F.when(F.trim("body") == "null", "{}").otherwise(F.col("body"))
    rows = answers.withColumns({"response_id": F.lit(0), "namespace": F.get("namespaces", F.col("ns_ord")),
                                "answer": F.col("body"), "body": body, "asked": F.array_append("asked", F.xxhash64("url"))})
    decoded = listing.decode_listing_rows(rows, kept)
    goes_on = (F.col("failure").isNull() & (F.coalesce("cont", F.lit("")) != "")
               & (F.col("page_limit") > F.col("listed") + F.col("entries")))
    following = escape.listing_url(F.col("api_url"), F.col("namespace"), F.col("cont"), F.col("apcontinue"))
    loops = F.array_contains("asked", F.xxhash64("next_url"))
    return (decoded.withColumn("next_url", F.when(goes_on, following))
            .withColumn("failure", F.when(loops, "loop").otherwise(F.col("failure")))
            .select(*_SCAN, "ns_ord", "namespace", "batch_no", "url", "status", F.col("answer").alias("body"), "error",
                    "failure", "listed", "entries", "allpages", "answered_at", "asked", "next_url"))


def _next_turn(batches: DataFrame) -> DataFrame:
    """What each scan asks for next: the following batch, or the next namespace's first."""
    good = batches.where("failure is null")
    further = good.where("next_url is not null").select(
        *_SCAN, "ns_ord", (F.col("batch_no") + 1).alias("batch_no"), (F.col("listed") + F.col("entries")).alias("listed"),
        "asked", F.col("next_url").alias("url"))
    opened = _open_listing(good.where("next_url is null").withColumn("ns_ord", F.col("ns_ord") + 1))
    return further.select(*_SCAN, *_STATE).unionByName(opened.select(*_SCAN, *_STATE))


@dataclass
class SiteArchive:
    """The archive after all scans, and what failed on the way."""

    archive: DataFrame
    #: run_id, ns_ord, namespace, batch_no, reason, error of each listing that failed.
    failed_listings: DataFrame
    #: The rejects of the archive job: slot, listed page id and title, and the reason.
    failed_pages: DataFrame


def archive_site(log: RequestLog, scans: DataFrame, base: DataFrame) -> SiteArchive:
    """Run ``scans`` in order of run_id against the log's site and write their pages over ``base``.

    Of each listing the first ``page_limit`` entries count, or all if it is 0 or less; a failed
    listing has none.  Listings end before the first page is fetched.
    """
    batches = scan_listings(log, scans)
    failed = batches.where("failure is not null")
    entries = batches.join(failed.select("run_id", "ns_ord"), ["run_id", "ns_ord"], "left_anti").select(
        *_SCAN, "ns_ord", "namespace", "batch_no", "listed", F.posexplode("allpages").alias("pos", "entry"))
    slots = entries.where("page_limit <= 0 or listed + pos < page_limit").select(
        "run_id", "ns_ord", "batch_no", "pos", "namespace", "user_agent", F.col("entry.pageid").alias("listed_page_id"),
        F.col("entry.title").alias("listed_title"),
        escape.revision_url(F.col("api_url"), F.coalesce("entry.title", F.lit(""))).alias("url"))
    answers = log.follow(slots).withColumnRenamed("answered_at", "fetched_at")
    landed = slots.join(answers, ["run_id", "url"]).withColumn("response_id", F.lit(0).cast("long"))
    # Scans have no start time of their own here: their ids alone give the order of writes.
    decoded = revisions.revision_decode(landed).withColumn("started_at", F.lit(None).cast("timestamp"))
    return SiteArchive(
        merge.apply_writes(base, revisions.archive_row(decoded)),
        failed.select("run_id", "ns_ord", "namespace", "batch_no", F.col("failure").alias("reason"), "error"),
        revisions.reject_split(decoded).drop("started_at"))
