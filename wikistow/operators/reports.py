"""Per-run and per-namespace reports on what the archive job did and cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikistow.functions import stamps
from wikistow.functions.scans import running_sum

SCAN = ["run_id", "ns_ord"]


def _counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def namespace_run_summary(guard: DataFrame, cutoff: DataFrame, limited: DataFrame,
                          rows: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per run and configured namespace: listing state, batches read, entries kept, stored, rejected."""
    out = guard
    for df, name in ((cutoff, "batches"), (limited, "kept"), (rows, "stored"), (rejects, "rejected")):
        out = out.join(_counts(df, SCAN, name), SCAN, "left")
    return out.select("run_id", "ns_ord", "namespace", "state",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("batches", "kept", "stored", "rejected")])


def run_report(settings: DataFrame, guard: DataFrame, limited: DataFrame,
               rows: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per run: finished or not, where its listing failed, entries kept, stored and rejected."""
    failed = guard.where(F.col("state") == "failed").groupBy("run_id").agg(
        F.min("ns_ord").alias("failed_ns_ord"))
    reasons = rejects.groupBy("run_id").agg(*[
        F.count(F.when(F.col("reason") == r, True)).alias(r) for r in ("transport", "decode", "no_revision")])
    stored = rows.groupBy("run_id").agg(F.count("*").alias("stored"),
                                        F.count_distinct("page_id").alias("pages"))
    out = (settings.select("run_id", "finished_at")
           .join(failed, "run_id", "left")
           .join(_counts(limited, ["run_id"], "kept"), "run_id", "left")
           .join(stored, "run_id", "left")
           .join(reasons, "run_id", "left"))
    state = (F.when(F.col("finished_at").isNull(), F.lit("stopped"))
             .when(F.col("failed_ns_ord").isNotNull(), F.lit("listing_failed")).otherwise(F.lit("ok")))
    zero = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("kept", "stored", "transport", "decode",
                                                          "no_revision", "pages")}
    return out.select("run_id", state.alias("state"), F.col("failed_ns_ord").cast("int"),
                      zero["kept"], zero["stored"], zero["transport"], zero["decode"],
                      zero["no_revision"], zero["pages"])


def request_counts(runs: DataFrame, listing: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per run: listing and revision requests, bytes received and transport failures.

    Every distinct landed response is one request, used by the job or not.
    """
    def per_run(df: DataFrame, requests: str) -> DataFrame:
        # Byte lengths are taken before the dedup, so bodies never enter the shuffle.
        distinct = df.select("response_id", "run_id", "status", F.octet_length("body").alias("_bytes")) \
            .dropDuplicates(["response_id"])
        return distinct.groupBy("run_id").agg(
            F.count("*").alias(requests),
            F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias(f"{requests}_bytes"),
            F.count(F.when(F.col("status").isNull(), True)).alias(f"{requests}_failures"))
    lst, rev = per_run(listing, "listing_requests"), per_run(revisions, "revision_requests")
    out = runs.select("run_id").join(lst, "run_id", "left").join(rev, "run_id", "left")

    def z(name: str):
        return F.coalesce(F.col(name), F.lit(0))

    return out.select(
        "run_id", z("listing_requests").alias("listing_requests"),
        z("revision_requests").alias("revision_requests"),
        (z("listing_requests_bytes") + z("revision_requests_bytes")).alias("body_bytes"),
        (z("listing_requests_failures") + z("revision_requests_failures")).alias("transport_failures"))


def request_rate_peaks(revisions: DataFrame) -> DataFrame:
    """Per run: revision requests, the peak count in any 60-second window, and the fetch span.

    The peak is taken over windows ``[t, t + 60 s)`` starting at each fetch.
    Fetches are grouped by run and whole minute, and each minute's group also
    receives a copy of the next minute's fetches, so every window is evaluated
    inside a group that spans at most two minutes of one run.
    """
    minute = 60_000_000
    fetches = revisions.select("response_id", "run_id", F.unix_micros("fetched_at").alias("t")) \
        .dropDuplicates(["response_id"]).withColumn("_minute", F.floor(F.col("t") / minute))
    own = fetches.withColumn("_own", F.lit(True))
    carried = fetches.withColumn("_minute", F.col("_minute") - 1).withColumn("_own", F.lit(False))
    frame = Window.partitionBy("run_id", "_minute").orderBy("t").rangeBetween(0, minute - 1)
    windows = own.unionByName(carried).withColumn("_in_window", F.count("*").over(frame))
    peaks = windows.where("_own").groupBy("run_id").agg(F.max("_in_window").alias("peak_per_minute"))
    totals = fetches.groupBy("run_id").agg(
        F.count("*").alias("requests"),
        ((F.max("t") - F.min("t")) / F.lit(1_000_000.0)).alias("span_seconds"))
    return totals.join(peaks, "run_id").select("run_id", "requests", "peak_per_minute", "span_seconds")


def archive_growth(ranked_runs: DataFrame, lww: DataFrame, base: DataFrame, base_rows: int) -> DataFrame:
    """Per run in run order: pages inserted, pages rewritten and archive size after it.

    A page's first write is an insert unless the prior archive held it; every
    other write is a rewrite.  The size after a run is the prior size plus the
    running total of inserts, a chunked running sum over run positions.
    """
    writes = lww.select("run_id", "page_id").join(ranked_runs.select("run_id", "seq"), ["run_id"])
    first = writes.groupBy("page_id").agg(F.min("seq").alias("seq"))
    inserted = (first.join(base.select("page_id"), "page_id", "left_anti")
                .groupBy("seq").agg(F.count("*").alias("inserted")))
    written = writes.groupBy("run_id").agg(F.count("*").alias("_written"))
    per_run = (ranked_runs.select("run_id", "seq").join(inserted, "seq", "left").join(written, "run_id", "left")
               .select("run_id", "seq", F.coalesce("inserted", F.lit(0)).alias("inserted"),
                       F.coalesce("_written", F.lit(0)).alias("_written")))
    totals = running_sum(per_run, [], "seq", {"_inserted_through": "inserted"})
    return totals.select(
        "run_id", F.col("seq").cast("int"), "inserted",
        (F.col("_written") - F.col("inserted")).alias("rewritten"),
        (F.lit(base_rows) + F.col("_inserted_through")).cast("long").alias("pages_after"))


def snapshot_publish(settings: DataFrame, report: DataFrame, runs: DataFrame, assets: DataFrame) -> DataFrame:
    """Decide, for every run that asks to publish, the tag, asset name and action.

    ``skipped`` when the run did not end ``ok``; otherwise ``replaced`` or
    ``clash`` (by the overwrite setting) when the tag and name already exist
    among published assets or were published by an earlier run, else
    ``uploaded``.
    """
    wanted = runs.where(F.col("release_upload")).select(
        "run_id", "started_at", "finished_at", "release_tag", "asset_name", "overwrite")
    tag = F.when(F.col("release_tag").isNotNull() & (F.col("release_tag") != ""), F.col("release_tag")) \
        .otherwise(stamps.snapshot_tag(F.col("finished_at")))
    decided = wanted.withColumn("_tag", tag).withColumn(
        "_name", F.when(F.col("asset_name").isNotNull() & (F.col("asset_name") != ""), F.col("asset_name"))
        .otherwise(F.concat(F.lit("archive-"), F.col("_tag"), F.lit(".zip"))))
    decided = decided.join(report.select("run_id", "state"), "run_id", "left")
    order = F.struct("started_at", "run_id")
    publishing = decided.where(F.col("state") == "ok")
    first = publishing.groupBy("_tag", "_name").agg(F.min(order).alias("_first"))
    existing = assets.select(F.col("release_tag").alias("_tag"), F.col("asset_name").alias("_name"),
                             F.lit(True).alias("_existing")).distinct()
    decided = decided.join(first, ["_tag", "_name"], "left").join(existing, ["_tag", "_name"], "left")
    exists = F.coalesce(F.col("_existing"), F.lit(False)) | (F.col("_first") < order)
    action = (F.when(F.coalesce(F.col("state"), F.lit("")) != "ok", F.lit("skipped"))
              .when(exists & F.coalesce(F.col("overwrite"), F.lit(False)), F.lit("replaced"))
              .when(exists, F.lit("clash")).otherwise(F.lit("uploaded")))
    return decided.select("run_id", F.col("_tag").alias("release_tag"), F.col("_name").alias("asset_name"),
                          action.alias("action"))
