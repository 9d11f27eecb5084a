"""Listing steps: decode responses, apply the paging stop rule, guard, union and limit.

A run lists each configured namespace by following continuation cursors,
one batch after another.  The batches of one namespace scan are landed as
rows keyed by ``(run_id, ns_ord, batch_no)``; these operators reconstruct
what the sequential scan would have read and kept, using only per-batch
features (entry counts and cursors), so page text never enters a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikistow.functions import decode, escape
from wikistow.functions.scans import running_sum

SCAN = ("run_id", "ns_ord")
BATCH = ("run_id", "ns_ord", "batch_no")


def listing_decode(responses: DataFrame) -> DataFrame:
    """Decode each distinct landed listing response (see ``decode_listing_rows``)."""
    return decode_listing_rows(responses).dropDuplicates(["response_id"])


def decode_listing_rows(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode every landed listing response, landed copies included.

    Columns: response_id, run_id, ns_ord, namespace, batch_no, failure,
    has_query, entries, cont, apcontinue, plus ``allpages`` (the decoded
    entries) for the later steps.  ``failure`` is ``transport`` (no status or
    an error), ``status`` (not 200), ``decode`` (not one JSON object of the
    listing shape) or NULL.  Columns named in ``keep`` come along.
    """
    parsed = decode.parse_listing(F.col("body"))
    failure = (F.when(decode.transport_failed(F.col("status"), F.col("error")), F.lit("transport"))
               .when(F.col("status") != 200, F.lit("status"))
               .when(decode.undecodable_listing(F.col("body"), parsed), F.lit("decode")))
    decoded = responses.select(
        "response_id", "run_id", "ns_ord", "namespace", "batch_no", parsed.alias("_p"), failure.alias("failure"),
        F.json_object_keys("body").alias("_keys"), *[c for c in keep if c != "run_id"])
    ok = F.col("failure").isNull()
    query = F.col("_p.query")
    return (decoded.select(
        "response_id", "run_id", "ns_ord", "namespace", "batch_no", "failure",
        F.when(ok, F.coalesce(F.array_contains("_keys", "query"), F.lit(False))).alias("has_query"),
        F.when(ok, decode.length(query["allpages"])).cast("int").alias("entries"),
        F.when(ok, decode.text(F.col("_p")["continue"]["continue"])).alias("cont"),
        F.when(ok, decode.text(F.col("_p")["continue"]["apcontinue"])).alias("apcontinue"),
        F.when(ok, F.transform(query["allpages"], lambda e: F.struct(
            e["pageid"].alias("pageid"), e["ns"].alias("ns"), decode.text(e["title"]).alias("title")))).alias("allpages"),
        *[c for c in keep if c != "run_id"]))


def _latest_per_batch(decoded: DataFrame) -> DataFrame:
    # Several distinct responses for one batch: the greatest response_id counts;
    # landed copies of one response collapse here too.
    newest = Window.partitionBy(*BATCH).orderBy(F.col("response_id").desc())
    return decoded.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")


def continuation_cutoff(decoded: DataFrame, namespaces: DataFrame, settings: DataFrame) -> DataFrame:
    """Keep, per run and namespace, the batches a sequential scan would have read.

    Walking batches from 0, a batch is kept up to and including the first one
    that failed, has no cursor, has an empty cursor, or brings the running
    entry count to the run's page limit; with a limit of zero or less only
    batch 0 is read.  A missing batch number ends the walk before the gap.

    One chunked running sum per scan gives, for each batch, the entries, the
    batches and the hard stops up to it; a batch is kept when all batches
    before it are present, none of them stopped and the limit was not yet
    reached.

    Columns: run_id, ns_ord, namespace, batch_no, entries, failed, plus the
    internal columns the later steps use (response, cursor, entries before the
    batch, page limit, API URL, run start).  The decoded entries stay behind.
    """
    run = settings.select("run_id", "page_limit", "api_url", "started_at")
    batches = (_latest_per_batch(decoded.where(F.col("batch_no") >= 0).drop("allpages")).drop("namespace")
               .join(namespaces, list(SCAN)).join(run, ["run_id"]))
    failed = F.col("failure").isNotNull()
    hard_stop = failed | F.col("cont").isNull() | (F.col("cont") == "")
    batches = batches.select(
        "*", failed.alias("failed"), F.when(failed, F.lit(0)).otherwise(F.col("entries")).cast("int").alias("_n"),
        F.lit(1).alias("_one"), hard_stop.cast("int").alias("_stop")).drop("entries") \
        .withColumnRenamed("_n", "entries")
    walked = running_sum(batches, list(SCAN), "batch_no",
                         {"_through": "entries", "_present": "_one", "_stops": "_stop"})
    limit = F.col("page_limit")
    before = F.col("_through") - F.col("entries")
    kept = walked.where(
        (F.col("_present") == F.col("batch_no") + 1)
        & (F.col("_stops") - F.col("_stop") == 0)
        & F.when(limit > 0, before < limit).otherwise(F.col("batch_no") == 0))
    return kept.select(
        "run_id", "ns_ord", "namespace", "batch_no", "entries", "failed",
        "response_id", "cont", "apcontinue", "page_limit", "api_url", "started_at",
        before.cast("int").alias("entries_before"))


CUTOFF_COLUMNS = ["run_id", "ns_ord", "namespace", "batch_no", "entries", "failed"]


def listing_guard(namespaces: DataFrame, cutoff: DataFrame) -> DataFrame:
    """State of each configured namespace of each run.

    ``failed``: the run's lowest ns_ord with a failed kept batch, where the run
    stopped; ``dropped``: every later namespace of that run; ``missing``: a
    namespace before any failure with no landed batch 0; otherwise ``kept``.
    """
    first_failure = cutoff.where("failed").groupBy("run_id").agg(F.min("ns_ord").alias("_failed_ord"))
    started = cutoff.where("batch_no = 0").select(*SCAN, F.lit(True).alias("_started"))
    state = (F.when(F.col("ns_ord") == F.col("_failed_ord"), F.lit("failed"))
             .when(F.col("ns_ord") > F.col("_failed_ord"), F.lit("dropped"))
             .when(F.col("_started").isNull(), F.lit("missing"))
             .otherwise(F.lit("kept")))
    return (namespaces.join(first_failure, "run_id", "left").join(started, list(SCAN), "left")
            .select("run_id", "ns_ord", "namespace", state.alias("state")))


def within_page_limit(decoded: DataFrame, settings: DataFrame) -> DataFrame:
    """Decoded listing responses without the entries that lie beyond their run's page limit in any case.

    A limit is counted over the whole namespace scan, so ``namespace_limit`` still decides what is kept.
    Most of the entries of long batches go here, before anything is moved.
    """
    limits = settings.where("page_limit > 0").select("run_id", F.col("page_limit").alias("_limit"))
    first = F.when(F.col("_limit").isNull(), F.col("allpages")).otherwise(F.slice("allpages", 1, F.col("_limit")))
    return decoded.join(limits, "run_id", "left").withColumn("allpages", first).drop("_limit")


def listing_union(cutoff: DataFrame, guard: DataFrame, decoded: DataFrame) -> DataFrame:
    """All entries of the kept batches of kept namespaces, with positions, duplicates kept.

    ``decoded`` has the entries of every landed response, copies included.

    Columns: run_id, ns_ord, namespace, batch_no, pos, listed_page_id,
    listed_title, entry_ns, plus ``rank`` (1-based position in the namespace
    scan), the run's page limit, API URL and start time.  The rank is the entry count of
    the earlier batches plus the position, so no window over entries is needed.
    """
    kept = guard.where(F.col("state") == "kept").select(*SCAN)
    answer = F.struct("response_id").alias("_answer")  # unlike bare ids, equal to each other also if NULL
    pages = decoded.select(*BATCH, answer, "allpages").dropDuplicates([*BATCH, "_answer"])
    # Listings compress so well that their files look small enough to broadcast, which their entries are not.
    batches = (cutoff.where(~F.col("failed")).join(kept, list(SCAN)).withColumn("_answer", answer)
               .join(pages.hint("merge"), [*BATCH, "_answer"]))
    entries = batches.select(
        "run_id", "ns_ord", "namespace", "batch_no", "entries_before", "page_limit", "api_url", "started_at",
        F.posexplode("allpages").alias("pos", "entry"))
    return entries.select(
        "run_id", "ns_ord", "namespace", "batch_no", F.col("pos").cast("int").alias("pos"),
        F.col("entry.pageid").alias("listed_page_id"), F.col("entry.title").alias("listed_title"),
        F.col("entry.ns").alias("entry_ns"),
        (F.col("entries_before") + F.col("pos") + 1).cast("int").alias("rank"),
        "page_limit", "api_url", "started_at")


UNION_COLUMNS = ["run_id", "ns_ord", "namespace", "batch_no", "pos", "listed_page_id", "listed_title", "entry_ns"]


def namespace_limit(union: DataFrame) -> DataFrame:
    """Keep the first ``page_limit`` entries of each namespace scan in server order.

    A limit of zero or less keeps every entry of the single batch read.
    Pages whose fetch later fails still use a slot.
    """
    return union.where((F.col("page_limit") <= 0) | (F.col("rank") <= F.col("page_limit")))


LIMIT_COLUMNS = UNION_COLUMNS + ["rank"]


def listing_ns_mismatch(union: DataFrame) -> DataFrame:
    """Entries whose own namespace differs from the namespace the run requested."""
    return union.where(~F.col("entry_ns").eqNullSafe(F.col("namespace"))).select(
        "run_id", "ns_ord", "batch_no", "pos", "namespace", "entry_ns", "listed_page_id")


def cursor_cycles(decoded: DataFrame) -> DataFrame:
    """Batches whose cursor repeats one of an earlier batch of the same namespace scan.

    A sequential scan would loop forever on such a cursor.  Columns: run_id,
    ns_ord, batch_no, apcontinue, first_batch_no (the lowest earlier batch with
    the same cursor, compared exactly).
    """
    usable = _latest_per_batch(decoded.where(F.col("failure").isNull())) \
        .where(F.col("apcontinue").isNotNull()).select(*BATCH, "apcontinue")
    first = usable.groupBy(*SCAN, "apcontinue").agg(F.min("batch_no").alias("first_batch_no"))
    return (usable.join(first, [*SCAN, "apcontinue"])
            .where(F.col("batch_no") > F.col("first_batch_no"))
            .select(*BATCH, "apcontinue", "first_batch_no"))


def fetch_queue(limited: DataFrame) -> DataFrame:
    """Distinct titles each run must fetch, with their first slot and slot count."""
    first = F.min(F.struct("ns_ord", "batch_no", "pos")).alias("_first")
    return (limited.groupBy("run_id", "listed_title").agg(first, F.count("*").cast("int").alias("slots"))
            .select("run_id", "listed_title", "_first.ns_ord", "_first.batch_no", "_first.pos", "slots"))


def request_urls(cutoff: DataFrame, limited: DataFrame) -> DataFrame:
    """The escaped request URL of every kept listing batch and every kept entry's fetch."""
    previous = cutoff.select(*SCAN, (F.col("batch_no") + 1).alias("batch_no"),
                             F.col("cont").alias("_prev_cont"), F.col("apcontinue").alias("_prev_ap"))
    listing = cutoff.join(previous, list(BATCH), "left").select(
        *BATCH, F.lit(None).cast("int").alias("pos"), F.lit("listing").alias("kind"),
        F.when(F.col("batch_no") > 0,
               escape.listing_url(F.col("api_url"), F.col("namespace"), F.col("_prev_cont"), F.col("_prev_ap")))
        .otherwise(escape.listing_url(F.col("api_url"), F.col("namespace"))).alias("url"))
    revision = limited.select(
        *BATCH, "pos", F.lit("revision").alias("kind"),
        escape.revision_url(F.col("api_url"), F.col("listed_title")).alias("url"))
    return listing.unionByName(revision)


def run_failures(namespaces: DataFrame, guard: DataFrame, cutoff: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per run that a listing failure ended.

    ``ns_ord``, ``namespace`` and ``batch_no`` say where; ``reason`` and
    ``message`` why (the transport error, or the HTTP status with the body);
    ``undone`` lists the failed namespace and all after it, in order.
    """
    failed = guard.where("state = 'failed'").select("run_id", "ns_ord", "namespace")
    batch = cutoff.where("failed").select("run_id", "ns_ord", "batch_no", "response_id")
    # Only messages for a bad status quote the body, so those of good answers, long listings, are not moved.
    body = F.when(F.col("status") != 200, F.col("body")).alias("body")
    answers = responses.select("response_id", "status", body, "error").dropDuplicates(["response_id"])
    reason = (F.when(decode.transport_failed(F.col("status"), F.col("error")), "transport")
              .when(F.col("status") != 200, "status").otherwise("decode"))
    message = (F.when(F.col("reason") == "transport", F.col("error"))
               .when(F.col("reason") == "status", F.concat(F.lit("unexpected status code: "), F.col("status").cast("string"),
                                                           F.lit(", "), F.coalesce("body", F.lit("")))))
    # A run's namespaces are one row of its settings, so this list is as short as that array.
    later = (namespaces.select("run_id", F.col("ns_ord").alias("_ord"), F.col("namespace").alias("_ns"))
             .join(failed.select("run_id", "ns_ord"), "run_id").where("_ord >= ns_ord")
             .groupBy("run_id").agg(F.sort_array(F.collect_list(F.struct("_ord", "_ns"))).alias("_later")))
    return (failed.join(batch, ["run_id", "ns_ord"]).join(answers, "response_id").join(later, "run_id")
            .withColumn("reason", reason).withColumn("message", message)
            .select("run_id", "ns_ord", "namespace", "batch_no", "reason", "message",
                    F.col("_later._ns").alias("undone")))
