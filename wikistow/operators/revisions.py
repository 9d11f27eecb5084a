"""Revision steps: decode fetch responses, pair them with listed slots, split rows and rejects.

Each landed revision response is decoded once into flat columns: the
outcome, the page the archive takes (element 0 of the revisions of the
lowest-id page that has any) and that revision's main slot.  Everything
after that is joins on the listing slot ``(run_id, ns_ord, batch_no, pos)``
and on ``response_id``, both near-unique keys, so no page or title
concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikistow import schemas
from wikistow.functions import decode, stamps

SLOT = list(schemas.SLOT)

FLAT_COLUMNS = ["page_id", "page_ns", "title", "text", "rev_id", "parent_id", "rev_timestamp",
                "rev_sha1", "rev_size", "content_model", "content_format"]
_LONGS = {"page_id", "rev_id", "parent_id", "rev_size"}
_INTS = {"page_ns"}


DEDUP_COLUMNS = ["response_id", "run_id", "ns_ord", "batch_no", "pos", "namespace", "listed_page_id",
                 "listed_title", "status", "body", "error", "fetched_at"]


def response_dedup(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id; copies of a landed row are identical."""
    return responses.dropDuplicates(["response_id"]).select(*DEDUP_COLUMNS)


def revision_decode(responses: DataFrame) -> DataFrame:
    """Decode every landed revision response into its outcome and flat fields.

    ``outcome`` is ``transport`` (no status, no body or an error), ``decode``
    (empty body or not JSON of the revision shape), ``no_revision`` (no page
    in ``query.pages`` has a revision) or ``ok``; the HTTP status is not
    otherwise checked.  A body of JSON ``null`` reads as an empty object.
    ``pages`` counts the entries of ``query.pages`` (NULL for transport and
    decode failures).  The flat fields (page_id, page_ns, title, text, rev_id,
    parent_id, rev_timestamp, rev_sha1, rev_size, content_model,
    content_format, revisions) are NULL where absent.  Landed copies are
    decoded like any row; ``distinct_responses`` or the pairing by slot
    collapses them.
    """
    parsed = decode.parse_revision(F.col("body"))
    transport = decode.transport_failed(F.col("status"), F.col("error"), F.col("body"))
    bad = decode.undecodable_revision(F.col("body"), parsed)
    pages = parsed["query"]["pages"]
    page = decode.chosen_page(pages)
    revision = F.get(page["revisions"], 0)
    main = revision["slots"]["main"]
    outcome = (F.when(transport, F.lit("transport")).when(bad, F.lit("decode"))
               .when(page.isNull(), F.lit("no_revision")).otherwise(F.lit("ok")))
    usable = outcome == "ok"
    fields = {
        "page_id": page["pageid"], "page_ns": page["ns"], "title": decode.text(page["title"]), "text": decode.text(main["*"]),
        "rev_id": revision["revid"], "parent_id": revision["parentid"], "rev_timestamp": decode.text(revision["timestamp"]),
        "rev_sha1": decode.text(revision["sha1"]), "rev_size": revision["size"],
        "content_model": decode.text(main["contentmodel"]), "content_format": decode.text(main["contentformat"]),
    }
    return responses.select(
        "response_id", *SLOT, "namespace", "listed_page_id", "listed_title", "status", "fetched_at",
        outcome.alias("outcome"),
        F.when(~transport & ~bad, decode.length(pages)).cast("int").alias("pages"),
        *[F.when(usable, v).alias(k) for k, v in fields.items()],
        F.when(usable, F.size(page["revisions"])).cast("int").alias("revisions"))


def distinct_responses(decoded: DataFrame) -> DataFrame:
    """Decoded responses, one row per distinct response_id."""
    return decoded.dropDuplicates(["response_id"])


def latest_revision(decoded: DataFrame) -> DataFrame:
    """The page and revision each usable response gives the archive."""
    return decoded.where(F.col("outcome") == "ok").select(
        "response_id", "page_id", "page_ns", "title", "rev_id", "revisions")


def main_slot_flatten(decoded: DataFrame) -> DataFrame:
    """Chosen page, its revision and its main slot as eleven flat columns (absent -> NULL)."""
    return decoded.where(F.col("outcome") == "ok").select("response_id", *FLAT_COLUMNS)


def zero_defaults(flat: DataFrame) -> DataFrame:
    """Replace absent fields by zero values: numbers by 0, text by ''; nothing stays NULL."""
    out = []
    for name in flat.columns:
        if name in _LONGS:
            out.append(F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name))
        elif name in _INTS:
            out.append(F.coalesce(F.col(name), F.lit(0)).alias(name))
        elif name in FLAT_COLUMNS:
            out.append(F.coalesce(F.col(name), F.lit("")).alias(name))
        else:
            out.append(F.col(name))
    return flat.select(*out)


def title_lookup_join(limited: DataFrame, decoded: DataFrame) -> DataFrame:
    """Pair every kept listing entry with the landed response of its fetch.

    The response is the one landed for the same slot; when several distinct
    responses share a slot the greatest response_id counts, and landed copies
    of one response collapse to one.  Entries without a response keep a NULL
    response_id and outcome.  Titles are not compared, so a response whose
    title differs in case or form still pairs.  The decoded outcome and fields
    come along, so one shuffle by slot serves pairing, dedup and attachment.
    """
    newest = Window.partitionBy(*SLOT).orderBy(F.col("response_id").desc())
    fields = decoded.select(*SLOT, "response_id", "outcome", "fetched_at", *FLAT_COLUMNS)
    per_slot = fields.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")
    return limited.join(per_slot, SLOT, "left")


def reject_split(attached: DataFrame) -> DataFrame:
    """Kept entries whose fetch failed, with the reason; they skip the archive.

    ``reason`` is ``transport`` when there is no response or it failed in
    transport, else ``decode`` or ``no_revision``.  Columns are those of the
    rejects table, then the run's ``started_at`` for ordering attempts.
    """
    reason = F.when(F.col("outcome").isNull() | (F.col("outcome") == "transport"), F.lit("transport")) \
        .otherwise(F.col("outcome"))
    return attached.where(F.col("outcome").isNull() | (F.col("outcome") != "ok")).select(
        *SLOT, "namespace", "listed_page_id", "listed_title", reason.alias("reason"), "started_at")


ROW_COLUMNS = SLOT + schemas.ARCHIVE_COLUMNS
REJECT_COLUMNS = schemas.REJECTS.fieldNames()


def archive_row(attached: DataFrame) -> DataFrame:
    """The archive row each successful fetch writes.

    Values come from the response with absent fields zeroed; ``namespace`` is
    the namespace the run requested, and ``retrieved_at`` is the fetch time in
    UTC to the second.  Slot columns, ``response_id``, ``fetched_at`` and the
    listed id, title and the response's own namespace (``page_ns``) are kept
    for the audits, with the run's ``started_at`` for write order.
    """
    ok = attached.where(F.col("outcome") == "ok")
    flat = zero_defaults(ok.select(
        *SLOT, "response_id", "fetched_at", "listed_page_id", "listed_title", "started_at",
        F.col("page_ns").alias("_raw_page_ns"), "namespace", *FLAT_COLUMNS))
    return flat.select(
        *SLOT, "page_id", "namespace", "title", "text", "rev_id", "parent_id", "rev_timestamp",
        "rev_sha1", "rev_size", "content_model", "content_format",
        stamps.retrieved_at(F.col("fetched_at")).alias("retrieved_at"),
        "response_id", "fetched_at", "listed_page_id", "listed_title", "started_at",
        F.col("_raw_page_ns").alias("page_ns"))
