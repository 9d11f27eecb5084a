"""Archive jobs and reports over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed tables
(``archive_runs``, ``listing_responses``, ``revision_responses``,
``archive_base``, ``release_assets``, ``wiki_namespaces``) and returns a
DataFrame with the columns its docstring lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikistow import schemas
from wikistow.operators import (audits, links, listing, ranking, reports, revisions, schedule, search, settings,
                                templates, timeline)
from wikistow.plans.model import ArchiveModel
from wikistow.session import stage

ARCHIVE = schemas.ARCHIVE_COLUMNS
SLOT = list(schemas.SLOT)


def _model(spark: SparkSession, root: str) -> ArchiveModel:
    return ArchiveModel.shared(spark, root)


# -- settings ----------------------------------------------------------------
def run_settings(spark: SparkSession, root: str) -> DataFrame:
    """Effective settings per run: run_id, namespaces, page_limit, one_batch, user_agent, api_url."""
    return _model(spark, root).settings.select(
        "run_id", "namespaces", "page_limit", "one_batch", "user_agent", "api_url")


def namespace_select(spark: SparkSession, root: str) -> DataFrame:
    """Each run's effective namespaces as ordered rows: run_id, ns_ord, namespace."""
    return _model(spark, root).namespaces


def run_settings_check(spark: SparkSession, root: str) -> DataFrame:
    """Setting problems a run would silently act on: run_id, issue."""
    m = _model(spark, root)
    return settings.run_settings_check(m.settings, m.tables.wiki_namespaces)


# -- listing -------------------------------------------------------------------
def listing_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct listing response decoded: entry count, cursor and failure class."""
    return _model(spark, root).listing_decoded.drop("allpages")


def continuation_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """The listing batches each namespace scan read before its stop rule fired."""
    return _model(spark, root).cutoff.select(*listing.CUTOFF_COLUMNS)


def listing_guard(spark: SparkSession, root: str) -> DataFrame:
    """State of each configured namespace: kept, missing, failed or dropped."""
    return _model(spark, root).guard


def listing_union(spark: SparkSession, root: str) -> DataFrame:
    """All entries of kept batches of kept namespaces, with positions."""
    return _model(spark, root).union.select(*listing.UNION_COLUMNS)


def namespace_limit(spark: SparkSession, root: str) -> DataFrame:
    """The first page_limit entries of each namespace scan, with their rank."""
    return _model(spark, root).limited.select(*listing.LIMIT_COLUMNS)


def listing_ns_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Listed entries whose own namespace differs from the requested one."""
    return listing.listing_ns_mismatch(_model(spark, root).union)


def cursor_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Listing cursors that repeat within one namespace scan."""
    return listing.cursor_cycles(_model(spark, root).listing_decoded)


def fetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles each run must fetch, with first slot and slot count."""
    return listing.fetch_queue(_model(spark, root).limited)


def request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Escaped request URLs of every kept listing batch and kept entry fetch."""
    m = _model(spark, root)
    return listing.request_urls(m.cutoff, m.limited)


# -- revisions -------------------------------------------------------------------
def response_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Revision responses with landed copies collapsed to one row per response_id."""
    return revisions.response_dedup(_model(spark, root).tables.revision_responses)


def revision_decode(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every distinct revision response: response_id, outcome, pages."""
    return _model(spark, root).revisions.select("response_id", "outcome", "pages")


def latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """The page and revision each usable response gives the archive."""
    return revisions.latest_revision(_model(spark, root).revisions)


def main_slot_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Chosen page, revision and main slot flattened to eleven columns (NULL where absent)."""
    return revisions.main_slot_flatten(_model(spark, root).revisions)


def zero_defaults(spark: SparkSession, root: str) -> DataFrame:
    """The flattened fields with absent values replaced by 0 or ''."""
    return revisions.zero_defaults(revisions.main_slot_flatten(_model(spark, root).revisions))


def title_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Every kept entry paired with its landed fetch response (NULL when none)."""
    return _model(spark, root).paired.select(*SLOT, "listed_title", "response_id")


def reject_split(spark: SparkSession, root: str) -> DataFrame:
    """Kept entries whose fetch failed, with the reason."""
    return _model(spark, root).rejects.select(*revisions.REJECT_COLUMNS)


def archive_row(spark: SparkSession, root: str) -> DataFrame:
    """The archive row each successful fetch writes, with its slot."""
    return _model(spark, root).rows.select(*revisions.ROW_COLUMNS)


def utc_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Fetch times as archive retrieval stamps and snapshot tags, in UTC."""
    from wikistow.functions import stamps
    fetched = _model(spark, root).tables.revision_responses.select("response_id", "fetched_at") \
        .dropDuplicates(["response_id"])
    return fetched.select("response_id", stamps.retrieved_at(F.col("fetched_at")).alias("retrieved_at"),
                          stamps.snapshot_tag(F.col("fetched_at")).alias("tag"))


# -- merge -------------------------------------------------------------------------
def last_write_wins(spark: SparkSession, root: str) -> DataFrame:
    """Each run's last write of each page id."""
    return _model(spark, root).lww.select("run_id", *ARCHIVE)


def run_compaction(spark: SparkSession, root: str) -> DataFrame:
    """All runs' writes folded to the final row per page id, without the prior archive."""
    return _model(spark, root).compaction


def archive_after_runs(spark: SparkSession, root: str) -> DataFrame:
    """The prior archive after every run's writes are applied: one row per page id (lazy, nothing written)."""
    return _model(spark, root).archive


def archive_upsert(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The prior archive with one run's last writes upserted (default: the run that wrote most)."""
    from wikistow.operators import merge
    m = _model(spark, root)
    run = m.default_run() if run_id is None else run_id
    incoming = m.lww.where(F.col("run_id") == F.lit(run))
    return merge.upsert(m.base, incoming)


def archive_as_of_run(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """The archive just after a run, replaying it and the runs before it onto the prior archive."""
    m = _model(spark, root)
    return m.archive_through(m.default_run() if run_id is None else run_id)


def page_lookup(spark: SparkSession, root: str, page_id: int = 5) -> DataFrame:
    """The row that the archive after all runs holds for one page id (zero or one row); nothing is written."""
    return _model(spark, root).page(page_id)


# -- audits ---------------------------------------------------------------------------
def archive_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each run's writes classified as inserted, revised or restamped."""
    return audits.archive_changes(_model(spark, root).history)


def revision_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Writes that replaced a stored revision with a lower revision id."""
    return audits.revision_regressions(_model(spark, root).history)


def blanked_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes that replaced stored non-empty text with empty text."""
    m = _model(spark, root)
    return audits.blanked_pages(m.history, m.archive)


def archive_diff(spark: SparkSession, root: str) -> DataFrame:
    """Prior archive against the archive after all runs, page by page."""
    m = _model(spark, root)
    return audits.archive_diff(m.base, m.archive)


def content_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows whose text disagrees with their recorded SHA-1 or size."""
    return audits.content_integrity(_model(spark, root).archive)


def stale_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows no run refreshed, and whether a run still listed them."""
    m = _model(spark, root)
    return audits.stale_pages(m.archive, m.rows, m.limited)


def title_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Titles held by more than one page id in the archive."""
    return audits.title_collisions(_model(spark, root).archive)


def persistent_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Pages every fetch of which failed in every run."""
    m = _model(spark, root)
    return audits.persistent_rejects(m.rejects, m.rows)


def page_moves(spark: SparkSession, root: str) -> DataFrame:
    """Fetched pages whose response disagrees with the listing."""
    return audits.page_moves(_model(spark, root).rows)


def page_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every observed revision of every page with first and last fetch time."""
    return audits.page_revision_history(_model(spark, root).rows)


def listed_in_archive(spark: SparkSession, root: str) -> DataFrame:
    """Kept entries matched to prior archive rows by namespace and title."""
    m = _model(spark, root)
    return audits.listed_in_archive(m.limited, m.base)


def resume_stopped_runs(spark: SparkSession, root: str) -> DataFrame:
    """Kept entries of stopped runs that were never fetched."""
    m = _model(spark, root)
    return audits.resume_stopped_runs(m.limited, m.settings, m.tables.revision_responses)


def late_responses(spark: SparkSession, root: str) -> DataFrame:
    """Listing and revision responses that landed after responses of a later run."""
    m = _model(spark, root)
    return audits.late_responses(m.landing_order(), m.ranked_runs)


def archive_freshness(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Archive pages per namespace by age of their last retrieval (default now: latest fetch)."""
    m = _model(spark, root)
    moment = m.latest_fetch() if now is None else now
    return audits.archive_freshness(m.archive, F.lit(moment).cast("timestamp"))


def namespace_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Pages, text bytes, empty pages and newest revision time per archive namespace."""
    m = _model(spark, root)
    return audits.namespace_inventory(m.archive, m.tables.wiki_namespaces)


def constraint_check(spark: SparkSession, root: str) -> DataFrame:
    """Key and NOT NULL violations in the prior archive and the archive after all runs."""
    m = _model(spark, root)
    return audits.constraint_check({"base": m.tables.archive_base, "archive": m.archive})


# -- reports ------------------------------------------------------------------------------
def namespace_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run and namespace: state, batches, kept, stored and rejected counts."""
    m = _model(spark, root)
    return reports.namespace_run_summary(m.guard, m.cutoff, m.limited, m.rows, m.rejects)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run: outcome, failed namespace, kept, stored, rejects by reason, distinct pages."""
    return _model(spark, root).report


def request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run: listing and revision requests, bytes received, transport failures."""
    m = _model(spark, root)
    return reports.request_counts(m.tables.archive_runs, m.tables.listing_responses, m.tables.revision_responses)


def request_rate_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Per run: revision requests, peak requests in any minute, fetch span in seconds."""
    return reports.request_rate_peaks(_model(spark, root).tables.revision_responses)


def archive_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per run in order: pages inserted, rewritten and the archive size after it."""
    m = _model(spark, root)
    return reports.archive_growth(m.ranked_runs, m.lww, m.base, m.base_rows())


def snapshot_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Per publishing run: snapshot tag, asset name and action (nothing written)."""
    m = _model(spark, root)
    return reports.snapshot_publish(m.settings, m.report, m.tables.archive_runs, m.tables.release_assets)


# -- storage, export and refresh ---------------------------------------------------------------
def _scratch(spark: SparkSession, label: str) -> str:
    from wikistow.session import scratch_path
    return scratch_path(spark, label)


def archive_open(spark: SparkSession, root: str) -> DataFrame:
    """The prior archive opened with its fixed schema (empty when none exists)."""
    from wikistow.sources.archive_store import open_archive
    return open_archive(spark, f"{root.rstrip('/')}/archive_base.parquet")


def archive_namespaces(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Run the whole archive job into a store and read back its newest committed version.

    Writes the rejects table, checks the key and NOT NULL rules and commits
    the archive as a new version.
    """
    from wikistow.plans.archive_job import run_archive_job
    result = run_archive_job(_model(spark, root), store_path or _scratch(spark, "archive-store"))
    return result.store.read()


def archive_write(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Persist the archive after all runs as a new committed version and read it back."""
    from wikistow.sources.archive_store import ArchiveStore
    store = ArchiveStore(spark, store_path or _scratch(spark, "archive-store"))
    version = store.commit(_model(spark, root).archive)
    return store.read(version)


def title_layout(spark: SparkSession, root: str, namespace: int = 4, title: str = "Project:!Sandbox",
                 path: str | None = None) -> DataFrame:
    """Rows of one namespace and exact title, from the archive laid out for title lookups."""
    from wikistow.sources import layout
    target = path or _scratch(spark, "title-layout")
    layout.write_title_layout(_model(spark, root).archive, target)
    return layout.lookup_title(spark, target, namespace, title)


def snapshot_export(spark: SparkSession, root: str, snapshot_root: str | None = None,
                    tag: str | None = None, name: str | None = None) -> DataFrame:
    """Commit the archive, export it as a dated compressed snapshot and read the snapshot back."""
    from wikistow.plans.archive_job import run_archive_job
    from wikistow.sources import snapshots
    result = run_archive_job(_model(spark, root), _scratch(spark, "archive-store"))
    out_root = snapshot_root or _scratch(spark, "snapshots")
    tag = tag or snapshots.default_tag()
    name = name or f"archive-{tag}"
    snapshots.export_snapshot(result.store, out_root, tag, name)
    return snapshots.read_snapshot(spark, out_root, tag, name)


def sqlite_export(spark: SparkSession, root: str, shards: int | None = None, path: str | None = None) -> DataFrame:
    """Write the archive as SQLite shards by page-id range and read all shards back.

    Without ``shards`` there is one for every ``sqlite.SHARD_ROWS`` rows or
    ``sqlite.SHARD_BYTES`` bytes of text, whichever gives more.
    ``path`` must be a mount that all executors share.
    """
    from wikistow.sources import sqlite
    target = path or _scratch(spark, "sqlite-shards")
    sqlite.write_sqlite_shards(_model(spark, root).archive, target, shards)
    return sqlite.read_sqlite(spark, target)


def run_failures(spark: SparkSession, root: str) -> DataFrame:
    """Runs that a listing failure ended: where, why, and which namespaces they left undone."""
    return _model(spark, root).failures


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """The link graph of the archive after all runs."""
    return links.page_links(_model(spark, root).archive)


def template_values(spark: SparkSession, root: str) -> DataFrame:
    """The parameters of all templates in the archive after all runs."""
    return templates.template_values(_model(spark, root).archive)


def archive_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Listed pages that the archive after all runs lacks, with the number of pages linking to them."""
    m = _model(spark, root)
    landed = m.tables.listing_responses.select("response_id", "received_at").dropDuplicates(["response_id"])
    return links.archive_backlog(m.listing_decoded.join(landed, "response_id"), m.tables.revision_responses,
                                 m.archive, links.page_links(m.archive))


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """All titles of the wiki, archived or only linked to, ranked by its links."""
    archive = _model(spark, root).archive
    # The ranking reads the links several times; staged, they are taken from the page texts only once.
    return ranking.page_rank(archive, stage(links.page_links(archive), "page-links"))


def search_index(spark: SparkSession, root: str) -> DataFrame:
    """The full-text index of the archive after all runs."""
    return search.search_index(_model(spark, root).archive)


def request_schedule(spark: SparkSession, root: str, gap_micros: int = 1_000_000) -> DataFrame:
    """When each request of all runs may go out, with ``gap_micros`` between any two."""
    m = _model(spark, root)
    return schedule.request_schedule(m.ranked_runs, m.cutoff, m.limited, gap_micros)


def archive_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every row that the archive ever held, with the runs between which it was current."""
    return _model(spark, root).timeline


def _weekly_store(m: ArchiveModel, store_path: str | None, buckets: int):
    from wikistow.plans.weekly import keep_weekly
    from wikistow.sources.bucket_store import BucketStore
    return keep_weekly(m, BucketStore(m.spark, store_path or _scratch(m.spark, "bucket-store"), buckets))


def archive_version_history(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Keep the archive by weekly refreshes and list its versions: tag, rows and the runs each applied."""
    return _weekly_store(_model(spark, root), store_path, 64).history()


def archive_manifest(spark: SparkSession, root: str, store_path: str | None = None, buckets: int = 64) -> DataFrame:
    """Keep the archive by weekly refreshes and list which stored parts make up each version."""
    return _weekly_store(_model(spark, root), store_path, buckets).stored_parts()


def page_text_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each run's writes added to or removed from pages already archived."""
    m = _model(spark, root)
    return timeline.page_text_changes(m.timeline, m.ranked_runs)


def snapshot_publish(spark: SparkSession, root: str, snapshot_root: str | None = None) -> DataFrame:
    """Decide each publishing run's snapshot and write the uploaded and replaced ones.

    Snapshots are written only after the archive is committed.  Each one is read
    from the table of all past states, as the archive was just after its run, and
    written once under the decided tag and name (replacing an existing one only
    for ``replaced``).
    """
    from wikistow.sources import snapshots
    m = _model(spark, root)
    decisions = reports.snapshot_publish(m.settings, m.report, m.tables.archive_runs, m.tables.release_assets)
    decisions = stage(decisions.join(m.ranked_runs.select("run_id", "seq"), "run_id"), "snapshot-decisions")
    out_root = snapshot_root or _scratch(spark, "snapshots")
    if m.committed.newest() is None:
        raise snapshots.NoArchiveError("the archive is not committed")
    for row in decisions.where(F.col("action").isin("uploaded", "replaced")).orderBy("seq").toLocalIterator():
        snapshots.write_snapshot(timeline.archive_at(m.timeline, row["seq"]), out_root, row["release_tag"], row["asset_name"],
                                 overwrite=row["action"] == "replaced")
    return decisions.drop("seq")


def response_landing(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Land the responses of both tables in committed chunks; with the same ``store_path`` a later call goes on."""
    from wikistow.streaming.landing import ResponseStore, land_responses
    path = store_path or _scratch(spark, "responses")
    tables = {source: f"{root.rstrip('/')}/{source}_responses.parquet" for source in ("listing", "revision")}
    return land_responses(ResponseStore(spark, path), tables, f"{path}/_checkpoint")


def incremental_refresh(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Stream the landed responses into the archive and return it once every landed row is applied."""
    from wikistow.sources.tables import LandedTables
    from wikistow.streaming.refresh import refresh_until_current
    state = state_root or _scratch(spark, "refresh")
    base = root.rstrip("/")
    return refresh_until_current(spark, LandedTables(spark, root), f"{base}/listing_responses.parquet",
                                 f"{base}/revision_responses.parquet", state, f"{state}/_checkpoint")


def _recorded_site(spark: SparkSession, root: str, log_path: str | None):
    """The recorded site of a folder behind a request log, and the scans to run against it."""
    from wikistow.sources.request_log import RequestLog
    from wikistow.sources.site import RecordedSite
    exchanges = spark.read.parquet(f"{root.rstrip('/')}/recorded_exchanges.parquet").withColumnRenamed("scan_id", "run_id")
    scans = spark.read.parquet(f"{root.rstrip('/')}/recorded_scans.parquet").select(
        F.col("scan_id").alias("run_id"), "api_url", F.lit(None).cast("string").alias("user_agent"), "namespaces", "page_limit")
    return RequestLog(spark, log_path or _scratch(spark, "request-log"), RecordedSite(exchanges)), scans


def recorded_listings(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """List the pages of a recorded site through the live job's requests: one row per batch asked for."""
    from wikistow.plans.live import scan_listings
    return scan_listings(*_recorded_site(spark, root, log_path)).select(
        F.col("run_id").alias("scan_id"), "ns_ord", "namespace", "batch_no", "url", "status", "body", "failure")


def live_archive(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Archive a recorded site by the live job; a later call with the same ``log_path`` goes on where it ended."""
    from wikistow.plans.live import archive_site
    log, scans = _recorded_site(spark, root, log_path)
    return archive_site(log, scans, spark.createDataFrame([], schemas.ARCHIVE)).archive


def overlapping_runs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of runs whose active periods overlap (first_run_id earlier in run order)."""
    m = _model(spark, root)
    periods = audits.active_periods(m.settings, m.tables.listing_responses, m.tables.revision_responses)
    longest = periods.agg(F.max(F.col("t1") - F.col("t0"))).first()[0] or 0
    return audits.overlapping_runs(periods, max(1, int(longest).bit_length()))
