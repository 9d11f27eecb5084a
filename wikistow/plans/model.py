"""The archive job as one graph of lazy DataFrames over the landed tables.

``ArchiveModel`` builds each step once, on first use, from the steps before
it, so every report shares the same plan fragments::

    archive_runs -> settings -> namespaces
    listing_responses -> decoded listing -> cutoff -> guard -> union -> limited
    revision_responses -> decoded revisions
    limited + decoded revisions -> paired -> rows / rejects
    rows -> last writes, compaction; archive_base + rows -> archive

Nothing here collects data to the driver; the only eager work is the
checkpointed run ranking, a table with one row per run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow import schemas
from wikistow.functions.scans import global_rank, running_max_before
from wikistow.operators import history, listing, merge, reports, revisions, settings, timeline
from wikistow.session import stage
from wikistow.sources.tables import LandedTables


_SHARED: dict = {}


def run_order():
    """The order of runs.  Times count as microseconds, which no time zone changes."""
    return F.struct(F.unix_micros("started_at").alias("at"), F.col("run_id").alias("run_id"))


def run_point(micros: int, run_id: int):
    """One run's place in that order."""
    return F.struct(F.lit(micros).cast("long").alias("at"), F.lit(run_id).cast("long").alias("run_id"))


class ArchiveModel:
    """Lazy steps of the archive job over one set of landed tables."""

    def __init__(self, tables: LandedTables):
        self.tables = tables
        self.spark = tables.spark

    @classmethod
    def at(cls, spark, root: str) -> "ArchiveModel":
        """A new model over the landed tables under ``root``."""
        return cls(LandedTables(spark, root))

    @classmethod
    def shared(cls, spark, root: str) -> "ArchiveModel":
        """The session's model over ``root``, reused while the landed files stay the same.

        Reports built from one model share its staged tables (kept batches,
        kept entries, fetched slots) instead of recomputing them.  A change in
        the size or modification time of any landed file gives a new model in
        place of the old one.
        """
        from wikistow import schemas as _schemas
        from wikistow.sources import fs
        base = root.rstrip("/")
        key = (spark.sparkContext.applicationId, base)
        files = tuple(fs.fingerprint(spark, f"{base}/{name}.parquet") for name in _schemas.TABLES)
        known, model = _SHARED.get(key, (None, None))
        if known != files:
            model = cls.at(spark, root)
            _SHARED[key] = files, model
        return model

    @staticmethod
    def forget_shared() -> None:
        """Let the next report stage its tables anew."""
        _SHARED.clear()

    # -- settings ---------------------------------------------------------
    @cached_property
    def settings(self) -> DataFrame:
        return settings.run_settings(self.tables.archive_runs)

    @cached_property
    def namespaces(self) -> DataFrame:
        return settings.namespace_select(self.settings)

    @cached_property
    def ranked_runs(self) -> DataFrame:
        """Runs with ``seq``, their 1-based position in (started_at, run_id) order."""
        runs = self.tables.archive_runs.select("run_id", "started_at", "finished_at")
        return global_rank(runs, ["started_at", "run_id"], "seq")

    # -- listing ------------------------------------------------------------
    @cached_property
    def listing_decoded(self) -> DataFrame:
        """Decoded listing responses, one row per distinct response_id."""
        return listing.listing_decode(self.tables.listing_responses)

    @cached_property
    def cutoff(self) -> DataFrame:
        """Kept listing batches (staged: one narrow row per batch)."""
        decoded = listing.decode_listing_rows(self.tables.listing_responses)
        return stage(listing.continuation_cutoff(decoded, self.namespaces, self.settings), "listing-batches")

    @cached_property
    def guard(self) -> DataFrame:
        return listing.listing_guard(self.namespaces, self.cutoff)

    @cached_property
    def failures(self) -> DataFrame:
        """Runs that a listing failure ended."""
        return listing.run_failures(self.namespaces, self.guard, self.cutoff, self.tables.listing_responses)

    @cached_property
    def union(self) -> DataFrame:
        return listing.listing_union(self.cutoff, self.guard, listing.decode_listing_rows(self.tables.listing_responses))

    @cached_property
    def limited(self) -> DataFrame:
        """Kept listing entries (staged: one narrow row per slot)."""
        decoded = listing.within_page_limit(listing.decode_listing_rows(self.tables.listing_responses), self.settings)
        return stage(listing.namespace_limit(listing.listing_union(self.cutoff, self.guard, decoded)), "listing-entries")

    # -- revisions ----------------------------------------------------------
    @cached_property
    def decoded(self) -> DataFrame:
        """Every landed revision response decoded, copies included."""
        return revisions.revision_decode(self.tables.revision_responses)

    @cached_property
    def revisions(self) -> DataFrame:
        """Decoded revision responses, one row per distinct response_id."""
        return revisions.distinct_responses(self.decoded)

    @cached_property
    def attached(self) -> DataFrame:
        """Kept entries with their slot's decoded response (staged; holds page text)."""
        return stage(revisions.title_lookup_join(self.limited, self.decoded), "fetched-slots")

    @cached_property
    def paired(self) -> DataFrame:
        return self.attached

    @cached_property
    def rejects(self) -> DataFrame:
        return revisions.reject_split(self.attached)

    @cached_property
    def rows(self) -> DataFrame:
        return revisions.archive_row(self.attached)

    # -- merge ---------------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        return self.tables.archive_base.select(*schemas.ARCHIVE_COLUMNS)

    @cached_property
    def lww(self) -> DataFrame:
        return merge.last_write_wins(self.rows)

    @cached_property
    def compaction(self) -> DataFrame:
        return merge.run_compaction(self.rows)

    @cached_property
    def archive(self) -> DataFrame:
        """The archive after every run is applied to the prior archive."""
        return merge.apply_writes(self.base, self.rows)

    @cached_property
    def committed(self):
        """A store holding the archive after all runs as its one committed version."""
        from wikistow.session import scratch_path
        from wikistow.sources.archive_store import ArchiveStore
        store = ArchiveStore(self.spark, scratch_path(self.spark, "archive-store"))
        store.commit(self.archive, tag="after-runs")
        return store

    def archive_through(self, run_id: int) -> DataFrame:
        """The archive just after run ``run_id``: only it and the runs ordered before it apply."""
        last = self.tables.archive_runs.where(F.col("run_id") == F.lit(run_id)).select(
            F.unix_micros("started_at").alias("at")).first()
        if last is None:
            raise ValueError(f"run {run_id} is not in archive_runs")
        return merge.apply_writes(self.base, self.rows.where(run_order() <= run_point(last["at"], run_id)))

    def page(self, page_id: int) -> DataFrame:
        """The archive's row of one page id, from that page's rows alone."""
        own = F.col("page_id") == F.lit(page_id)
        return merge.apply_writes(self.base.where(own), self.rows.where(own))

    @cached_property
    def history(self) -> DataFrame:
        """Last writes per (run, page) with the state stored just before each run."""
        ranked = self.lww.join(self.ranked_runs.select("run_id", "seq"), ["run_id"])
        return history.previous_state(ranked, self.base)

    # -- reports -------------------------------------------------------------
    @cached_property
    def report(self) -> DataFrame:
        return reports.run_report(self.settings, self.guard, self.limited, self.rows, self.rejects)

    def landing_order(self) -> DataFrame:
        """Distinct responses with the greatest run position that landed before each in its own table."""
        seqs = self.ranked_runs.select("run_id", "seq")
        tables = {"listing": self.tables.listing_responses, "revision": self.tables.revision_responses}
        stamped = [running_max_before(landed.select(F.lit(source).alias("source"), "response_id", "run_id")
                                      .dropDuplicates(["response_id"]).join(seqs, "run_id"),
                                      ["response_id"], "seq", "max_seq_before") for source, landed in tables.items()]
        return stamped[0].unionByName(stamped[1])

    @cached_property
    def timeline(self) -> DataFrame:
        """Every past state of the archive (staged; holds page text)."""
        return stage(timeline.archive_timeline(self.lww, self.ranked_runs, self.base), "timeline")

    def latest_fetch(self):
        return self.tables.revision_responses.agg(F.max("fetched_at")).first()[0]

    def base_rows(self) -> int:
        return self.base.count()

    def default_run(self) -> int:
        """The run that wrote the most pages (the later one on ties): the default replay point."""
        per_run = self.lww.groupBy("run_id").agg(F.count("*").alias("n")).join(
            self.tables.archive_runs.select("run_id", "started_at"), "run_id")
        best = per_run.orderBy(F.col("n").desc(), F.col("started_at").desc(), F.col("run_id").desc()).first()
        if best is None:
            last = self.tables.archive_runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).first()
            return int(last["run_id"])
        return int(best["run_id"])

