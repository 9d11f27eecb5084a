"""Keep the archive current as responses land, with Structured Streaming.

Listing and revision responses are read as file streams and handled in
micro-batches by ``foreachBatch``.  Each micro-batch:

1. is skipped when it is already committed (a replayed batch changes nothing);
2. appends its rows to the landed staging tables (one folder per batch id
   and attempt; a replay lands copies, which collapse by response id);
3. recomputes the last writes of every run the batch touched, from all rows
   landed so far for those runs, and compares them with the stored ones;
4. commits the pages whose writes differ as a new version tagged with the
   batch id.  The rejects of the touched runs are written before that, so a
   crash can't lose them.

The store keeps every run's last write of each page and marks the current one,
so one commit covers the archive and its history.  It is kept in buckets of
pages: a batch that changes one page writes one bucket.

Because writes are ordered by ``(started_at, run_id)`` and slot, a late
row of an earlier run never overrides a later run, and the archive after the
last batch equals the batch job's archive however the rows were split into
micro-batches.  Progress is kept in the stream's checkpoint; a restart resumes
from it and picks up rows that landed while the query was stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikistow import schemas
from wikistow.operators import merge, revisions
from wikistow.plans.model import ArchiveModel
from wikistow.session import stage
from wikistow.sources import fs
from wikistow.sources.bucket_store import BucketStore
from wikistow.sources.tables import LandedTables

_ENVELOPE = ["kind", "response_id", "run_id", "ns_ord", "namespace", "batch_no", "pos", "listed_page_id",
             "listed_title", "status", "body", "error", "received_at", "fetched_at"]

#: A page as one run left it, or as the prior archive had it (no run).
WRITES = T.StructType([
    T.StructField("current", T.BooleanType()), T.StructField("digest", T.LongType()),
    T.StructField("started_at", T.TimestampType()), T.StructField("run_id", T.LongType()),
    *(T.StructField(name, T.IntegerType()) for name in schemas.SLOT[1:]), *schemas.ARCHIVE.fields])


def _envelope(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for name in _ENVELOPE:
        if name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif name in df.columns:
            cols.append(F.col(name))
        else:
            dtype = {"pos": "int", "listed_page_id": "bigint", "listed_title": "string",
                     "received_at": "timestamp", "fetched_at": "timestamp"}[name]
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


class ArchiveRefresh:
    """The state of one streaming refresh: the stored writes and the landed staging tables."""

    def __init__(self, spark: SparkSession, state_root: str, static: LandedTables):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.static = static
        self.store = BucketStore(spark, f"{self.root}/writes", schema=WRITES)

    def last_batch(self) -> int:
        """The id of the last committed micro-batch, -1 before the first."""
        newest = self.store.newest()
        return int(newest.tag.removeprefix("batch-")) if newest else -1

    def archive(self, version: int | None = None) -> DataFrame:
        """The archive after the last committed micro-batch, or as of an earlier version."""
        return self.store.read(version).where("current").select(*schemas.ARCHIVE_COLUMNS)

    def _landed(self, kind: str, schema) -> DataFrame:
        path = f"{self.root}/landed/{kind}"
        if not fs.exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def _due(self, batch: DataFrame) -> DataFrame:
        """Registered runs with rows in this batch, or with landed rows that no batch has applied.

        Responses can land before their run is registered.  Such a run is applied
        by the first batch after its registration.
        """
        landed = self._landed("listing", schemas.LISTING_RESPONSES).select("run_id").distinct()
        applied = f"{self.root}/applied"
        if fs.exists(self.spark, applied):
            # A batch that failed before its commit has applied nothing.
            done = self.spark.read.parquet(applied).where(F.col("batch_id") <= self.last_batch())
            landed = landed.join(done.select("run_id"), "run_id", "left_anti")
        runs = self.static.refreshed().archive_runs.select("run_id")
        return batch.select("run_id").unionByName(landed).distinct().join(runs, "run_id", "left_semi")

    def apply_batch(self, batch: DataFrame, batch_id: int, commit: bool = True) -> None:
        """Apply one micro-batch; ``commit=False`` stops before the commit."""
        if batch_id <= self.last_batch():
            return
        # Each attempt lands into its own folder; a replayed batch lands its rows
        # again, and the copies collapse because they share response ids.
        attempt = uuid.uuid4().hex[:12]
        for kind, schema in (("listing", schemas.LISTING_RESPONSES), ("revision", schemas.REVISION_RESPONSES)):
            rows = batch.where(F.col("kind") == kind).select(*schema.fieldNames())
            rows.write.parquet(f"{self.root}/landed/{kind}/batch_id={batch_id}/attempt={attempt}")
        touched = stage(self._due(batch), "refresh-runs")
        listing = self._landed("listing", schemas.LISTING_RESPONSES).join(touched, "run_id", "left_semi")
        fetched = self._landed("revision", schemas.REVISION_RESPONSES).join(touched, "run_id", "left_semi")
        model = ArchiveModel(self.static.refreshed().with_tables(listing_responses=listing, revision_responses=fetched))
        # Rejects go first: a crash before the commit repeats the batch, one after it would lose them.
        model.rejects.select(*revisions.REJECT_COLUMNS).write.parquet(
            f"{self.root}/rejects/batch_id={batch_id}/attempt={attempt}")
        touched.write.parquet(f"{self.root}/applied/batch_id={batch_id}/attempt={attempt}")
        writes, pages = self._changes(stage(_stored(model.lww), "refresh-writes"), touched)
        if commit:
            self.store.commit(_mark_current(writes), pages, tag=f"batch-{batch_id}")

    def _changes(self, fresh: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """All writes of the pages that the touched runs now write differently, and those pages.

        Before the first commit these are all pages, those of the prior archive included.
        """
        if not self.store.versions():
            base = self.static.archive_base.select(*schemas.ARCHIVE_COLUMNS)
            unwritten = {name: F.lit(None).cast(WRITES[name].dataType) for name in ("started_at", *schemas.SLOT)}
            return _stored(base.withColumns(unwritten)).unionByName(fresh), None
        before = self.store.read().join(touched, "run_id", "left_semi")
        both = fresh.select("page_id", "digest", F.lit(1).alias("n")).unionByName(
            before.select("page_id", "digest", F.lit(-1).alias("n")))
        differing = both.groupBy("page_id", "digest").agg(F.sum("n").alias("n")).where("n <> 0")
        pages = stage(differing.select("page_id").distinct(), "refresh-pages")
        others = self.store.read(buckets=self.store.buckets_of(pages)).join(touched, "run_id", "left_anti")
        return others.unionByName(fresh).join(pages, "page_id", "left_semi"), pages


def _stored(writes: DataFrame) -> DataFrame:
    """``writes`` in the store's columns; ``digest`` tells apart any two different ones without their texts."""
    columns = ["started_at", *schemas.SLOT, *schemas.ARCHIVE_COLUMNS]
    # The hash skips NULLs, so their places are hashed too.
    digest = F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
    return writes.select(F.lit(None).cast("boolean").alias("current"), digest.alias("digest"), *columns)


def _mark_current(writes: DataFrame) -> DataFrame:
    """Mark each page's last write; the prior archive's row comes before all runs."""
    last = writes.groupBy("page_id").agg(F.max(merge.write_order()).alias("_last"))
    return writes.join(last, "page_id").withColumn("current", merge.write_order().eqNullSafe(F.col("_last"))).drop("_last")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    File streams watch a folder or a glob pattern.  A landed table kept as a
    single file is turned into a pattern that matches exactly that file (its
    last character as a one-character class).
    """
    if fs.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def landed_stream(spark: SparkSession, listing_path: str, revision_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Both landed response tables as one stream of envelope rows."""
    def read(path, schema):
        path = stream_path(spark, path)
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    return _envelope(read(listing_path, schemas.LISTING_RESPONSES), "listing").unionByName(
        _envelope(read(revision_path, schemas.REVISION_RESPONSES), "revision"))


def start_refresh(spark: SparkSession, static: LandedTables, listing_path: str, revision_path: str,
                  state_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start the refresh query; returns ``(query, refresh)``."""
    refresh = ArchiveRefresh(spark, state_root, static)
    stream = landed_stream(spark, listing_path, revision_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: refresh.apply_batch(df, batch_id)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), refresh


def refresh_until_current(spark: SparkSession, static: LandedTables, listing_path: str, revision_path: str,
                          state_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed row available now and return the resulting archive."""
    query, refresh = start_refresh(spark, static, listing_path, revision_path, state_root, checkpoint,
                                   max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return refresh.archive()
