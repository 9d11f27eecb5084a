"""The archive kept by weekly refreshes, each a version that stores only the pages it changed."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikistow import schemas
from wikistow.functions import stamps
from wikistow.operators import merge
from wikistow.plans.model import ArchiveModel
from wikistow.sources.bucket_store import BucketStore

_WEEK = 7 * 86_400 * 1_000_000
#: Microseconds from 1970-01-01 to the first refresh after it, Sunday 04:00 UTC.
_FIRST = (3 * 24 + 4) * 3_600 * 1_000_000


def refresh_due() -> Column:
    """The refresh that applies a run, in microseconds: the first Sunday 04:00 UTC at or after its start."""
    since = F.unix_micros("started_at") - _FIRST
    return -F.floor(-since / _WEEK) * _WEEK + _FIRST


def keep_weekly(model: ArchiveModel, store: BucketStore) -> BucketStore:
    """Commit the prior archive as version 0, then one version for each refresh that has runs.

    A store that already has versions goes on after the last refresh that it holds.
    """
    spark = model.spark
    if not store.versions():
        store.commit(model.base)
    done = set().union(*(store.manifest(v).run_ids for v in store.versions()))
    runs = model.ranked_runs.select("run_id", "seq", refresh_due().alias("due"), stamps.snapshot_tag(
        F.timestamp_micros(refresh_due())).alias("tag")).orderBy("seq").collect()
    applied = max((r["due"] for r in runs if r["run_id"] in done), default=None)
    weeks = [(due, tag, [r["run_id"] for r in group]) for (due, tag), group in groupby(runs, key=lambda r: (r["due"], r["tag"]))
             if applied is None or due > applied]
    if not weeks:
        return store
    # All refreshes are stored in one pass, which moves each page text once; the commits then only name the stored parts.
    first = store.versions()[-1] + 1
    versions = spark.createDataFrame([(due, first + i) for i, (due, _, _) in enumerate(weeks)], "due long, _version int")
    rows = model.rows.withColumn("due", refresh_due()).join(F.broadcast(versions), "due")
    last = rows.groupBy("_version", "page_id").agg(F.max(merge.write_order()).alias("_last")).select("_version", "page_id", "_last.*")
    writes = rows.join(last.drop("started_at"), ["_version", "page_id", *schemas.SLOT], "left_semi")
    folder = store.store_ahead(writes.select("_version", *schemas.ARCHIVE_COLUMNS))
    replaced = _replaced(store, writes)
    for version, (_, tag, run_ids) in enumerate(weeks, start=first):
        store.commit_stored(folder, replaced.get(version, {}), tag, run_ids)
    return store


def _replaced(store: BucketStore, writes: DataFrame) -> dict[int, dict[int, tuple[int, int]]]:
    """For each refresh and bucket, how many rows it writes and how many stored ones these replace."""
    stored = store.read().groupBy("page_id").agg(F.count("*").alias("new")).withColumn("_version", F.lit(None).cast("int"))
    states = writes.groupBy("page_id", "_version").agg(F.count("*").alias("new")).unionByName(stored)
    # At most one short row per refresh for any page; the stored state, without a refresh, comes first.
    before = F.lag("new", 1, 0).over(Window.partitionBy("page_id").orderBy(F.col("_version").asc_nulls_first()))
    counts = states.withColumn("old", before).where("_version is not null").groupBy("_version", store.bucket().alias("bucket")).agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"))
    found: dict[int, dict[int, tuple[int, int]]] = {}
    for row in counts.collect():
        found.setdefault(row["_version"], {})[row["bucket"]] = row["new"], row["old"]
    return found
