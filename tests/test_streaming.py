"""The streaming refresh ends with the batch archive, across stops, failures and replays."""

import os

from pyspark.sql import functions as F

from wikistow.plans import jobs
from wikistow.sources.tables import LandedTables, read_table
from wikistow.streaming.refresh import ArchiveRefresh, _envelope, landed_stream

PARTS = 3


def _land(spark, folder, landing, parts):
    for name in ("listing_responses", "revision_responses"):
        chunked = read_table(spark, folder, name).repartitionByRange(PARTS, "response_id") \
            .withColumn("_part", F.spark_partition_id())
        for part in parts:
            chunked.where(F.col("_part") == part).drop("_part").coalesce(1) \
                .write.mode("append").parquet(f"{landing}/{name}")


def _run(spark, refresh, landing, checkpoint, fail_batch=None):
    def handle(df, batch_id):
        if batch_id == fail_batch:
            refresh.apply_batch(df, batch_id, commit=False)
            raise RuntimeError("stopped inside a micro-batch")
        refresh.apply_batch(df, batch_id)

    query = landed_stream(spark, f"{landing}/listing_responses", f"{landing}/revision_responses", 1) \
        .writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception:
        if fail_batch is None:
            raise
        return False
    return True


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_survives_stop_failure_and_replay(spark, tmp_path, data_dir):
    folder = os.path.join(data_dir, "odd")
    landing, state, checkpoint = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    static = LandedTables(spark, folder)
    refresh = ArchiveRefresh(spark, state, static)
    _land(spark, folder, landing, range(0, 1))
    assert _run(spark, refresh, landing, checkpoint)
    committed = len(refresh.store.versions())
    assert committed >= 1 and refresh.last_batch() == committed - 1
    _land(spark, folder, landing, range(1, PARTS))
    assert not _run(spark, refresh, landing, checkpoint, fail_batch=committed)
    assert len(refresh.store.versions()) == committed
    refresh = ArchiveRefresh(spark, state, static)
    assert _run(spark, refresh, landing, checkpoint)
    final = refresh.archive()
    expected = jobs.archive_after_runs(spark, folder)
    assert _same(final, expected)
    versions = len(refresh.store.versions())
    batch = spark.read.parquet(f"{landing}/revision_responses").withColumn("kind", F.lit("revision"))
    refresh.apply_batch(batch, 0)
    assert len(refresh.store.versions()) == versions
    assert _same(refresh.archive(), expected)


def test_a_batch_writes_only_the_buckets_it_changes(spark, tmp_path, data_dir):
    folder = os.path.join(data_dir, "odd")
    static = LandedTables(spark, folder)
    refresh = ArchiveRefresh(spark, str(tmp_path), static)
    listing = _envelope(static.listing_responses, "listing")
    fetched = _envelope(static.revision_responses, "revision")
    late = jobs.archive_row(spark, folder).orderBy(F.desc("page_id")).select("run_id", "ns_ord", "batch_no", "pos", "page_id").first()
    is_late = F.lit(True)
    for name in ("run_id", "ns_ord", "batch_no", "pos"):
        is_late &= F.col(name).eqNullSafe(F.lit(late[name]))
    refresh.apply_batch(listing.unionByName(fetched.where(~is_late)), 0)
    refresh.apply_batch(fetched.where(is_late), 1)
    first, second = (refresh.store.manifest(v).parts for v in (0, 1))
    assert [b for b in second if first.get(b) != second[b]] == [late["page_id"] % refresh.store.buckets]
    assert _same(refresh.archive(), jobs.archive_after_runs(spark, folder))
    # The same rows once more change no page.
    refresh.apply_batch(fetched.where(is_late), 2)
    assert refresh.store.manifest(2).parts == second and refresh.last_batch() == 2
