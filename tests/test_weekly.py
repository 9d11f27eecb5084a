"""Weekly versions in buckets against the sequential model."""

import datetime as dt
import os
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.brute_force import load, simulate
from wikistow import schemas
from wikistow.plans import jobs
from wikistow.sources.bucket_store import BucketStore


def _due(started):
    at = started.astimezone(dt.timezone.utc)
    sunday = (at + dt.timedelta(days=(6 - at.weekday()) % 7)).replace(hour=4, minute=0, second=0, microsecond=0)
    return sunday if sunday >= at else sunday + dt.timedelta(days=7)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_weekly_versions(spark, data_dir, tmp_path, name):
    folder, root = os.path.join(data_dir, name), f"{tmp_path}/store"
    want, runs = simulate(folder), sorted(load(folder, "archive_runs"), key=lambda r: (r["started_at"], r["run_id"]))
    pages = {r["page_id"]: 0 for r in load(folder, "archive_base")}
    history = [(0, None, len(pages), [])]
    written = {p % 64: 0 for p in pages}
    manifest = {(0, b): (sum(p % 64 == b for p in pages), 0) for b in written}
    for version, (due, group) in enumerate(groupby(runs, key=lambda r: _due(r["started_at"])), start=1):
        ids = [r["run_id"] for r in group]
        for run, page in want["writes"]:
            if run in ids:
                pages[page] = written[page % 64] = version
        history.append((version, due.strftime("%Y.%m.%d"), len(pages), ids))
        manifest |= {(version, b): (sum(p % 64 == b for p in pages), v) for b, v in written.items()}
    got = jobs.archive_version_history(spark, folder, root).collect()
    assert sorted(map(tuple, got)) == history
    store = BucketStore(spark, root)
    assert {(r.version, r.bucket): (r.row_count, r.written_in) for r in store.stored_parts().collect()} == manifest
    archive = sorted(tuple(r[c] for c in schemas.ARCHIVE_COLUMNS) for r in want["archive"].values())
    assert sorted(map(tuple, store.read().collect())) == archive
    assert store.read(0).count() == history[0][2]
    # A second job on the same store finds every run applied.
    assert len(jobs.archive_version_history(spark, folder, root).collect()) == len(history)


def test_one_page_rewrites_one_bucket(spark, tmp_path):
    store = BucketStore(spark, f"{tmp_path}/store", buckets=4)
    rows = [fx.base_row(i, f"T{i}", text="old") for i in range(-3, 9)]
    first = store.commit(spark.createDataFrame(rows, schemas.ARCHIVE))
    second = store.commit(spark.createDataFrame([fx.base_row(5, "T5", text="new")], schemas.ARCHIVE), tag="x", run_ids=[7])
    assert [b for b in range(4) if first.parts[b] != second.parts[b]] == [1] and second.rows == first.rows == 12
    assert {r.page_id: r.text for r in store.read().collect()}[5] == "new"
    assert {r.text for r in store.read(0).collect()} == {"old"}
    gone = store.commit(store.read().limit(0), pages=spark.createDataFrame([(5,)], "page_id long"))
    assert gone.rows == 11 and store.commit(store.read().limit(0)).parts == gone.parts


def test_a_refresh_stores_only_the_changed_pages(spark, tmp_path):
    store = BucketStore(spark, f"{tmp_path}/store", buckets=1)

    def write(pages, text):
        part = store.commit(spark.createDataFrame([fx.base_row(i, f"T{i}", text=text) for i in pages], schemas.ARCHIVE)).parts[0]
        return part, spark.read.parquet(f"{store.root}/parts/{part.folder}").count()

    write(range(10), "old")
    part, written = write([1, 10], "new")
    assert (part.rows, part.stored, written) == (11, 12, 2)
    assert {r.page_id: r.text for r in store.read().collect()} == {i: "new" if i in (1, 10) else "old" for i in range(11)}
    # Now more than half of the stored rows would be outdated, so the bucket is written whole.
    part, written = write(range(11), "last")
    assert (part.rows, part.earlier, part.stored, written) == (11, [], 11, 11)
    assert [r.text for r in store.read().collect()] == ["last"] * 11
    assert {r.text for r in store.read(0).collect()} == {"old"}


def test_versions_stored_ahead_are_written_once(spark, tmp_path):
    store = BucketStore(spark, f"{tmp_path}/store", buckets=1)

    def rows(pages, text):
        return spark.createDataFrame([fx.base_row(i, f"T{i}", text=text) for i in pages], schemas.ARCHIVE)

    store.commit(rows(range(4), "old"))
    writes = {1: ([1, 4], "first"), 2: ([1], "second"), 3: (range(5), "last")}
    ahead = [rows(*write).withColumn("_version", F.lit(version)) for version, write in writes.items()]
    folder = store.store_ahead(ahead[0].unionByName(ahead[1]).unionByName(ahead[2]))
    assert store.versions() == [0]
    parts = [store.commit_stored(folder, {0: change}).parts[0] for change in ((2, 1), (1, 1), (5, 5))]
    assert [part.folder.split("/")[0] == folder for part in parts] == [True, True, False]
    # The last version leaves more than half of the stored rows outdated, so its bucket is written whole.
    assert [(part.rows, part.stored, len(part.earlier)) for part in parts] == [(5, 6, 1), (5, 7, 2), (5, 5, 0)]
    texts = [{r.page_id: r.text for r in store.read(version).collect()} for version in range(4)]
    assert texts == [dict.fromkeys(range(4), "old"), {0: "old", 1: "first", 2: "old", 3: "old", 4: "first"},
                     {0: "old", 1: "second", 2: "old", 3: "old", 4: "first"}, dict.fromkeys(range(5), "last")]
