"""Archive store versions, title layout, snapshots and SQLite shards."""

import os

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from wikistow import schemas
from wikistow.plans import jobs
from wikistow.plans.archive_job import ConstraintViolation, check_constraints, run_archive_job
from wikistow.plans.model import ArchiveModel
from wikistow.sources import layout, sqlite
from wikistow.sources.archive_store import ArchiveStore, open_archive
from wikistow.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_store_opens_with_the_fixed_schema(spark, tmp_path):
    df = open_archive(spark, str(tmp_path / "nothing"))
    assert df.count() == 0 and df.schema == schemas.ARCHIVE


def test_versions_commit_and_failed_write_stays_invisible(spark, tmp_path, folder):
    store = ArchiveStore(spark, str(tmp_path / "store"))
    base = read_table(spark, folder, "archive_base")
    first = store.commit(base, tag="base")
    after = jobs.archive_after_runs(spark, folder)

    def refuse(_):
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError):
        store.commit(after, check=refuse)
    assert store.newest() == first and _same(store.read(), base)
    second = store.commit(after, tag="after")
    assert store.newest() == second > first
    assert _same(store.read(), after) and _same(store.read(first), base)
    assert store.tags() == {"base", "after"}


def test_constraint_check_blocks_commit(spark):
    bad = spark.createDataFrame([(1, 0, None, "", None, None, None, None, None, None, None, "x"),
                                 (1, 0, "t", "", None, None, None, None, None, None, None, "x")], schemas.ARCHIVE)
    with pytest.raises(ConstraintViolation):
        check_constraints(bad)


def test_archive_job_writes_rejects_and_commits(spark, tmp_path, folder):
    model = ArchiveModel.at(spark, folder)
    result = run_archive_job(model, str(tmp_path / "job"))
    assert _same(result.archive(), model.archive)
    assert result.rejects().count() == model.rejects.count()


def test_title_layout_lookup(spark, tmp_path, folder):
    archive = jobs.archive_after_runs(spark, folder)
    path = str(tmp_path / "layout")
    layout.write_title_layout(archive, path, partitions=4)
    assert _same(layout.read_title_layout(spark, path), archive)
    for row in archive.groupBy("namespace", "title").count().orderBy(F.desc("count")).limit(3).collect():
        got = layout.lookup_title(spark, path, row.namespace, row.title)
        assert got.count() == row["count"]
    plan = layout.lookup_title(spark, path, 4, "X")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters" in plan


@pytest.mark.parametrize("shards", [1, 3])
def test_sqlite_round_trip(spark, tmp_path, folder, shards):
    import sqlite3
    base = read_table(spark, folder, "archive_base")
    path = str(tmp_path / f"shards{shards}")
    sqlite.write_sqlite_shards(base, path, shards)
    files = sorted(os.listdir(path))
    assert files == [sqlite.shard_name(i) for i in range(shards)]
    con = sqlite3.connect(os.path.join(path, files[0]))
    assert con.execute("SELECT name FROM sqlite_master WHERE type='index'").fetchall() == [
        ("idx_pages_namespace_title",)]
    con.close()
    back = sqlite.read_sqlite(spark, path)
    ranges = back.groupBy("shard").agg(F.min("page_id").alias("lo"), F.max("page_id").alias("hi")) \
        .orderBy("shard").collect()
    assert all(a.hi < b.lo for a, b in zip(ranges, ranges[1:]))
    assert _same(sqlite.read_sqlite_archive(spark, path), base)
    split = sqlite.read_sqlite(spark, path, rows_per_partition=7)
    assert split.rdd.getNumPartitions() > shards
    assert _same(split.drop("shard"), base)


def test_long_texts_get_more_sqlite_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sqlite, "SHARD_BYTES", 1000)
    rows = [fx.base_row(i, f"T{i}", text="x" * 300) for i in range(10)]
    sqlite.write_sqlite_shards(spark.createDataFrame(rows, schemas.ARCHIVE), str(tmp_path / "shards"))
    back = sqlite.read_sqlite(spark, str(tmp_path / "shards")).select("page_id", "shard").collect()
    assert sorted(r.page_id for r in back) == list(range(10)) and {r.shard for r in back} == {0, 1, 2}
