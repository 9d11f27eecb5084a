"""The Spark archive job against the sequential model, on every landed table set."""

import os

import pytest

from tests.brute_force import simulate
from wikistow import schemas
from wikistow.plans.model import ArchiveModel

SETS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return ArchiveModel.at(spark, folder), simulate(folder)


def test_archive_matches_sequential_upserts(case):
    model, expected = case
    got = {r["page_id"]: r.asDict() for r in model.archive.collect()}
    want = {k: {c: v[c] for c in schemas.ARCHIVE_COLUMNS} for k, v in expected["archive"].items()}
    assert got == want


def test_kept_batches(case):
    model, expected = case
    got = {(r.run_id, r.ns_ord, r.batch_no) for r in model.cutoff.collect()}
    assert got == expected["batches"]


def test_listing_states(case):
    model, expected = case
    got = {(r.run_id, r.ns_ord): r.state for r in model.guard.collect()}
    assert got == expected["states"]


def test_kept_entries(case):
    model, expected = case
    got = {(r.run_id, r.ns_ord, r.batch_no, r.pos) for r in model.limited.collect()}
    assert got == expected["kept"]


def test_rejects(case):
    model, expected = case
    got = {tuple(r) for r in model.rejects.select(*schemas.REJECTS.fieldNames()).collect()}
    assert got == expected["rejects"]


def test_rows_and_rejects_partition_kept_entries(case):
    model, expected = case
    rows = {(r.run_id, r.ns_ord, r.batch_no, r.pos) for r in model.rows.collect()}
    rejects = {(r.run_id, r.ns_ord, r.batch_no, r.pos) for r in model.rejects.collect()}
    assert not rows & rejects
    assert rows | rejects == expected["kept"]
    assert rows == {slot for slot, *_ in expected["rows"]}


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    expected = simulate(folder)
    want = {k: {c: v[c] for c in schemas.ARCHIVE_COLUMNS} for k, v in expected["archive"].items()}
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        for adaptive, parts in (("false", "3"), ("true", "17")):
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            got = {r["page_id"]: r.asDict() for r in ArchiveModel.at(spark, folder).archive.collect()}
            assert got == want, (adaptive, parts)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
