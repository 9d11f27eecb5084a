"""Write-history audits and run reports against the sequential model."""

import os

import pytest

from tests.brute_force import simulate
from wikistow.operators import audits, reports
from wikistow.plans.model import ArchiveModel

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return ArchiveModel.at(spark, folder), simulate(folder)


def test_last_write_wins(case):
    model, expected = case
    got = {(r.run_id, r.page_id): (r.rev_id, r.text, r.retrieved_at) for r in model.lww.collect()}
    want = {k: (v["rev_id"], v["text"], v["retrieved_at"]) for k, v in expected["writes"].items()}
    assert got == want


def test_run_compaction(case):
    model, expected = case
    got = {r.page_id: r.run_id for r in model.compaction.collect()}
    assert got == expected["writer"]


def test_archive_changes(case):
    model, expected = case
    got = {(r.run_id, r.page_id): (r.change, r.old_rev_id, r.new_rev_id)
           for r in audits.archive_changes(model.history).collect()}
    want = {}
    for (rid, pid), row in expected["writes"].items():
        old = expected["before"][(rid, pid)]
        old_rev = None if old is None else old["rev_id"]
        change = "inserted" if old is None else ("revised" if old_rev != row["rev_id"] else "restamped")
        want[(rid, pid)] = (change, old_rev, row["rev_id"])
    assert got == want


def test_revision_regressions_and_blanked_pages(case):
    model, expected = case
    got = {(r.run_id, r.page_id): (r.old_rev_id, r.new_rev_id)
           for r in audits.revision_regressions(model.history).collect()}
    want = {}
    blanked = {}
    for (rid, pid), row in expected["writes"].items():
        old = expected["before"][(rid, pid)]
        if old is not None and old["rev_id"] is not None and old["rev_id"] > row["rev_id"]:
            want[(rid, pid)] = (old["rev_id"], row["rev_id"])
        if old is not None and old["text"] not in (None, "") and row["text"] == "":
            blanked[(rid, pid)] = (len(old["text"].encode()), expected["archive"][pid]["text"] == "")
    assert got == want
    got_blanked = {(r.run_id, r.page_id): (r.old_bytes, r.still_blank)
                   for r in audits.blanked_pages(model.history, model.archive).collect()}
    assert got_blanked == blanked


def test_archive_growth(case):
    model, expected = case
    got = sorted(tuple(r) for r in reports.archive_growth(model.ranked_runs, model.lww, model.base,
                                                           model.base_rows()).collect())
    assert got == sorted(expected["growth"])


def test_run_report_counts(case):
    model, expected = case
    got = {r.run_id: (r.kept, r.stored, r.transport + r.decode + r.no_revision, r.pages)
           for r in model.report.collect()}
    for rid, (kept, stored, rejected, pages) in got.items():
        assert kept == sum(1 for s in expected["kept"] if s[0] == rid)
        assert stored == sum(1 for s, *_ in expected["rows"] if s[0] == rid)
        assert rejected == sum(1 for s in expected["rejects"] if s[0] == rid)
        assert pages == len({row["page_id"] for s, row, _ in expected["rows"] if s[0] == rid})
