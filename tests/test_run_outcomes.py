"""Failed runs reach the caller, replays stop at the right run, and reports leave page texts unread."""

import datetime as dt
import os
import re

import pytest

from tests import fixtures as fx
from wikistow.operators import listing
from wikistow.plans import jobs
from wikistow.plans.archive_job import run_archive_job


def _failing(spark):
    ok, entries = fx.three_batches(ns_ord=0, namespace=0)
    ten = [fx.batch(1, 1, 10, 0, fx.listing_body([(11, "Template:X")], ns=10)),
           fx.batch(1, 1, 10, 1, "<html>503</html>", status=503)]
    other = [fx.batch(2, 0, 4, 0, None, status=None, error="timeout"), fx.batch(3, 0, 0, 0, "[1", status=200)]
    runs = [fx.run(namespaces=(0, 10, 14, 10), limit=100), fx.run(2, namespaces=(4,)), fx.run(3), fx.run(4)]
    fine = [fx.batch(4, 0, 0, 0, fx.listing_body([(1, "A")], cont=None))]
    return fx.model(spark, runs, ok + ten + ten[1:] + other + fine, fx.fetch_all(1, 0, 0, entries))


def test_job_reports_failed_runs(spark, tmp_path):
    result = run_archive_job(_failing(spark), str(tmp_path / "store"))
    got = {r.run_id: tuple(r)[1:] for r in result.failed_runs().collect()}
    assert got == {
        1: (1, 10, 1, "status", "unexpected status code: 503, <html>503</html>", [10, 14, 10]),
        2: (0, 4, 0, "transport", "timeout", [4]),
        3: (0, 0, 0, "decode", None, [0]),
    }
    assert result.archive().count() == 6


def test_failure_report_leaves_good_listings_unmoved(spark):
    failures = _failing(spark).failures
    assert failures.count() == 3
    plan = failures._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"first\((body#\d+)", plan)
    assert moved and all(re.search(rf"CASE WHEN NOT \(status#\d+ = 200\) THEN body#\d+ END AS {name}", plan) for name in moved)


def test_listed_entries_are_never_broadcast(spark):
    model = _failing(spark)
    assert "allpages" not in model.cutoff.columns
    assert sorted(r.listed_title for r in model.union.collect()) == list("AABCDEF")
    plan = model.union._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[[^\]]*_answer", plan)


def test_replay_includes_a_run_started_in_a_repeated_hour(spark):
    # 2024-11-03 01:30 happens twice in New York; the run starts in the second one.
    started = dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        runs = [fx.run(1, started=started), fx.run(2, started=started + dt.timedelta(minutes=1))]
        listing = [fx.batch(i, 0, 0, 0, fx.listing_body([(i, "A")], cont=None)) for i in (1, 2)]
        model = fx.model(spark, runs, listing, [fx.fetch(i, 0, 0, 0, 0, i, "A", fx.page_body(i, "A")) for i in (1, 2)])
        assert [r.page_id for r in model.archive_through(1).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("report", ["archive_freshness", "stale_pages", "title_collisions"])
def test_reports_do_not_read_page_texts(spark, data_dir, report):
    frame = getattr(jobs, report)(spark, os.path.join(data_dir, "sf0.001"))
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString()
    schemas_read = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
    assert schemas_read and not any(re.search(r"\btext:", s) for s in schemas_read)


def test_page_lookup_and_namespace_mismatch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    archive = {r.page_id: r for r in jobs.archive_after_runs(spark, folder).collect()}
    for page_id in (5, min(archive), -1):
        assert jobs.page_lookup(spark, folder, page_id).collect() == ([archive[page_id]] if page_id in archive else [])
    listing = [fx.batch(1, 0, 0, 0, fx.listing_body([(1, "A")], cont=None, ns=4))]
    assert fx.model(spark, [fx.run()], listing, []).limited.where("entry_ns <> namespace").count() == 1


def test_entries_beyond_the_page_limit_are_not_moved(spark):
    batches = [row for run_id in (1, 2) for row in fx.three_batches(run_id)[0]]
    model = fx.model(spark, [fx.run(1, limit=1), fx.run(2, limit=0)], batches, [])
    trimmed = listing.within_page_limit(listing.decode_listing_rows(model.tables.listing_responses), model.settings)
    assert sorted((r.run_id, len(r.allpages), r.entries) for r in trimmed.collect()) == [(1, 1, 2)] * 3 + [(2, 2, 2)] * 3
    assert sorted((r.run_id, r.listed_title) for r in model.limited.collect()) == [(1, "A"), (2, "A"), (2, "B")]
