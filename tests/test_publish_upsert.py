"""Publishing decisions, single-run upsert and listing-to-archive matches."""

import datetime as dt
import os

from tests import fixtures as fx
from tests.brute_force import load, simulate
from wikistow import schemas
from wikistow.operators import reports
from wikistow.plans import jobs


def test_snapshot_decisions(spark):
    day = dt.timedelta(days=1)
    runs = [
        fx.run(1, started=fx.T0, finished=fx.T0 + dt.timedelta(hours=1), release=True),
        fx.run(2, started=fx.T0 + dt.timedelta(hours=2), finished=fx.T0 + dt.timedelta(hours=3), release=True),
        fx.run(3, started=fx.T0 + dt.timedelta(hours=4), finished=fx.T0 + dt.timedelta(hours=5), release=True,
               overwrite=True),
        fx.run(4, started=fx.T0 + day, finished=None, release=True),
        fx.run(5, started=fx.T0 + 2 * day, finished=fx.T0 + 2 * day, release=True, tag="v1", name="x.zip"),
        fx.run(6, started=fx.T0 + 3 * day, finished=fx.T0 + 3 * day, release=False),
    ]
    listing = [fx.batch(r[0], 0, 0, 0, fx.listing_body([(7, "A")], cont=None)) for r in runs]
    m = fx.model(spark, runs, listing, [])
    assets = spark.createDataFrame([(1, "v1", "x.zip", fx.T0, 10)], schemas.RELEASE_ASSETS)
    got = {r.run_id: (r.release_tag, r.asset_name, r.action) for r in
           reports.snapshot_publish(m.settings, m.report, m.tables.archive_runs, assets).collect()}
    assert got == {
        1: ("2024.02.04", "archive-2024.02.04.zip", "uploaded"),
        2: ("2024.02.04", "archive-2024.02.04.zip", "clash"),
        3: ("2024.02.04", "archive-2024.02.04.zip", "replaced"),
        4: (None, None, "skipped"),
        5: ("v1", "x.zip", "clash"),
    }


def test_archive_upsert_of_one_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sim = simulate(folder)
    run = max({rid for rid, _ in sim["writes"]},
              key=lambda r: sum(1 for rid, _ in sim["writes"] if rid == r))
    got = {r.page_id: r.rev_id for r in jobs.archive_upsert(spark, folder, run_id=run).collect()}
    want = {r["page_id"]: r["rev_id"] for r in load(folder, "archive_base")}
    want.update({pid: row["rev_id"] for (rid, pid), row in sim["writes"].items() if rid == run})
    assert got == want


def test_listed_in_archive(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    base = load(folder, "archive_base")
    by_title = {}
    for r in base:
        by_title.setdefault((r["namespace"], r["title"]), []).append(r)
    want = set()
    for e in jobs.namespace_limit(spark, folder).collect():
        matches = by_title.get((e.namespace, e.listed_title), [])
        slot = (e.run_id, e.ns_ord, e.batch_no, e.pos, e.listed_page_id)
        if not matches:
            want.add((*slot, None, None, None))
        for m in matches:
            want.add((*slot, m["page_id"], m["rev_id"], m["page_id"] == e.listed_page_id))
    got = {tuple(r) for r in jobs.listed_in_archive(spark, folder).collect()}
    assert got == want
