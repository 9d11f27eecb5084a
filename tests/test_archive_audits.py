"""Archive audits and summaries against the sequential model."""

import datetime as dt
import hashlib
import os

import pytest

from tests.brute_force import load, simulate
from wikistow.plans import jobs

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, simulate(folder)


def test_archive_diff(spark, case):
    folder, sim = case
    base = {r["page_id"]: r for r in load(folder, "archive_base")}
    want = {}
    for pid, new in sim["archive"].items():
        old = base.get(pid)
        if old is None:
            status = "added"
        elif any(old[c] != new[c] for c in ("namespace", "title", "text", "rev_id")):
            status = "changed"
        elif old["retrieved_at"] != new["retrieved_at"]:
            status = "refetched"
        else:
            status = "untouched"
        want[pid] = (status, None if old is None else old["rev_id"], new["rev_id"])
    got = {r.page_id: (r.status, r.old_rev_id, r.new_rev_id) for r in jobs.archive_diff(spark, folder).collect()}
    assert got == want


def test_content_integrity_and_inventory(spark, case):
    folder, sim = case
    want = {}
    for pid, r in sim["archive"].items():
        text = (r["text"] or "").encode()
        sha_ok = None if r["rev_sha1"] in (None, "") else hashlib.sha1(text).hexdigest() == r["rev_sha1"]
        size_ok = None if r["rev_size"] is None else len(text) == r["rev_size"]
        if sha_ok is False or size_ok is False:
            want[pid] = (sha_ok, size_ok)
    got = {r.page_id: (r.sha1_ok, r.size_ok) for r in jobs.content_integrity(spark, folder).collect()}
    assert got == want
    prefixes = {r["namespace"]: r["prefix"] for r in load(folder, "wiki_namespaces")}
    inv = {}
    for r in sim["archive"].values():
        ns = inv.setdefault(r["namespace"], [0, 0, 0, None])
        ns[0] += 1
        ns[1] += len((r["text"] or "").encode())
        ns[2] += r["text"] == ""
        if r["rev_timestamp"] not in (None, "") and (ns[3] is None or r["rev_timestamp"] > ns[3]):
            ns[3] = r["rev_timestamp"]
    got = {r.namespace: (r.prefix, r.pages, r.text_bytes, r.empty_pages, r.newest_rev_timestamp)
           for r in jobs.namespace_inventory(spark, folder).collect()}
    assert got == {k: (prefixes.get(k), *v) for k, v in inv.items()}


def test_freshness(spark, case):
    folder, sim = case
    now = max(r["fetched_at"] for r in load(folder, "revision_responses"))
    want = {}
    for r in sim["archive"].values():
        try:
            t = dt.datetime.strptime(r["retrieved_at"], "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)
        except (TypeError, ValueError):
            bucket = "unknown"
        else:
            days = (now - t) / dt.timedelta(days=1)
            bucket = "<1d" if days < 1 else "1-7d" if days < 7 else "7-30d" if days < 30 else \
                "30-90d" if days < 90 else ">=90d"
        key = (r["namespace"], bucket)
        want[key] = want.get(key, 0) + 1
    got = {(r.namespace, r.bucket): r.pages for r in jobs.archive_freshness(spark, folder).collect()}
    assert got == want


def test_stale_pages_collisions_and_moves(spark, case):
    folder, sim = case
    written = {row["page_id"] for _, row, _ in sim["rows"]}
    listed = {r.listed_page_id for r in jobs.namespace_limit(spark, folder).collect()}
    want = {pid: (r["namespace"], r["title"], r["retrieved_at"], pid in listed)
            for pid, r in sim["archive"].items() if pid not in written}
    got = {r.page_id: (r.namespace, r.title, r.retrieved_at, r.listed) for r in jobs.stale_pages(spark, folder).collect()}
    assert got == want
    titles = {}
    for pid, r in sim["archive"].items():
        titles.setdefault((r["namespace"], r["title"]), set()).add(pid)
    want = {k: (sorted(v), len(v)) for k, v in titles.items() if len(v) >= 2}
    got = {(r.namespace, r.title): (r.page_ids, r.n) for r in jobs.title_collisions(spark, folder).collect()}
    assert got == want
    want = {slot for slot, row, x in sim["rows"]
            if row["page_id"] != x["listed_page_id"] or row["title"] != x["listed_title"] or x["page_ns"] != row["namespace"]}
    got = {(r.run_id, r.ns_ord, r.batch_no, r.pos) for r in jobs.page_moves(spark, folder).collect()}
    assert got == want


def test_persistent_rejects_and_history(spark, case):
    folder, sim = case
    stored = {row["page_id"] for _, row, _ in sim["rows"]}
    runs = {r["run_id"]: r for r in load(folder, "archive_runs")}
    per = {}
    for run_id, ns_ord, b, pos, ns, pid, title, reason in sim["rejects"]:
        if pid in stored:
            continue
        entry = per.setdefault(pid, [0, set(), None, None])
        entry[0] += 1
        entry[1].add(reason)
        order = (runs[run_id]["started_at"], run_id, ns_ord, b, pos)
        if entry[2] is None or order > entry[2]:
            entry[2], entry[3] = order, title
    want = {pid: (n, sorted(reasons), title) for pid, (n, reasons, _, title) in per.items()}
    got = {r.listed_page_id: (r.attempts, r.reasons, r.last_title) for r in jobs.persistent_rejects(spark, folder).collect()}
    assert got == want
    hist = {}
    for _, row, x in sim["rows"]:
        h = hist.setdefault((row["page_id"], row["rev_id"]), [0, None, None, None])
        h[0] += 1
        t = x["fetched_at"]
        h[1] = t if h[1] is None or t < h[1] else h[1]
        h[2] = t if h[2] is None or t > h[2] else h[2]
        key = (t, x["response_id"])
        if h[3] is None or key > h[3][0]:
            h[3] = (key, row["rev_timestamp"], row["rev_sha1"])
    want = {k: (v[0], v[1], v[2], v[3][1], v[3][2]) for k, v in hist.items()}
    got = {(r.page_id, r.rev_id): (r.fetches, r.first_fetched_at, r.last_fetched_at, r.rev_timestamp, r.rev_sha1)
           for r in jobs.page_revision_history(spark, folder).collect()}
    norm = {k: (v[0], v[1].astimezone(dt.timezone.utc), v[2].astimezone(dt.timezone.utc), v[3], v[4])
            for k, v in got.items()}
    assert norm == want


def test_namespace_summary_and_resume(spark, case):
    folder, sim = case
    got = {(r.run_id, r.ns_ord): (r.state, r.batches, r.kept, r.stored, r.rejected)
           for r in jobs.namespace_run_summary(spark, folder).collect()}
    want = {}
    for key, state in sim["states"].items():
        want[key] = (state, sum(1 for b in sim["batches"] if b[:2] == key),
                     sum(1 for s in sim["kept"] if s[:2] == key),
                     sum(1 for s, *_ in sim["rows"] if s[:2] == key),
                     sum(1 for s in sim["rejects"] if s[:2] == key))
    assert got == want
    stopped = {r["run_id"] for r in load(folder, "archive_runs") if r["finished_at"] is None}
    fetched = {(r["run_id"], r["ns_ord"], r["batch_no"], r["pos"]) for r in load(folder, "revision_responses")}
    want = {s for s in sim["kept"] if s[0] in stopped and s not in fetched}
    got = {(r.run_id, r.ns_ord, r.batch_no, r.pos) for r in jobs.resume_stopped_runs(spark, folder).collect()}
    assert got == want
