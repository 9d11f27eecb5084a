"""Per-response decoding and listing reports against Python's json module."""

import os

import pytest

from tests.brute_force import decode_listing, decode_revision, load
from wikistow.plans import jobs

SETS = ["sf0.01", "odd", "sf0.001"]


@pytest.fixture(scope="module", params=SETS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _distinct(rows):
    return {r["response_id"]: r for r in rows}


def test_listing_decode(spark, folder):
    got = {r.response_id: (r.failure, r.has_query, r.entries, r.cont, r.apcontinue)
           for r in jobs.listing_decode(spark, folder).collect()}
    want = {}
    for rid, r in _distinct(load(folder, "listing_responses")).items():
        d = decode_listing(r)
        if d["failure"]:
            want[rid] = (d["failure"], None, None, None, None)
        else:
            want[rid] = (None, d["has_query"], len(d["entries"]), d["cont"], d["apcontinue"])
    assert got == want


def test_revision_decode_and_latest_revision(spark, folder):
    got = {r.response_id: r.outcome for r in jobs.revision_decode(spark, folder).collect()}
    latest = {r.response_id: (r.page_id, r.page_ns, r.title, r.rev_id, r.revisions)
              for r in jobs.latest_revision(spark, folder).collect()}
    flat = {r.response_id: r for r in jobs.zero_defaults(spark, folder).collect()}
    want, want_latest = {}, {}
    for rid, r in _distinct(load(folder, "revision_responses")).items():
        outcome, page = decode_revision(r)
        want[rid] = outcome
        if page is not None:
            rev = page["revisions"][0]
            want_latest[rid] = (page.get("pageid"), page.get("ns"), page.get("title"), rev.get("revid"),
                                len(page["revisions"]))
            main = (rev.get("slots") or {}).get("main") or {}
            assert flat[rid].text == (main.get("*") or "")
            assert flat[rid].parent_id == (rev.get("parentid") or 0)
    assert got == want
    assert latest == want_latest


def test_request_urls(spark, folder):
    from urllib.parse import quote_plus
    urls = jobs.request_urls(spark, folder).collect()
    runs = {r["run_id"]: r for r in load(folder, "archive_runs")}
    limited = {(r.run_id, r.ns_ord, r.batch_no, r.pos): r.listed_title for r in jobs.namespace_limit(spark, folder).collect()}
    revision = {(u.run_id, u.ns_ord, u.batch_no, u.pos): u.url for u in urls if u.kind == "revision"}
    assert set(revision) == set(limited)
    for slot, title in limited.items():
        api = runs[slot[0]]["api_url"]
        assert revision[slot] == (f"{api}?action=query&format=json&titles={quote_plus(title, safe='~')}"
                                  "&prop=revisions&rvlimit=1&rvprop=content|ids|timestamp|size|sha1&rvslots=*")
    listing = [u for u in urls if u.kind == "listing"]
    assert all(u.pos is None for u in listing)
    assert {(u.run_id, u.ns_ord, u.batch_no) for u in listing} == \
        {(r.run_id, r.ns_ord, r.batch_no) for r in jobs.continuation_cutoff(spark, folder).collect()}


def test_fetch_queue_and_lookup(spark, folder):
    limited = jobs.namespace_limit(spark, folder).collect()
    queue = {(r.run_id, r.listed_title): (r.ns_ord, r.batch_no, r.pos, r.slots)
             for r in jobs.fetch_queue(spark, folder).collect()}
    want = {}
    for r in sorted(limited, key=lambda r: (r.run_id, r.ns_ord, r.batch_no, r.pos)):
        key = (r.run_id, r.listed_title)
        if key in want:
            want[key] = (*want[key][:3], want[key][3] + 1)
        else:
            want[key] = (r.ns_ord, r.batch_no, r.pos, 1)
    assert queue == want
    responses = {}
    for r in load(folder, "revision_responses"):
        slot = (r["run_id"], r["ns_ord"], r["batch_no"], r["pos"])
        responses[slot] = max(responses.get(slot, r["response_id"]), r["response_id"])
    paired = {(r.run_id, r.ns_ord, r.batch_no, r.pos): r.response_id
              for r in jobs.title_lookup_join(spark, folder).collect()}
    assert paired == {(r.run_id, r.ns_ord, r.batch_no, r.pos): responses.get((r.run_id, r.ns_ord, r.batch_no, r.pos))
                      for r in limited}


def test_cursor_cycles(spark, folder):
    got = {(r.run_id, r.ns_ord, r.batch_no): (r.apcontinue, r.first_batch_no)
           for r in jobs.cursor_cycles(spark, folder).collect()}
    latest = {}
    for rid, r in _distinct(load(folder, "listing_responses")).items():
        d = decode_listing(r)
        if d["failure"] or d["apcontinue"] is None:
            continue
        key = (r["run_id"], r["ns_ord"], r["batch_no"])
        if key not in latest or latest[key][0] < rid:
            latest[key] = (rid, d["apcontinue"])
    want = {}
    for key, (_, ap) in latest.items():
        earlier = [k[2] for k, (_, a) in latest.items() if k[:2] == key[:2] and k[2] < key[2] and a == ap]
        if earlier:
            want[key] = (ap, min(earlier))
    assert got == want
