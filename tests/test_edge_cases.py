"""Edge cases of the archive rules on small hand-built landed tables.

Every landed response here is made up for the tests, including the
deliberately broken bodies (HTML pages, truncated or ill-typed JSON).
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from wikistow.functions import escape, stamps
from wikistow.operators import audits


def _titles(m):
    return sorted(r.listed_title for r in m.limited.collect())


def _batches(m):
    return sorted(r.batch_no for r in m.cutoff.collect())


@pytest.mark.parametrize("limit,batches,titles", [
    (3, [0, 1], ["A", "B", "C"]),
    (4, [0, 1], ["A", "B", "C", "D"]),
    (100, [0, 1, 2], ["A", "B", "C", "D", "E", "F"]),
    (0, [0], ["A", "B"]),
    (-1, [0], ["A", "B"]),
])
def test_limit_and_paging(spark, limit, batches, titles):
    listing, entries = fx.three_batches()
    m = fx.model(spark, [fx.run(limit=limit)], listing, fx.fetch_all(1, 0, 0, entries))
    assert _batches(m) == batches
    assert _titles(m) == titles


def test_failure_under_the_limit_uses_a_slot(spark):
    listing, entries = fx.three_batches()
    revs = fx.fetch_all(1, 0, 0, entries, {"B": (None, None, "i/o timeout")})
    m = fx.model(spark, [fx.run(limit=3)], listing, revs)
    assert sorted(r.title for r in m.archive.collect()) == ["A", "C"]
    assert [(r.listed_title, r.reason) for r in m.rejects.collect()] == [("B", "transport")]


def test_empty_token_stops_and_empty_batch_continues(spark):
    stop = [fx.batch(1, 0, 0, 0, fx.listing_body([(1, "A")], cont="")),
            fx.batch(1, 0, 0, 1, fx.listing_body([(2, "B")], cont=None))]
    assert _batches(fx.model(spark, [fx.run(limit=10)], stop, [])) == [0]
    go_on = [fx.batch(1, 0, 0, 0, fx.listing_body([], cont="-||")),
             fx.batch(1, 0, 0, 1, fx.listing_body([(2, "B")], cont=None))]
    m = fx.model(spark, [fx.run(limit=10)], go_on, [])
    assert _batches(m) == [0, 1]
    assert [(r.listed_title, r.rank) for r in m.limited.collect()] == [("B", 1)]


def test_gap_in_batch_numbers_ends_the_walk(spark):
    rows = [fx.batch(1, 0, 0, 0, fx.listing_body([(1, "A")])), fx.batch(1, 0, 0, 2, fx.listing_body([(3, "C")]))]
    assert _batches(fx.model(spark, [fx.run(limit=10)], rows, [])) == [0]


def test_listing_failure_drops_later_namespaces(spark):
    ok, entries = fx.three_batches(ns_ord=0, namespace=0)
    ten = [fx.batch(1, 1, 10, 0, fx.listing_body([(11, "Template:X")], ns=10)),
           fx.batch(1, 1, 10, 1, "<html>503</html>", status=503)]
    fourteen = [fx.batch(1, 2, 14, 0, fx.listing_body([(21, "Category:Y")], cont=None, ns=14))]
    revs = fx.fetch_all(1, 0, 0, entries) + [
        fx.fetch(1, 1, 10, 0, 0, 11, "Template:X", fx.page_body(11, "Template:X", ns=10)),
        fx.fetch(1, 2, 14, 0, 0, 21, "Category:Y", fx.page_body(21, "Category:Y", ns=14))]
    m = fx.model(spark, [fx.run(namespaces=(0, 10, 14), limit=100)], ok + ten + fourteen, revs)
    assert {r.ns_ord: r.state for r in m.guard.collect()} == {0: "kept", 1: "failed", 2: "dropped"}
    assert {r.namespace for r in m.archive.collect()} == {0}
    assert [(r.state, r.failed_ns_ord) for r in m.report.collect()] == [("listing_failed", 1)]


def test_ok_body_without_query_ends_the_listing_quietly(spark):
    rows = [fx.batch(1, 0, 0, 0, fx.listing_body([(1, "A"), (2, "B")])), fx.batch(1, 0, 0, 1, '{"error": {}}'),
            fx.batch(1, 0, 0, 2, fx.listing_body([(3, "C")]))]
    m = fx.model(spark, [fx.run(limit=10)], rows, [])
    assert _batches(m) == [0, 1]
    assert _titles(m) == ["A", "B"]
    assert [r.state for r in m.guard.collect()] == ["kept"]


@pytest.mark.parametrize("status,body,reason", [
    (200, '{"query": {"pages": {"-1": {"ns": 0, "title": "A", "missing": ""}}}}', "no_revision"),
    (200, "<html>", "decode"),
    (200, "", "decode"),
    (200, '{"query": {"pages": {"7": {"pageid": "7", "ns": 0, "title": "A", "revisions": []}}}}', "decode"),
    (200, '{"query": {"pages": {"7": {"pageid": 7, "ns": 0, "title": 7, "revisions": [{"revid": 1}]}}}}', "decode"),
    (200, "null", "no_revision"),
    (None, None, "transport"),
])
def test_revision_failures(spark, status, body, reason):
    listing = [fx.batch(1, 0, 0, 0, fx.listing_body([(7, "A")], cont=None))]
    revs = [fx.fetch(1, 0, 0, 0, 0, 7, "A", body, status, None if status else "timeout")]
    m = fx.model(spark, [fx.run(limit=10)], listing, revs)
    assert [r.reason for r in m.rejects.collect()] == [reason]
    assert m.rows.count() == 0


def test_status_500_with_valid_body_is_stored(spark):
    listing = [fx.batch(1, 0, 0, 0, fx.listing_body([(7, "Alpha")], cont=None))]
    revs = [fx.fetch(1, 0, 0, 0, 0, 7, "Alpha", fx.page_body(7, "Alpha", revid=71), status=500)]
    assert [r.rev_id for r in fx.model(spark, [fx.run()], listing, revs).archive.collect()] == [71]


def test_first_revision_is_taken_and_missing_slot_gives_empty_text(spark):
    two = [{"revid": 5, "timestamp": "t", "size": 1, "sha1": "s", "slots": {"main": {"*": "five"}}},
           {"revid": 9, "timestamp": "t", "size": 1, "sha1": "s", "slots": {"main": {"*": "nine"}}}]
    no_slot = [{"revid": 3, "timestamp": "t", "size": 1, "sha1": "s"}]
    listing = [fx.batch(1, 0, 0, 0, fx.listing_body([(7, "A"), (8, "B")], cont=None))]
    revs = [fx.fetch(1, 0, 0, 0, 0, 7, "A", fx.page_body(7, "A", revisions=two)),
            fx.fetch(1, 0, 0, 0, 1, 8, "B", fx.page_body(8, "B", revisions=no_slot))]
    got = {r.page_id: r for r in fx.model(spark, [fx.run()], listing, revs).archive.collect()}
    assert (got[7].rev_id, got[7].text, got[7].content_model) == (5, "five", "")
    assert (got[8].text, got[8].content_model, got[8].content_format, got[8].parent_id) == ("", "", "", 0)


def test_lowest_page_id_with_revisions_wins(spark):
    body = ('{"query": {"pages": {"9": {"pageid": 9, "ns": 0, "title": "Z", "revisions": [{"revid": 90}]},'
            ' "-1": {"ns": 0, "title": "M", "missing": ""},'
            ' "4": {"pageid": 4, "ns": 0, "title": "Y", "revisions": [{"revid": 40}]}}}}')
    listing = [fx.batch(1, 0, 0, 0, fx.listing_body([(4, "Y")], cont=None))]
    revs = [fx.fetch(1, 0, 0, 0, 0, 4, "Y", body)]
    m = fx.model(spark, [fx.run()], listing, revs)
    assert [(r.page_id, r.rev_id, r.pages) for r in m.revisions.where("outcome = 'ok'").collect()] == [(4, 40, 3)]


def test_response_id_title_from_response_namespace_from_request(spark):
    listing = [fx.batch(1, 0, 0, 0, fx.listing_body([(7, "alpha")], cont=None))]
    revs = [fx.fetch(1, 0, 0, 0, 0, 7, "alpha", fx.page_body(8, "Alpha", ns=4))]
    m = fx.model(spark, [fx.run()], listing, revs)
    assert [(r.page_id, r.namespace, r.title) for r in m.archive.collect()] == [(8, 0, "Alpha")]


def test_older_revision_replaces_and_recreated_title_keeps_both(spark):
    listing = [fx.batch(1, 0, 0, 0, fx.listing_body([(7, "A"), (30, "Old")], cont=None))]
    revs = [fx.fetch(1, 0, 0, 0, 0, 7, "A", fx.page_body(7, "A", revid=5)),
            fx.fetch(1, 0, 0, 0, 1, 30, "Old", fx.page_body(30, "Old", revid=300))]
    base = [fx.base_row(7, "A", rev_id=9), fx.base_row(20, "Old", rev_id=200), fx.base_row(99, "Gone")]
    m = fx.model(spark, [fx.run()], listing, revs, base)
    got = {r.page_id: r.rev_id for r in m.archive.collect()}
    assert got == {7: 5, 20: 200, 30: 300, 99: 9}
    assert [(r.old_rev_id, r.new_rev_id) for r in audits.revision_regressions(m.history).collect()] == [(9, 5)]


def test_repeated_namespace_lists_twice_and_stores_once(spark):
    listing = [fx.batch(1, o, 0, 0, fx.listing_body([(7, "A")], cont=None)) for o in (0, 1)]
    revs = [fx.fetch(1, o, 0, 0, 0, 7, "A", fx.page_body(7, "A", revid=70 + o)) for o in (0, 1)]
    m = fx.model(spark, [fx.run(namespaces=(0, 0))], listing, revs)
    assert m.limited.count() == 2
    assert [(r.page_id, r.rev_id) for r in m.archive.collect()] == [(7, 71)]
    assert [(r.ns_ord, r.rev_id) for r in m.lww.collect()] == [(1, 71)]


def test_later_run_wins_even_when_its_rows_landed_first(spark):
    late = fx.T0 + dt.timedelta(days=1)
    runs = [fx.run(1, started=fx.T0), fx.run(2, started=late)]
    listing = [fx.batch(r, 0, 0, 0, fx.listing_body([(7, "A")], cont=None)) for r in (1, 2)]
    revs = [fx.fetch(2, 0, 0, 0, 0, 7, "A", fx.page_body(7, "A", revid=20), response_id=1),
            fx.fetch(1, 0, 0, 0, 0, 7, "A", fx.page_body(7, "A", revid=10), response_id=2)]
    m = fx.model(spark, runs, listing, revs)
    assert [r.rev_id for r in m.archive.collect()] == [20]
    assert [r.rev_id for r in m.archive_through(1).collect()] == [10]




def test_url_escaping(spark):
    df = spark.createDataFrame([("A b*~é/&+:",)], "t string")
    assert df.select(escape.query_escape(F.col("t"))).first()[0] == "A+b%2A~%C3%A9%2F%26%2B%3A"


def test_stamps_ignore_session_time_zone(spark):
    ts = dt.datetime(2024, 12, 30, 1, 2, 3, 900000, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(ts,)], "ts timestamp")
            got = df.select(stamps.retrieved_at(F.col("ts")), stamps.snapshot_tag(F.col("ts"))).first()
            assert tuple(got) == ("2024-12-30T01:02:03Z", "2024.12.30")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_stamp_parsing_is_strict(spark):
    rows = [("2024-12-30T01:02:03Z", True), ("2024-12-30T01:02:03+01", False), ("", False),
            ("2024-13-30T01:02:03Z", False), ("2024-12-30T01:02:03.5Z", False), (None, False)]
    df = spark.createDataFrame(rows, "t string, ok boolean")
    got = [r[0] is not None for r in df.select(stamps.parse_retrieved_at(F.col("t"))).collect()]
    assert got == [ok for _, ok in rows]


def test_query_key_holding_null_counts_as_present(spark):
    from wikistow.operators import listing
    # Made-up listing bodies for the test.
    rows = [fx.batch(1, 0, 0, 0, '{"query": null}'), fx.batch(1, 0, 0, 1, '{"continue": {"continue": ""}}')]
    m = fx.model(spark, [fx.run()], rows, [])
    got = {r.batch_no: r.has_query for r in listing.listing_decode(m.tables.listing_responses).collect()}
    assert got == {0: True, 1: False}


def test_listing_urls_carry_the_previous_cursor(spark):
    from wikistow.operators import listing
    rows = [fx.batch(1, 0, 0, 0, fx.listing_body([(1, "A")], cont="-||", apcontinue="A b*~é")),
            fx.batch(1, 0, 0, 1, fx.listing_body([(2, "B")], cont=None))]
    m = fx.model(spark, [fx.run(limit=10)], rows, [])
    urls = {(r.kind, r.batch_no, r.pos): r.url for r in listing.request_urls(m.cutoff, m.limited).collect()}
    base = f"{fx.API}?action=query&format=json&list=allpages&apnamespace=0&aplimit=max"
    assert urls[("listing", 0, None)] == base
    assert urls[("listing", 1, None)] == base + "&continue=-%7C%7C&apcontinue=A+b%2A~%C3%A9"
    assert urls[("revision", 1, 0)].startswith(f"{fx.API}?action=query&format=json&titles=B&prop=revisions")
