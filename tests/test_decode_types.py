"""JSON types are checked at each known field's own place, with and without ANSI mode."""

import datetime as dt
import json

import pytest

from wikistow import schemas
from wikistow.operators import listing, revisions

NOW = dt.datetime(2024, 2, 4, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


def _entries(**entry):
    return {"query": {"allpages": [{"pageid": 1, "ns": 0, "title": "A", **entry}]}}


# Made-up response bodies: (body, failure, number of entries).
LISTINGS = [
    (json.dumps(_entries() | {"warnings": {"title": {"*": "w"}}}), None, 1),
    (json.dumps(_entries(title=5)), "decode", None),
    (json.dumps(_entries(title={"a": "b"})), "decode", None),
    (json.dumps(_entries(pageid="1")), "decode", None),
    (json.dumps(_entries(title=None)), None, 1),
    ("{'query':{'allpages':[]}}", "decode", None),
    ("{}", None, 0),
    ('{"query":{}}', None, 0),
    ("", "decode", None),
]


def test_listing_types(spark, ansi):
    rows = [(i, 1, 0, 0, i, 200, body, None, NOW) for i, (body, _, _) in enumerate(LISTINGS)]
    got = {r.response_id: (r.failure, r.entries)
           for r in listing.listing_decode(spark.createDataFrame(rows, schemas.LISTING_RESPONSES)).collect()}
    assert got == {i: (failure, n) for i, (_, failure, n) in enumerate(LISTINGS)}


def _page(revision=None, slots=None, **extra):
    main = {"*": "text", "contentmodel": "wikitext", "contentformat": "text/x-wiki"}
    rev = {"revid": 2, "timestamp": "2024-01-02T03:04:05Z", "slots": {"main": main, **(slots or {})}, **(revision or {})}
    return {"query": {"pages": {"1": {"pageid": 1, "ns": 0, "title": "A", "revisions": [rev]}}}, **extra}


REVISIONS = [
    (json.dumps(_page(servedby={"timestamp": 5})), "ok", 1),
    (json.dumps(_page(slots={"notes": {"*": {"a": 1}}})), "ok", 1),
    (json.dumps(_page(revision={"timestamp": 5})), "decode", None),
    (json.dumps(_page(slots={"main": {"*": 5}})), "decode", None),
    ("{'query':{}}", "decode", None),
    ("null", "no_revision", 0),
    ("{}", "no_revision", 0),
]


def test_revision_types_and_absent_fields(spark, ansi):
    rows = [(i, 1, 0, 0, 0, i, 1, "A", 200, body, None, NOW) for i, (body, _, _) in enumerate(REVISIONS)]
    decoded = revisions.revision_decode(spark.createDataFrame(rows, schemas.REVISION_RESPONSES))
    got = {r.response_id: (r.outcome, r.pages) for r in decoded.collect()}
    assert got == {i: (outcome, n) for i, (_, outcome, n) in enumerate(REVISIONS)}
    flat = revisions.main_slot_flatten(decoded).where("response_id = 0").first()
    assert (flat.text, flat.rev_id, flat.parent_id, flat.rev_sha1, flat.rev_size) == ("text", 2, None, None, None)
