"""Builders of small landed tables for edge-case tests (all values made up)."""

from __future__ import annotations

import datetime as dt
import itertools
import json

from wikistow import schemas
from wikistow.plans.model import ArchiveModel
from wikistow.sources.tables import LandedTables

T0 = dt.datetime(2024, 2, 4, 4, 0, tzinfo=dt.timezone.utc)
API = "https://wiki.example.test/w/api.php"
_ids = itertools.count(1000)


def run(run_id=1, namespaces=(0,), limit=3, started=T0, finished=T0 + dt.timedelta(hours=1),
        from_config=True, user_agent="test/1.0", api_url=API, release=False, tag=None, name=None, overwrite=None):
    return (run_id, api_url, user_agent, from_config, None if namespaces is None else list(namespaces), limit,
            started, finished, release, tag, name, overwrite)


def listing_body(entries, cont="-||", apcontinue="next", ns=0):
    body = {"batchcomplete": "", "query": {"allpages": [{"pageid": p, "ns": ns, "title": t} for p, t in entries]}}
    if cont is not None:
        body["continue"] = {"continue": cont, "apcontinue": apcontinue}
    return json.dumps(body)


def batch(run_id, ns_ord, namespace, batch_no, body, status=200, error=None, at=T0, response_id=None):
    return (response_id or next(_ids), run_id, ns_ord, namespace, batch_no, status, body, error, at)


def page_body(pid, title, revid=None, ns=0, text="Hello", revisions=None, parentid=None):
    rev = {"revid": revid or pid * 10 + 1, "timestamp": "2024-01-02T03:04:05Z", "size": len(text.encode()),
           "sha1": "0" * 40, "slots": {"main": {"*": text, "contentmodel": "wikitext", "contentformat": "text/x-wiki"}}}
    if parentid is not None:
        rev["parentid"] = parentid
    page = {"pageid": pid, "ns": ns, "title": title, "revisions": revisions if revisions is not None else [rev]}
    return json.dumps({"batchcomplete": "", "query": {"pages": {str(pid): page}}})


def fetch(run_id, ns_ord, namespace, batch_no, pos, pid, title, body, status=200, error=None,
          at=T0 + dt.timedelta(minutes=1), response_id=None):
    return (response_id or next(_ids), run_id, ns_ord, namespace, batch_no, pos, pid, title, status, body, error, at)


def three_batches(run_id=1, ns_ord=0, namespace=0):
    """Three listing batches of two entries each: ids 1..6, titles A..F."""
    titles = [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")]
    rows = []
    for b in range(3):
        cont = "-||" if b < 2 else None
        rows.append(batch(run_id, ns_ord, namespace, b, listing_body(titles[2 * b:2 * b + 2], cont, ns=namespace)))
    return rows, titles


def fetch_all(run_id, ns_ord, namespace, titles, overrides=None, per_batch=2):
    """One successful fetch response per listed title, except those in ``overrides``."""
    overrides = overrides or {}
    out = []
    for i, (pid, title) in enumerate(titles):
        b, pos = divmod(i, per_batch)
        if title in overrides:
            spec = overrides[title]
            if spec is None:
                continue
            status, body, error = spec
            out.append(fetch(run_id, ns_ord, namespace, b, pos, pid, title, body, status, error))
        else:
            out.append(fetch(run_id, ns_ord, namespace, b, pos, pid, title, page_body(pid, title, ns=namespace)))
    return out


def model(spark, runs, listing, revisions, base=()):
    tables = LandedTables(
        spark,
        archive_runs=spark.createDataFrame(list(runs), schemas.ARCHIVE_RUNS),
        listing_responses=spark.createDataFrame(list(listing), schemas.LISTING_RESPONSES),
        revision_responses=spark.createDataFrame(list(revisions), schemas.REVISION_RESPONSES),
        archive_base=spark.createDataFrame(list(base), schemas.ARCHIVE),
        release_assets=spark.createDataFrame([], schemas.RELEASE_ASSETS),
        wiki_namespaces=spark.createDataFrame([(0, "", True, False), (4, "Project:", False, False),
                                               (10, "Template:", False, False), (14, "Category:", False, False)],
                                              schemas.WIKI_NAMESPACES))
    return ArchiveModel(tables)


def base_row(page_id, title, rev_id=9, namespace=0, text="stored"):
    return (page_id, namespace, title, text, rev_id, 0, "2023-12-01T00:00:00Z", "", len(text), "wikitext",
            "text/x-wiki", "2023-12-31T04:00:00Z")
