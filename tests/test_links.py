"""Links and the backlog against a plain scan of the archived texts."""

import json
import os
from collections import Counter, defaultdict

import pytest

from tests import fixtures as fx
from wikistow.operators import links
from wikistow.plans import jobs

# Made-up wikitext: (text, titles linked to).
TEXTS = [
    ("[[a b|x]] [[ A_ b#sec]] [[:category:X ]] [[#top]] [[|x]]", ["A b", "A b", "Category:X"]),
    ("[[[Q]] [[a] b]] [[a\nb]] [[a{b]] [[open [[É]] [[a|[[b]]", ["Q", "É", "A", "B"]),
    ("no links", []),
]


def test_link_syntax(spark):
    from wikistow import schemas
    archive = spark.createDataFrame([fx.base_row(i, t, text=text) for i, (t, (text, _)) in enumerate(
        zip(["A b", "A b", "B"], TEXTS))], schemas.ARCHIVE)
    got = defaultdict(dict)
    for r in links.page_links(archive).collect():
        got[r.page_id][r.target_title] = (r.links, r.target_page_id)
    known = {"A b": 1, "B": 2}
    assert got == {i: {t: (n, known.get(t)) for t, n in Counter(want).items()} for i, (_, want) in enumerate(TEXTS) if want}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_backlog(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    archived = {r.page_id for r in jobs.archive_after_runs(spark, folder).select("page_id").collect()}
    linked = Counter(r.target_title for r in jobs.page_links(spark, folder).collect())
    failed = {r.response_id for r in jobs.listing_decode(spark, folder).where("failure is not null").collect()}
    seen = defaultdict(dict)
    for r in spark.read.parquet(f"{folder}/listing_responses.parquet").collect():
        if r.response_id in failed:
            continue
        pages = ((json.loads(r.body).get("query") or {}).get("allpages")) or []
        for i, page in enumerate(pages):
            if page.get("pageid") is not None and page["pageid"] not in archived:
                seen[page["pageid"]][r.response_id] = (r.received_at, r.response_id, i, r.namespace, page.get("title"))
    want = {}
    for page, by_response in seen.items():
        at, _, _, namespace, title = max(by_response.values())
        want[page] = (namespace, title, at, len(by_response), linked[title])
    got = {r.page_id: (r.namespace, r.title, r.last_listed_at, r.listings, r.linked_from)
           for r in jobs.archive_backlog(spark, folder).collect()}
    assert got == want


def test_ranking_takes_links_from_page_texts_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(jobs.ranking, "page_rank", lambda archive, links: links)
    links = jobs.page_rank(spark, os.path.join(data_dir, "sf0.001"))
    assert links.count() and "regexp_extract_all" not in links._jdf.queryExecution().optimizedPlan().toString()
