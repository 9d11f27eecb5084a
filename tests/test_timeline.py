"""Past states, text changes, ranks, the text index and the request queue against plain versions."""

import datetime as dt
import os
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
import regex

from tests import fixtures as fx
from tests.brute_force import simulate
from wikistow import schemas
from wikistow.operators import ranking, search, timeline
from wikistow.plans import jobs
from wikistow.plans.model import ArchiveModel


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, ArchiveModel.shared(spark, folder), simulate(folder)


def _values(rows):
    return sorted(tuple(r[c] for c in schemas.ARCHIVE_COLUMNS) for r in rows)


def test_archive_timeline(spark, case):
    folder, model, want = case
    rows = jobs.archive_timeline(spark, folder)
    assert rows.count() == model.base.count() + len(want["writes"])
    assert _values(timeline.archive_at(rows, 1 << 30).collect()) == _values(want["archive"].values())
    middle = want["growth"][len(want["growth"]) // 2]
    assert timeline.archive_at(rows, middle[1]).count() == middle[4]
    assert _values(timeline.archive_at(rows, middle[1]).collect()) == _values(model.archive_through(middle[0]).collect())
    assert _values(timeline.archive_at(rows, 0).collect()) == _values(model.base.collect())


def test_timeline_moves_each_page_text_once(spark, case):
    _, model, _ = case
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = timeline.archive_timeline(model.lww, model.ranked_runs, model.base)
        plan = rows._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set(setting, before)
    # One shuffle for the written pages, one for those of the prior archive.
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*\btext#", plan)) == 2


def test_page_text_changes(spark, case):
    folder, _, want = case

    def lines(text):
        return Counter(text.split("\n") if text else [])

    changes = {}
    for key, new in want["writes"].items():
        old = want["before"][key]
        if old is not None and old["text"] != new["text"]:
            a, b = lines(new["text"]), lines(old["text"])
            changes[key] = tuple(sorted((x - y).elements(), key=str.encode) for x, y in ((a, b), (b, a)))
    got = {(r.run_id, r.page_id): (r.added, r.removed) for r in jobs.page_text_changes(spark, folder).collect()}
    assert got == changes and changes


def test_moved_and_repeated_lines(spark):
    texts = [(1, 0, 1, "a\nb\nb"), (1, 1, 2, "b\nc"), (1, 2, 3, "c\nb"), (1, 3, 4, ""), (1, 4, None, "\n"), (2, 1, None, "new")]
    rows = spark.createDataFrame(texts, "page_id long, from_seq int, until_seq int, text string")
    runs = spark.createDataFrame([(i * 10, i) for i in range(1, 5)], "run_id long, seq int")
    got = {r.run_id: (r.added, r.removed) for r in timeline.page_text_changes(rows, runs).collect()}
    assert got == {10: (["c"], ["a", "b"]), 20: ([], []), 30: ([], ["b", "c"]), 40: (["", ""], [])}


def test_request_schedule(spark, case):
    folder, model, _ = case
    started = {r.run_id: (r.started_at, r.run_id) for r in model.tables.archive_runs.collect()}
    urls = [(*r, ) for r in jobs.request_urls(spark, folder).drop("url").collect()]
    names = jobs.request_urls(spark, folder).drop("url").columns
    queue = sorted((dict(zip(names, u)) for u in urls),
                   key=lambda u: (*started[u["run_id"]], u["ns_ord"], u["kind"] == "revision", u["batch_no"], u["pos"] or 0))
    for gap in (1_000_000, 7):
        want, last = {}, None
        for u in queue:
            start = started[u["run_id"]][0]
            last = start if last is None else max(start, last + dt.timedelta(microseconds=gap))
            want[u["run_id"], u["ns_ord"], u["batch_no"], u["pos"], u["kind"]] = last
        assert {tuple(r)[:5]: r.send_at for r in jobs.request_schedule(spark, folder, gap).collect()} == want


def _terms(text):
    found = regex.findall(r"\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{Nd}])+", text)
    return Counter(term.lower() for term in found)


def test_search_index(spark, case):
    folder, _, want = case
    index = jobs.search_index(spark, folder)
    expected = {}
    for page, row in want["archive"].items():
        title, text = _terms(row["title"]), _terms(row["text"])
        expected |= {(term, page): (title[term], text[term]) for term in title | text}
    assert {(r.term, r.page_id): (r.in_title, r.in_text) for r in index.collect()} == expected


def test_terms(spark):
    made_up = [fx.base_row(1, "Old Mill", text="Été [[Old_mill]] 北山2"), fx.base_row(2, "Mill", text="été x½y ΟΔΟΣ")]
    index = search.search_index(spark.createDataFrame(made_up, schemas.ARCHIVE))
    got = {(r.term, r.page_id): (r.in_title, r.in_text) for r in index.collect()}
    assert {t for t, page in got if page == 1} == {"été", "old", "mill", "北", "山", "2"} and got["old", 1] == (1, 1)
    assert {t for t, page in got if page == 2} == {"mill", unicodedata.normalize("NFD", "été"), "x", "y", "οδος"}
    assert [r.page_id for r in search.find_pages(index, "MILL old!").collect()] == [1]


def _solve(titles, edges):
    n, at = len(titles), {t: i for i, t in enumerate(titles)}
    step = np.zeros((n, n))
    for a, b in edges:
        step[at[b], at[a]] = 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return dict(zip(titles, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


def test_page_rank(spark, case):
    folder, _, want = case
    links = jobs.page_links(spark, folder).collect()
    stored = {row["title"] for row in want["archive"].values()}
    titles = sorted(stored | {r.target_title for r in links})
    edges = {(want["archive"][r.page_id]["title"], r.target_title) for r in links}
    exact = _solve(titles, {(a, b) for a, b in edges if a != b})
    got = jobs.page_rank(spark, folder).collect()
    assert len(got) == len(titles) and abs(sum(r.rank for r in got) - 1) < 1e-9
    assert all(abs(r.rank / exact[r.title] - 1) < 1e-3 and r.archived == (r.title in stored) for r in got)


def test_rank_on_a_circle_and_without_pages(spark):
    texts = {"A": "[[B]] [[B]] [[A]]", "B": "[[C]]", "C": "[[A]] [[D]]", "D": ""}
    archive = spark.createDataFrame([fx.base_row(i, t, text=text) for i, (t, text) in enumerate(texts.items())], schemas.ARCHIVE)
    from wikistow.operators.links import page_links
    got = {r.title: r.rank for r in ranking.page_rank(archive, page_links(archive)).collect()}
    exact = _solve(list(texts), [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D")])
    assert got == pytest.approx(exact, rel=1e-3)
    assert ranking.page_rank(archive.limit(0), page_links(archive.limit(0))).count() == 0
