"""The live job against a recorded site, a site that breaks down, and a paced one (no network is used)."""

import base64
import gzip
import json
import os
import time
from urllib.parse import quote_plus

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wikistow import schemas
from wikistow.plans import jobs
from wikistow.plans.live import archive_site, scan_listings
from wikistow.sources import site as sites
from wikistow.sources.request_log import RequestLog

API = "https://wiki.example.test/w/api.php"
LISTING = "?action=query&format=json&list=allpages&apnamespace={}&aplimit=max"
REVISION = "?action=query&format=json&titles={}&prop=revisions&rvlimit=1&rvprop=content|ids|timestamp|size|sha1&rvslots=*"


def _esc(text):
    return quote_plus(text or "", safe="~")


def _read(recorded):
    """Status, headers and body of a recorded answer, parsed by hand; None if it is incomplete."""
    head, found, rest = base64.b64decode(recorded or "").partition(b"\r\n\r\n")
    if not found:
        return None
    first, *lines = head.decode("latin-1").split("\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if headers.get("transfer-encoding") == "chunked":
        body = b""
        while True:
            size, found, rest = rest.partition(b"\r\n")
            if not found or len(rest) < int(size, 16):
                return None
            if int(size, 16) == 0:
                break
            body, rest = body + rest[:int(size, 16)], rest[int(size, 16) + 2:]
    elif len(rest) < int(headers.get("content-length", 0)):
        return None
    else:
        body = rest
    if headers.get("content-encoding") == "gzip":
        body = gzip.decompress(body)
    return int(first.split()[1]), headers, body.decode()


def _json(body):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return {} if value is None else value if isinstance(value, dict) else None


def _sequential(scans, exchanges):
    """The batches asked for and the archive, one request after another."""
    last = {(x.scan_id, x.url): x for x in sorted(exchanges, key=lambda x: x.exchange_id)}

    def ask(scan, url):
        for _ in range(11):
            exchange = last.get((scan, url))
            answer = _read(exchange.response) if exchange else None
            if answer is None:
                return None, None, None
            if answer[0] // 100 != 3:
                return answer[0], answer[2], exchange.answered_at
            url = answer[1]["location"]
        return None, None, None

    batches, archive = {}, {}
    for scan in sorted(scans, key=lambda s: s.scan_id):
        kept = []
        for ns_ord, namespace in enumerate(scan.namespaces or []):
            url, asked, entries, batch, failure = scan.api_url + LISTING.format(namespace), set(), [], 0, None
            while url:
                asked.add(url)
                first, (status, body, _) = url, ask(scan.scan_id, url)
                value, url = _json(body) if status == 200 else None, None
                pages = ((value or {}).get("query") or {}).get("allpages") or []
                if status != 200:
                    failure = "transport" if status is None else "status"
                elif value is None or any(type(p.get("pageid", 0)) is not int or not isinstance(p.get("title", ""), str) for p in pages):
                    failure = "decode"
                else:
                    entries += pages
                    cursor = value.get("continue") or {}
                    if cursor.get("continue") and scan.page_limit > len(entries):
                        url = (f"{scan.api_url}{LISTING.format(namespace)}&continue={_esc(cursor['continue'])}"
                               f"&apcontinue={_esc(cursor.get('apcontinue'))}")
                        if url in asked:
                            url, failure = None, "loop"
                batches[scan.scan_id, ns_ord, batch] = (namespace, first, status, body, failure)
                batch += 1
            if failure:
                break
            kept += [(namespace, p) for p in (entries[:scan.page_limit] if scan.page_limit > 0 else entries)]
        for namespace, page in kept:
            status, body, at = ask(scan.scan_id, scan.api_url + REVISION.format(_esc(page.get("title"))))
            value = _json(body) if status else None
            usable = [p for p in ((value or {}).get("query") or {}).get("pages", {}).values() if p.get("revisions")]
            if not usable:
                continue
            page = min(usable, key=lambda p: p.get("pageid", 0))
            rev = page["revisions"][0]
            main = (rev.get("slots") or {}).get("main") or {}
            texts = [page.get("title"), rev.get("timestamp"), rev.get("sha1"), main.get("*")]
            if type(page.get("pageid", 0)) is not int or any(not isinstance(t or "", str) for t in texts):
                continue
            archive[page.get("pageid", 0)] = (
                namespace, page.get("title") or "", main.get("*") or "", rev.get("revid", 0), rev.get("parentid", 0),
                rev.get("timestamp") or "", rev.get("sha1") or "", rev.get("size", 0), main.get("contentmodel") or "",
                main.get("contentformat") or "", at.strftime("%Y-%m-%dT%H:%M:%SZ"))
    return batches, archive


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_recorded_site_equals_sequential_requests(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    read = [spark.read.parquet(f"{folder}/recorded_{t}.parquet").collect() for t in ("scans", "exchanges")]
    batches, archive = _sequential(*read)
    log = str(tmp_path / "log")
    assert {r[0]: r[1:] for r in jobs.live_archive(spark, folder, log).collect()} == archive
    kept = len(os.listdir(log))
    got = {(r.scan_id, r.ns_ord, r.batch_no): (r.namespace, r.url, r.status, r.body, r.failure)
           for r in jobs.recorded_listings(spark, folder, log).collect()}
    assert got == batches
    assert len(os.listdir(log)) == kept, "a second scan on the same log sends nothing"


def _listing(namespace, titles, cont=None):
    body = {"query": {"allpages": [{"pageid": i, "ns": namespace, "title": t} for i, t in enumerate(titles, 1)]}}
    return json.dumps(body | ({"continue": {"continue": "-||", "apcontinue": cont}} if cont else {}))


def _page(pid, title):
    return json.dumps({"query": {"pages": {str(pid): {"pageid": pid, "ns": 0, "title": title, "revisions": [
        {"revid": pid, "slots": {"main": {"*": "Hello"}}}]}}}})


def _answer(body, head="HTTP/1.1 200 OK"):
    return base64.b64encode(f"{head}\r\nContent-Length: {len(body)}\r\n\r\n{body}".encode()).decode()


# A made-up site: namespace 0 has two pages and one that is gone, and the cursor of namespace 1 leads back.
SITE = {
    API + LISTING.format(0): _answer(_listing(0, ["A", "B c", "Gone"])),
    API + LISTING.format(1): _answer(_listing(1, ["X"], cont="Y")),
    API + LISTING.format(1) + "&continue=-%7C%7C&apcontinue=Y": _answer(_listing(1, ["Y"], cont="Y")),
    API + REVISION.format("A"): _answer("", "HTTP/1.1 301 Moved\r\nLocation: /a"),
    "https://wiki.example.test/a": _answer(_page(1, "A")),
    API + REVISION.format("B+c"): _answer(_page(2, "B c")),
    API + REVISION.format("Gone"): _answer('{"query":{"pages":{"3":{"pageid":3,"missing":""}}}}'),
}


class _Breaking:
    """The made-up site; it gives two answers at a time and ends the job at all calls but every third."""

    answers_all = False

    def __init__(self, spark, breaks=True):
        rows = [(i, 1, url, response, None) for i, (url, response) in enumerate(SITE.items())]
        self.site = sites.RecordedSite(spark.createDataFrame(
            rows, "exchange_id int, run_id bigint, url string, response string, answered_at timestamp"))
        self.breaks, self.calls = breaks, 0

    def send(self, requests):
        self.calls += 1
        if self.breaks and self.calls % 3:
            raise RuntimeError("killed")
        return self.site.send(requests.orderBy("url").limit(2))


def _scans(spark):
    return spark.createDataFrame([(1, API, None, [0, 1, 0], 50)],
                                 "run_id bigint, api_url string, user_agent string, namespaces array<int>, page_limit int")


def test_a_killed_job_goes_on_and_repeats_no_request(spark, tmp_path):
    site, base = _Breaking(spark), spark.createDataFrame([], schemas.ARCHIVE)
    for _ in range(40):
        log = RequestLog(spark, str(tmp_path / "log"), site)
        try:
            result = archive_site(log, _scans(spark), base)
            break
        except RuntimeError:
            continue
    assert sorted((r.page_id, r.title, r.text) for r in result.archive.collect()) == [(1, "A", "Hello"), (2, "B c", "Hello")]
    assert [(r.ns_ord, r.batch_no, r.reason) for r in result.failed_listings.collect()] == [(1, 1, "loop")]
    assert [(r.listed_page_id, r.listed_title, r.reason) for r in result.failed_pages.collect()] == [(3, "Gone", "no_revision")]
    assert sorted(r.url for r in log.read().collect()) == sorted(SITE)


def test_answers_of_finished_tasks_outlive_a_failed_job(spark, tmp_path):
    def answer(frames):
        for frame in frames:
            for url in frame.url:
                if url == "b":
                    time.sleep(4)
                    raise ConnectionError("the worker is lost")
                yield pd.DataFrame({"run_id": [1], "url": [url], "status": [200], "location": [None], "body": ["{}"], "error": [None],
                                    "answered_at": [pd.Timestamp("2026-01-01", tz="UTC")]})

    class Failing:
        answers_all = False

        def send(self, requests):
            return requests.repartitionById(2, F.when(F.col("url") == "b", 1).otherwise(0)).mapInPandas(answer, sites.ANSWER)

    log = RequestLog(spark, str(tmp_path), Failing())
    with pytest.raises(Exception, match="is lost"):
        log.ask(spark.createDataFrame([(1, "a", None), (1, "b", None)], "run_id bigint, url string, user_agent string"))
    assert [r.url for r in log.read().collect()] == ["a"]


def test_paced_requests_keep_their_distance(spark, tmp_path):
    def get(url, user_agent):
        if url.endswith("3"):
            raise ConnectionResetError("made up")
        return 200, None, f"{user_agent} {time.time()}"

    log = RequestLog(spark, str(tmp_path), sites.HttpSite(gap=0.4, slots=4, get=get))
    log.ask(spark.createDataFrame([(1, f"u{i}", "bot") for i in range(7)], "run_id bigint, url string, user_agent string"))
    rows = log.read().collect()
    assert sorted(r.url for r in rows) == [f"u{i}" for i in range(7)]
    assert [r.error for r in rows if r.status is None] == ["ConnectionResetError: made up"]
    sent = sorted(r.answered_at for r in rows)
    assert min((b - a).total_seconds() for a, b in zip(sent, sent[1:])) > 0.15


@pytest.mark.parametrize("raw", [
    b"", b"HTTP/1.1 200 OK\r\nContent-Le", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n{}",
    b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\n{}\r\n",
    b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: 2\r\n\r\n{}"])
def test_incomplete_answers_are_failures(raw):
    with pytest.raises(sites._FAILURES):
        sites.parse_answer(API, base64.b64encode(raw).decode())


def test_no_scans(spark, tmp_path):
    log = RequestLog(spark, str(tmp_path), _Breaking(spark, breaks=False))
    assert scan_listings(log, _scans(spark).limit(0)).count() == 0
