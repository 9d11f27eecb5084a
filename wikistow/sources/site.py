"""A wiki site that answers requests: over HTTP, or from a recording.

A site has one method, ``send(requests)``.  It takes rows of ``run_id``, ``url`` and
``user_agent`` and returns the answers it got, with the columns of ``ANSWER``.  Unless its
``answers_all`` is true it may leave some requests for a later call.  Redirects are answers like any other, with a ``location``.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import http.client
import io
import time
import zlib
from urllib.parse import urljoin, urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow.session import ship_package

ANSWER = "run_id bigint, url string, status int, location string, body string, error string, answered_at timestamp"
_REDIRECTS = (301, 302, 303, 307, 308)
#: What a broken connection or an answer that is cut off or garbled raises.
_FAILURES = (OSError, http.client.HTTPException, EOFError, zlib.error, ValueError)


def read_answer(url: str, response: http.client.HTTPResponse) -> tuple:
    """Status, redirect target and text of an answer, free of transfer and content encoding."""
    body = response.read()
    coding = response.getheader("Content-Encoding", "").strip().lower()
    if coding in ("gzip", "x-gzip"):
        body = gzip.decompress(body)
    elif coding == "deflate":
        body = zlib.decompress(body)
    location = response.getheader("Location") if response.status in _REDIRECTS else None
    if location and "://" not in location:
        location = urljoin(url, location)
    return response.status, location or None, body.decode("utf-8", "replace")


def http_get(url: str, user_agent: str | None, timeout: float = 30.0) -> tuple:
    """Send one GET request and read its answer."""
    parts = urlsplit(url)
    kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
    connection = kind(parts.netloc, timeout=timeout)
    headers = {"Accept-Encoding": "gzip"} | ({"User-Agent": user_agent} if user_agent else {})
    try:
        connection.request("GET", f"{parts.path or '/'}?{parts.query}", headers=headers)
        return read_answer(url, connection.getresponse())
    finally:
        connection.close()


def _outcome(ask, *args) -> tuple:
    """Status, location, body and error of a request, whether it succeeds or not."""
    try:
        return *ask(*args), None
    except _FAILURES as e:
        return None, None, None, f"{type(e).__name__}: {e}"


class HttpSite:
    """A live site that gets at most one request in ``gap`` seconds from all workers together.

    Each request has a task and a time slot of its own.  A task that comes too late for its slot
    sends nothing, so neither a slow worker nor a task that Spark runs twice raises the rate; the
    request then waits for the next call.  Workers need clocks that agree to well within ``gap``.
    """

    answers_all = False

    def __init__(self, gap: float = 1.0, slots: int = 300, get=http_get):
        self.gap, self.slots, self.get = gap, slots, get
        self._free, self._lead, self._first = 0.0, 1.0, None

    def send(self, requests: DataFrame) -> DataFrame:
        spark = requests.sparkSession
        ship_package(spark)
        rows = requests.select("run_id", "url", "user_agent").orderBy("run_id", "url").limit(self.slots).collect()
        # A first request that comes again had missed its slot: give the workers more time to start.
        self._lead = self._lead * 2 if rows[:1] == self._first else 1.0
        self._first = rows[:1]
        start, gap, get = max(time.time() + self._lead, self._free), self.gap, self.get
        self._free = start + len(rows) * gap

        def ask(frames):
            for frame in frames:
                for row in frame.sort_values("slot").itertuples():
                    wait = start + row.slot * gap - time.time()
                    if wait < -gap / 2:
                        continue
                    time.sleep(max(wait, 0))
                    status, location, body, error = _outcome(get, row.url, row.user_agent)
                    yield pd.DataFrame({
                        "run_id": [row.run_id], "url": [row.url], "status": pd.array([status], "Int32"), "location": [location],
                        "body": [body], "error": [error], "answered_at": [dt.datetime.now(dt.timezone.utc)]})

        slots = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                      "slot int, run_id bigint, url string, user_agent string")
        return slots.repartitionById(max(len(rows), 1), F.col("slot")).mapInPandas(ask, ANSWER)


class _Received:
    """Bytes that came over a connection, in the form that ``http.client`` reads from."""

    def __init__(self, raw: bytes):
        self.raw = raw

    def makefile(self, mode: str) -> io.BytesIO:
        return io.BytesIO(self.raw)


def parse_answer(url: str, recorded: str | None) -> tuple:
    """Read an answer from the base64 text of all bytes that came over the connection."""
    if recorded is None:
        raise ConnectionError("no answer")
    raw = base64.b64decode(recorded)
    if b"\r\n\r\n" not in raw:
        raise http.client.IncompleteRead(raw)
    response = http.client.HTTPResponse(_Received(raw), method="GET")
    response.begin()
    return read_answer(url, response)


class RecordedSite:
    """A site that gives each run the answers recorded for it.

    ``exchanges`` has ``exchange_id``, ``run_id``, ``url``, ``response`` (base64 of the bytes
    received, NULL for a failed connection) and ``answered_at``.  Of several answers to one URL the
    last counts; a request that was never recorded fails.
    """

    answers_all = True

    def __init__(self, exchanges: DataFrame):
        self.exchanges = exchanges

    def send(self, requests: DataFrame) -> DataFrame:
        ship_package(requests.sparkSession)
        last = (self.exchanges.join(requests, ["run_id", "url"], "left_semi").groupBy("run_id", "url")
                .agg(F.max_by(F.struct("response", "answered_at"), "exchange_id").alias("_last")))
        asked = requests.select("run_id", "url").join(last, ["run_id", "url"], "left")

        @F.pandas_udf("status int, location string, body string, error string")
        def parse(urls: pd.Series, responses: pd.Series) -> pd.DataFrame:
            parsed = pd.DataFrame([_outcome(parse_answer, u, r) for u, r in zip(urls, responses)],
                                  columns=["status", "location", "body", "error"], dtype=object)
            return parsed.astype({"status": "Int32"})

        return asked.withColumn("_answer", parse("url", "_last.response")).select(
            "run_id", "url", "_answer.*", "_last.answered_at")
