"""A sequential, single-process model of the archive job, for checking the Spark plans.

It replays runs one after another exactly as the archiver would: walk each
namespace's listing batches, stop by the paging rule, truncate to the limit,
look up each entry's fetch response, and upsert successful fetches into a
dictionary keyed by page id.  Responses are decoded with Python's ``json``
module, independently of Spark's JSON reader.
"""

from __future__ import annotations

import datetime as dt
import json

import duckdb

_TYPES = {"int": int, "str": str}


def load(folder: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rel = con.sql(f"SELECT * FROM '{folder}/{name}.parquet'")
    cols = rel.columns
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def _first_value(body: str):
    body = body.lstrip()
    value, _ = json.JSONDecoder().raw_decode(body)
    return value


def _typed(obj: dict, key: str, kind: str) -> bool:
    # A present, non-null value must have the declared JSON type.
    if key not in obj or obj[key] is None:
        return True
    v = obj[key]
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "str":
        return isinstance(v, str)
    if kind == "dict":
        return isinstance(v, dict)
    if kind == "list":
        return isinstance(v, list)
    raise ValueError(kind)


def decode_listing(resp: dict) -> dict:
    if resp["status"] is None or resp["error"] is not None:
        return {"failure": "transport"}
    if resp["status"] != 200:
        return {"failure": "status"}
    try:
        v = _first_value(resp["body"] or "")
    except ValueError:
        return {"failure": "decode"}
    if not isinstance(v, dict) or not _typed(v, "query", "dict") or not _typed(v, "continue", "dict"):
        return {"failure": "decode"}
    q = v.get("query") or {}
    if not _typed(q, "allpages", "list"):
        return {"failure": "decode"}
    pages = q.get("allpages") or []
    for e in pages:
        if not isinstance(e, dict) or not (_typed(e, "pageid", "int") and _typed(e, "ns", "int")
                                           and _typed(e, "title", "str")):
            return {"failure": "decode"}
    c = v.get("continue") or {}
    if not (_typed(c, "continue", "str") and _typed(c, "apcontinue", "str")):
        return {"failure": "decode"}
    return {"failure": None, "entries": pages, "cont": c.get("continue"), "apcontinue": c.get("apcontinue"),
            "has_query": "query" in v}


_REV_FIELDS = {"revid": "int", "parentid": "int", "timestamp": "str", "size": "int", "sha1": "str",
               "slots": "dict"}
_MAIN_FIELDS = {"*": "str", "contentmodel": "str", "contentformat": "str"}


def decode_revision(resp: dict | None):
    if resp is None or resp["status"] is None or resp["body"] is None or resp["error"] is not None:
        return "transport", None
    body = resp["body"]
    if body.strip() == "":
        return "decode", None
    try:
        v = _first_value(body)
    except ValueError:
        return "decode", None
    if v is None:
        v = {}
    if not isinstance(v, dict) or not _typed(v, "query", "dict"):
        return "decode", None
    q = v.get("query") or {}
    if not _typed(q, "pages", "dict"):
        return "decode", None
    pages = q.get("pages") or {}
    for p in pages.values():
        if p is None:
            continue
        if not isinstance(p, dict) or not (_typed(p, "pageid", "int") and _typed(p, "ns", "int")
                                           and _typed(p, "title", "str") and _typed(p, "revisions", "list")):
            return "decode", None
        for r in p.get("revisions") or []:
            if not isinstance(r, dict) or not all(_typed(r, k, t) for k, t in _REV_FIELDS.items()):
                return "decode", None
            slots = r.get("slots") or {}
            if not _typed(slots, "main", "dict"):
                return "decode", None
            main = slots.get("main") or {}
            if not all(_typed(main, k, t) for k, t in _MAIN_FIELDS.items()):
                return "decode", None
    usable = [(p.get("pageid") or 0, k, p) for k, p in pages.items() if p and p.get("revisions")]
    if not usable:
        return "no_revision", None
    _, _, page = min(usable, key=lambda t: (t[0], t[1]))
    return "ok", page


def stamp(ts: dt.datetime) -> str:
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def simulate(folder: str) -> dict:
    runs = load(folder, "archive_runs")
    listing, revisions = {}, {}
    for r in load(folder, "listing_responses"):
        key = (r["run_id"], r["ns_ord"], r["batch_no"])
        if key not in listing or listing[key]["response_id"] < r["response_id"]:
            listing[key] = r
    for r in load(folder, "revision_responses"):
        key = (r["run_id"], r["ns_ord"], r["batch_no"], r["pos"])
        if key not in revisions or revisions[key]["response_id"] < r["response_id"]:
            revisions[key] = r
    archive = {r["page_id"]: r for r in load(folder, "archive_base")}
    batches, kept, rejects, rows, states = set(), set(), set(), [], {}
    writes, before, growth, writer = {}, {}, [], {}
    for seq, run in enumerate(sorted(runs, key=lambda r: (r["started_at"], r["run_id"])), start=1):
        rid = run["run_id"]
        run_writes = {}
        cfg = run["from_config_file"]
        namespaces = run["namespaces"] if run["namespaces"] is not None else ([] if cfg else [0])
        limit = run["page_limit"] if run["page_limit"] is not None else (0 if cfg else 100)
        failed = False
        for ns_ord, ns in enumerate(namespaces):
            if failed:
                states[(rid, ns_ord)] = "dropped"
                continue
            entries, b, ns_failed = [], 0, False
            if (rid, ns_ord, 0) not in listing:
                states[(rid, ns_ord)] = "missing"
                continue
            while (rid, ns_ord, b) in listing:
                dec = decode_listing(listing[(rid, ns_ord, b)])
                batches.add((rid, ns_ord, b))
                if dec["failure"]:
                    ns_failed = True
                    break
                entries.extend((b, pos, e) for pos, e in enumerate(dec["entries"]))
                if dec["cont"] is None or dec["cont"] == "" or limit <= 0 or len(entries) >= limit:
                    break
                b += 1
            if ns_failed:
                states[(rid, ns_ord)] = "failed"
                failed = True
                continue
            states[(rid, ns_ord)] = "kept"
            if limit > 0:
                entries = entries[:limit]
            for b, pos, e in entries:
                slot = (rid, ns_ord, b, pos)
                kept.add(slot)
                outcome, page = decode_revision(revisions.get(slot))
                if outcome != "ok":
                    rejects.add((*slot, ns, e.get("pageid"), e.get("title"), outcome))
                    continue
                rev = page["revisions"][0]
                main = (rev.get("slots") or {}).get("main") or {}
                row = {"page_id": page.get("pageid") or 0, "namespace": ns, "title": page.get("title") or "",
                       "text": main.get("*") or "", "rev_id": rev.get("revid") or 0,
                       "parent_id": rev.get("parentid") or 0, "rev_timestamp": rev.get("timestamp") or "",
                       "rev_sha1": rev.get("sha1") or "", "rev_size": rev.get("size") or 0,
                       "content_model": main.get("contentmodel") or "",
                       "content_format": main.get("contentformat") or "",
                       "retrieved_at": stamp(revisions[slot]["fetched_at"])}
                landed = revisions[slot]
                rows.append((slot, row, {"listed_page_id": e.get("pageid"), "listed_title": e.get("title"),
                                         "page_ns": page.get("ns"), "fetched_at": landed["fetched_at"],
                                         "response_id": landed["response_id"], "started_at": run["started_at"]}))
                if row["page_id"] not in run_writes:
                    before[(rid, row["page_id"])] = archive.get(row["page_id"])
                run_writes[row["page_id"]] = row
                archive[row["page_id"]] = row
        inserted = sum(1 for pid in run_writes if before[(rid, pid)] is None)
        growth.append((rid, seq, inserted, len(run_writes) - inserted, len(archive)))
        for pid, row in run_writes.items():
            writes[(rid, pid)] = row
            writer[pid] = rid
    return {"archive": archive, "batches": batches, "kept": kept, "rejects": rejects, "rows": rows,
            "states": states, "writes": writes, "before": before, "growth": growth, "writer": writer}
