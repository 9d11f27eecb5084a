"""How far the sources of a language differ in their words.

Terms found in enough documents of a language form its vocabulary.  It is sorted
and held as a minimal transducer, which the texts run through to be counted again
by source, now with a number for every term; the numbers follow the order of the
terms, so they also settle ties.

The transducer goes to every task, so it holds the ``FREQUENT`` most frequent
terms at most.  Words that it does not know are joined with the rest of the
vocabulary, if there is one; they are rare, so none of them weighs on one task.
Comparing sources takes a matrix of sources and terms, dealt out by ranges of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikistow.functions.scans import global_rank
from wikistow.llm import hashing, runs
from wikistow.llm.token_counts import most_frequent
from wikistow.llm.transducer import Transducer
from wikistow.session import ship_package, stage

FREQUENT = 1 << 20
#: Counts in one range of terms at most.
MATRIX = 1 << 18
_BREAK = b"\xff"  # between language and term; no UTF-8 text has it
_SCALE = 1000  # three times makes 10**9


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return runs.runs(runs.LETTER_OR_WIDE[data], offsets)


def _groups(columns: list[pa.Array]) -> tuple[list[tuple], np.ndarray]:
    """The distinct rows of some columns, and which of them each row is."""
    number: dict[tuple, int] = {}
    rows = [number.setdefault(row, len(number)) for row in zip(*(c.to_pylist() for c in columns))]
    return list(number), np.array(rows, dtype=np.int64)


def vocabulary(documents: DataFrame, least: int = 10) -> DataFrame:
    """Terms in at least ``least`` documents of their language, numbered in order: ``lang, term, docs, place``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, lang_of = _groups([batch["lang"]])
            names = pa.array([name for name, in langs], pa.string())
            for first, end, data, offsets in hashing.text_blocks(batch["text"]):
                data = hashing.lowered(data)
                starts, ends, rows = _terms(data, offsets)
                _, at, kind = np.unique(runs.run_hashes(data, starts, ends), return_index=True, return_inverse=True)
                once = np.unique(rows * (len(at) + 1) + kind)
                pair, docs = np.unique(lang_of[first:end][once // (len(at) + 1)] * (len(at) + 1) + once % (len(at) + 1), return_counts=True)
                which = at[pair % (len(at) + 1)]
                yield pa.RecordBatch.from_arrays([names.take(pa.array(pair // (len(at) + 1))),
                                                  runs.strings(data, starts[which], ends[which]), pa.array(docs)], ["lang", "term", "docs"])

    found = documents.select("lang", "text").mapInArrow(count, "lang string, term string, docs long")
    kept = found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
    return stage(global_rank(kept, ["lang", "term"], "place"), "terms")


def count_terms(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each source of a language has each term of ``terms``: ``lang, source, place, n`` (staged)."""
    frequent = most_frequent(terms, "docs", FREQUENT).select("lang", "term", "place").toArrow()
    keys = [a.encode() + _BREAK + b.encode() for a, b in zip(frequent["lang"].to_pylist(), frequent["term"].to_pylist())]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    shared = documents.sparkSession.sparkContext.broadcast(
        (Transducer([keys[i] for i in order]), frequent["place"].to_numpy()[np.array(order, dtype=np.int64)]))
    whole = len(keys) == terms.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, places = shared.value
        for batch in batches:
            groups, group_of = _groups([batch["lang"], batch["source"]])
            begins = [np.frombuffer(lang.encode() + _BREAK, dtype=np.uint8) for lang, _ in groups]
            begun = [vocabulary.read(b, np.zeros(1, dtype=np.int64), np.array([len(b)])) for b in begins]
            state, place = (np.concatenate(x) for x in zip(*begun))
            langs, sources = (pa.array(x, pa.string()) for x in zip(*groups))
            for first, end, data, offsets in hashing.text_blocks(batch["text"]):
                data = hashing.lowered(data)
                starts, ends, rows = _terms(data, offsets)
                _, kind = np.unique(runs.run_hashes(data, starts, ends), return_inverse=True)
                # Equal words of one source go through together.
                _, at, n = np.unique(group_of[first:end][rows] * (len(kind) + 1) + kind, return_index=True, return_counts=True)
                group = group_of[first:end][rows[at]]
                reached, number = vocabulary.read(data, starts[at], ends[at], state[group], place[group])
                known = (reached >= 0) & vocabulary.final[reached]
                out = np.flatnonzero(known) if whole else np.arange(len(at))
                unknown = ~known[out]
                spelled = runs.strings(data, starts[at[out]], np.where(unknown, ends[at[out]], starts[at[out]]))
                number = places[np.where(known, number, 0)[out]] if len(places) else np.zeros(len(out), dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(group[out])), sources.take(pa.array(group[out])), pa.array(number, mask=unknown),
                     spelled, pa.array(n[out])], ["lang", "source", "place", "term", "n"])

    found = documents.select("lang", "source", "text").mapInArrow(count, "lang string, source string, place long, term string, n long")
    if not whole:
        found = stage(found.groupBy("lang", "source", "place", "term").agg(F.sum("n").alias("n")), "term-counts")
        rest = found.where(F.col("place").isNull()).drop("place").join(terms.select("lang", "term", "place"), ["lang", "term"])
        found = found.where(F.col("place").isNotNull()).select("lang", "source", "place", "n").unionByName(
            rest.select("lang", "source", "place", "n"))
    return stage(found.groupBy("lang", "source", "place").agg(F.sum("n").alias("n")), "term-counts")


def _shares(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (total + 2 * terms)), by long division so that nothing overflows."""
    whole, rest = np.divmod(count + 2, total + 2 * terms)
    for _ in range(3):
        more, rest = np.divmod(rest * _SCALE, total + 2 * terms)
        whole = whole * _SCALE + more
    return whole + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def divergence(documents: DataFrame, least: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has every other source of the language, by the sum of the
    distances of all terms' shares.  Part ``term`` has the ``top`` terms that the source
    uses more than its language does.  Shares are counted in billionths, each term with
    two more occurrences than it has.  NULL in ``text, lang, source`` counts as ''.  Languages
    without a vocabulary have pairs at distance 0.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = vocabulary(documents, least)
    counts = count_terms(documents, terms)
    groups = stage(documents.select("lang", "source").distinct(), "sources")
    # The result has a row for every pair of sources, so a list of them is small beside it.
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    sources: dict[str, dict[str, int]] = {}
    for row in totals.orderBy("lang", "source").collect():
        sources.setdefault(row["lang"], {})[row["source"]] = row["total"] or 0
    sizes = {row["lang"]: row["count"] for row in terms.groupBy("lang").count().collect()}
    width = max(1, MATRIX // max(map(len, sources.values()), default=1))

    def compare(rows: pa.Table) -> pa.Table:
        lang = rows["lang"][0].as_py()
        names, size = list(sources[lang]), sizes[lang]
        total = np.array(list(sources[lang].values()), dtype=np.int64)[:, None]
        places, column = np.unique(rows["place"].to_numpy(), return_inverse=True)
        number = {name: i for i, name in enumerate(names)}
        matrix = np.zeros((len(names), len(places)), dtype=np.int64)
        matrix[[number[s] for s in rows["source"].to_pylist()], column] = rows["n"].to_numpy()
        share = _shares(matrix, total, size)
        common = _shares(matrix.sum(axis=0), total.sum(), size)
        out = {"source": [], "other": [], "place": [], "value": []}
        for i, name in enumerate(names):
            out["source"] += [name] * len(names)
            out["other"] += names
            out["place"] += [None] * len(names)
            out["value"] += _distance(share[i], share).sum(axis=1).tolist()
            more = np.flatnonzero((matrix[i] > 0) & (share[i] > common))
            value = _distance(share[i, more], common[more])
            best = np.lexsort((places[more], -value))[:top]
            out["source"] += [name] * len(best)
            out["other"] += [None] * len(best)
            out["place"] += places[more[best]].tolist()
            out["value"] += value[best].tolist()
        return pa.table({"lang": pa.array([lang] * len(out["value"]), pa.string()), "source": pa.array(out["source"], pa.string()),
                         "other": pa.array(out["other"], pa.string()), "place": pa.array(out["place"], pa.int64()),
                         "value": pa.array(out["value"], pa.int64())})

    found = stage(counts.groupBy("lang", F.floor(F.col("place") / width).alias("range")).applyInArrow(
        compare, "lang string, source string, other string, place long, value long"), "source-distances")
    sums = found.where(F.col("other").isNotNull()).groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where(F.col("source") != F.col("item")).join(sums, ["lang", "source", "item"], "left")
    by_value = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("value", F.coalesce("value", F.lit(0))).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value.orderBy(F.desc("value"), "item")).alias("rank"))
    best = found.where(F.col("place").isNotNull()).withColumn("rank", F.row_number().over(by_value.orderBy(F.desc("value"), "place")))
    best = best.where(F.col("rank") <= top).join(terms.select("lang", "place", F.col("term").alias("item")), ["lang", "place"])
    return pairs.unionByName(best.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
