"""Near-duplicate documents by an inverted join on signature coordinates.

Each text becomes a set of word shingles.  Documents with equal sets form one
class, and only classes are compared:

1. A class gets a signature of ``COORDINATES`` coordinates.  One coordinate
   hashes ``ROWS`` MinHash values together, so two sets of likeness J agree on
   it with probability J**ROWS.
2. Classes are posted under each (coordinate, value) pair.  Two classes that
   agree on ``MATCHES`` coordinates or more must meet in one of the first
   ``COORDINATES - MATCHES + 1``, so the others are never posted (prefix).
   Postings with a single class are dropped (skip).
3. Within a posting, agreements are counted over whole signatures.  Pairs with
   ``MATCHES`` or more are retained as a spanning forest, never as all pairs.
4. The connected families found so are checked on full shingle sets, and the
   confirmed links give the result.

With the values below a pair at the likeness threshold of 0.8 is missed with
a probability of 5 in a million.  Postings and families that are too large
for one task are cut into blocks, and each pair of blocks is its own task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow.llm import hashing
from wikistow.llm.components import components
from wikistow.session import ship_package, stage

SHINGLE_WORDS = 5
LIKENESS_PERCENT = 80
COORDINATES = 32
ROWS = 3
MATCHES = 5
PREFIX = COORDINATES - MATCHES + 1
#: Classes, and shingles, that one task compares at once.
BLOCK_CLASSES = 1024
BLOCK_SHINGLES = 2_000_000


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        least = np.minimum(least, (factors[:, None] * shingles[None, start:start + 1024]).min(axis=1))
    rows = hashing.mix(least).reshape(COORDINATES, ROWS)
    return (hashing.mix(rows.sum(axis=1)) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in hashing.text_blocks(texts):
        words, bounds = hashing.word_hashes(data, offsets, lower=True)
        shingles, bounds = hashing.shingle_hashes(words, bounds, size)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(shingles[a:b])


def sketches(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, digest, signature`` of every document; equal sets have equal digests."""
    ship_package(documents.sparkSession)
    schema = "doc_id long, n_shingles long, digest binary, signature array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.arange(1, COORDINATES * ROWS + 1, dtype=np.uint64)
        factors = hashing.mix(steps) | np.uint64(1)
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for found in _shingle_sets(batch.column("text"), shingle_words):
                sizes.append(len(found))
                sums = [int(found.sum()), int(hashing.mix(found ^ np.uint64(0x5BD1E995)).sum())]
                digests.append(b"".join(s.to_bytes(8, "little") for s in sums))
                signatures.append(_signature(found, factors))
            flat = np.concatenate(signatures) if signatures else np.zeros(0, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES),
                                             pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists],
                names=["doc_id", "n_shingles", "digest", "signature"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


class _Forest:
    """Union-find that reports which links joined two trees."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return int(x)

    def join(self, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
        joined = []
        apart = self.parent[a] != self.parent[b]
        for x, y in zip(a[apart].tolist(), b[apart].tolist()):
            p, q = self.root(x), self.root(y)
            if p != q:
                self.parent[max(p, q)] = min(p, q)
                joined.append((x, y))
        return joined


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no group is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = [batch.slice(cut)]
        else:
            waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _agreeing(table: pa.Table) -> list[tuple[int, int]]:
    """A spanning forest of the pairs in one posting that agree on enough coordinates."""
    keys = table["task"].to_numpy()
    signatures = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    forest, links = _Forest(len(keys)), []
    lag, first = 1, np.arange(len(keys) - 1)
    while len(first):
        first = first[first < len(keys) - lag]
        first = first[keys[first] == keys[first + lag]]
        agree = np.count_nonzero(signatures[first] == signatures[first + lag], axis=1) >= MATCHES
        links += forest.join(first[agree], first[agree] + lag)
        lag += 1
    return links


def _alike(table: pa.Table, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs in each family whose full sets are alike."""
    keys = table["task"].to_numpy()
    sets = table["shingles"].combine_chunks()
    bounds, values = sets.offsets.to_numpy(), sets.values.to_numpy()
    forest, links = _Forest(len(keys)), []
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    for start, end in zip(cuts[:-1], cuts[1:]):
        if end - start < 2:
            continue
        sizes = np.diff(bounds[start:end + 1]).astype(np.int64)
        common = _overlaps(values[bounds[start]:bounds[end]], sizes)
        union = sizes[:, None] + sizes[None, :] - common
        a, b = np.nonzero(np.triu(100 * common >= percent * union, 1))
        links += forest.join(a + start, b + start)
    return links


def _overlaps(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sizes of all intersections between a few sets, from slices of their membership matrix."""
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    column = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
    shared = np.bincount(column)[column] > 1
    owner, column = owner[order][shared], column[shared]
    column = np.concatenate([[0], np.cumsum(column[1:] != column[:-1])]) if len(column) else column
    common = np.zeros((n, n), dtype=np.int64)
    width = max(256, (1 << 22) // n)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        member = np.zeros((n, min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        member[owner[a:b], column[a:b] - low] = 1
        common += np.rint(member @ member.T).astype(np.int64)
    return common


def _links(rows: DataFrame, blocks: str, find: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Apply ``find`` to every group of ``rows``; a group of several ``blocks`` is compared block pair by block pair."""
    own = F.pmod(F.xxhash64("rep", F.lit(7)), F.col(blocks))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    dealt = (rows.withColumn("_own", own).withColumn("_other", other)
             .withColumn("task", F.xxhash64("group", F.least("_own", "_other"), F.greatest("_own", "_other")))
             .drop("group", blocks, "_own", "_other"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "task"):
            rep = table["rep"].to_numpy()
            links = np.array(find(table), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(rep[links[:, 0]]), pa.array(rep[links[:, 1]])], names=["a", "b"])

    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def _candidate_links(classes: DataFrame) -> DataFrame:
    postings = classes.select("rep", F.posexplode(F.slice("signature", 1, PREFIX)).alias("coordinate", "value"))
    sizes = postings.groupBy("coordinate", "value").agg(F.count("*").alias("n")).where("n > 1")
    # Spark counts an array as one element, so it takes the postings for a small table. They must never be broadcast.
    met = postings.hint("merge").join(sizes, ["coordinate", "value"]).select(
        "rep", F.xxhash64("coordinate", "value").alias("group"),
        F.ceil(F.col("n") / BLOCK_CLASSES).alias("blocks"))
    return _links(met.join(classes.select("rep", "signature").hint("merge"), "rep"), "blocks", _agreeing)


def _with_shingles(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``documents`` with ``text`` replaced by the sorted set of its shingle hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [s.view(np.int64) for s in _shingle_sets(part.column("text"), shingle_words)]
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(sets)))
                rest = [n for n in part.schema.names if n != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in rest), lists], names=[*rest, "shingles"])

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in documents.schema.fields if f.name != "text"]
    return documents.mapInArrow(run, ", ".join([*kept, "shingles array<long>"]))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    percent: int = LIKENESS_PERCENT) -> DataFrame:
    """The near-duplicate component of every row of ``documents`` (``doc_id``, ``text``).

    Two documents are linked if their shingle sets share at least ``percent``
    hundredths of their union.  A-Z count as lower case.  A text with fewer
    words than a shingle is one shingle; NULL and wordless texts are linked with
    nothing.  Returns ``doc_id, n_shingles, component_id, kept``:
    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks that document.  A repeated ``doc_id`` yields one row per
    input row.
    """
    sketch = stage(sketches(documents, shingle_words), "sketches")
    classes = stage(sketch.where("n_shingles > 0").groupBy("digest")
                    .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
                         F.first("signature").alias("signature")), "classes")
    families = stage(components(_candidate_links(classes)).withColumnRenamed("node", "rep"), "families")
    sizes = (families.join(classes.select("rep", "n_shingles"), "rep").groupBy("component")
             .agg(F.greatest(F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
                  .alias("blocks")))
    texts = documents.select(F.col("doc_id").cast("long").alias("rep"), "text")
    members = (families.join(sizes, "component").select("rep", F.col("component").alias("group"), "blocks")
               .join(texts, "rep"))
    confirmed = components(_links(_with_shingles(members, shingle_words), "blocks",
                                  lambda table: _alike(table, percent)))
    named = (classes.select("digest", "rep").join(confirmed, F.col("rep") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "rep").alias("component")))
    return (sketch.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         percent: int = LIKENESS_PERCENT) -> DataFrame:
    """``documents`` without the near duplicates of a document with a smaller ``doc_id``."""
    dropped = near_duplicates(documents, shingle_words, percent).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
