"""Document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once.  The top bits of the hash choose one
of ``BINS`` bins and the smallest hash of each bin is kept.  An empty bin
copies the value of another bin, found by walking the bin's own fixed random
order of bins up to the first filled one (optimal densification: every filled
bin is equally likely, and two texts that agree on the filled bins agree on
the copies).  Only the low ``BITS`` bits of each value, hashed with its bin's
number, are stored; likeness subtracts the matches that so few bits produce
by chance.

Rules for odd input: NULL text counts as empty, a text with fewer words than a
shingle is one shingle, and a text without words has the empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikistow.llm import hashing
from wikistow.session import ship_package

BINS = 512
BITS = 4
SHINGLE_WORDS = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_WALK = 16

_orders: tuple[np.ndarray, np.ndarray] | None = None


def _bin_orders() -> tuple[np.ndarray, np.ndarray]:
    """Each bin's random order of all bins, and every bin's place in that order."""
    global _orders
    if _orders is None:
        order = np.argsort(hashing.mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
        _orders = order, np.argsort(order, axis=1).astype(np.int16)
    return _orders


def _fill_empty(bins: np.ndarray) -> None:
    order, place = _bin_orders()
    source = bins.copy()
    text, slot = np.nonzero(bins == _EMPTY)
    for step in range(_WALK):
        taken = source[text, order[slot, step]]
        bins[text, slot] = taken
        left = taken == _EMPTY
        text, slot = text[left], slot[left]
    left, starts = np.unique(text, return_index=True)
    for one, a, b in zip(left, starts, [*starts[1:], len(text)]):
        filled = np.flatnonzero(source[one] != _EMPTY)
        if len(filled):
            slots = slot[a:b]
            bins[one, slots] = source[one, filled[place[np.ix_(slots, filled)].argmin(axis=1)]]


def _fingerprint(texts: pa.Array, size: int) -> list[bytes]:
    out: list[bytes] = []
    for first, end, data, offsets in hashing.text_blocks(texts):
        words, bounds = hashing.word_hashes(data, offsets)
        shingles, bounds = hashing.shingle_hashes(words, bounds, size)
        bins = np.full((end - first) * BINS, _EMPTY)
        row = np.repeat(np.arange(end - first), np.diff(bounds)) * BINS
        np.minimum.at(bins, row + (shingles >> np.uint64(55)).astype(np.int64), shingles)
        bins = bins.reshape(-1, BINS)
        _fill_empty(bins)
        low = (hashing.mix(bins + np.arange(BINS, dtype=np.uint64)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        packed = (low[:, 0::2] << BITS) | low[:, 1::2]
        filled = np.diff(bounds) > 0
        out += [p.tobytes() if ok else b"" for p, ok in zip(packed, filled)]
    return out


def add_fingerprints(df: DataFrame, columns: dict[str, str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a fingerprint column (binary, ``BINS * BITS`` bits) per text column.

    ``columns`` maps each new column to the text column it fingerprints.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(name, T.BinaryType()) for name in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = list(batch.columns)
            for text in columns.values():
                arrays.append(pa.array(_fingerprint(batch.column(text), shingle_words), pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, *columns])

    return df.mapInArrow(run, schema)


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    chance = 1 / (1 << BITS)
    out = np.empty(len(a))
    for i, (x, y) in enumerate(zip(a.to_pylist(), b.to_pylist())):
        if not x or not y:
            out[i] = float(not x and not y)
            continue
        differ = np.frombuffer(x, np.uint8) ^ np.frombuffer(y, np.uint8)
        same = np.count_nonzero(differ & 15 == 0) + np.count_nonzero(differ < 16)
        out[i] = max(0.0, (same / BINS - chance) / (1 - chance))
    return pa.array(out)


def likeness(a: str, b: str):
    """Estimated Jaccard likeness (0 to 1) of two fingerprint columns.

    Two empty fingerprints are alike (1); an empty and a filled one are not (0).
    """
    return F.arrow_udf(_likeness, T.DoubleType())(a, b)


def with_next(df: DataFrame, key: str, columns: dict[str, str], buckets: int | None = None,
              keys: DataFrame | None = None) -> DataFrame:
    """Add the values of the following row in descending ``key`` order; the last row is followed by the first.

    ``columns`` maps each new column to the column it takes from the following
    row.  Rows are dealt into key ranges of equal size.  The first row of each
    range is also copied to the range before it, so every range can be scanned
    on its own.  Rows with equal keys follow one another in the order of the
    taken columns.  ``keys`` may give the same keys from a cheaper plan than ``df``.
    """
    keys = df.select(key) if keys is None else keys
    buckets = buckets or 8 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = keys.approxQuantile(key, [i / buckets for i in range(1, buckets)], 1 / (4 * buckets)) if buckets > 1 else []
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]

    def dealt(frame: DataFrame) -> DataFrame:
        cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_range", handleInvalid="keep")
        return (cut.transform(frame.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))))
                .withColumn("_range", F.col("_range").cast("int")).drop("_key"))

    heads = sorted(((r["_range"], r["_head"]) for r in
                    dealt(keys).groupBy("_range").agg(F.max(key).alias("_head")).collect()), reverse=True)
    guests = [(head, heads[i - 1][0], i == 0) for i, (_, head) in enumerate(heads)]
    kind = df.schema[key].dataType.simpleString()
    table = df.sparkSession.createDataFrame(guests, f"_head {kind}, _to int, _wraps boolean")
    homes = F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest")))
    visit = F.struct(F.col("_to").alias("range"), F.when(F.col("_wraps"), 2).otherwise(1).alias("guest"))
    spread = (dealt(df).join(F.broadcast(table), F.col(key).eqNullSafe(F.col("_head")), "left")
              .withColumn("_at", F.explode(F.when(F.col("_to").isNull(), homes)
                                           .otherwise(F.concat(homes, F.array(visit)))))
              .select(*df.columns, "_at"))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", F.desc(key), *sorted(set(columns.values())))
    follows = spread.select(*df.columns, F.col("_at.guest").alias("_guest"),
                            *[F.lead(c).over(order).alias(name) for name, c in columns.items()])
    return follows.where(F.col("_guest") == 0).drop("_guest")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare them.

    The edited copy replaces the last third of the text by the start of the
    next document (descending ``doc_id``, the first after the last).
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(add_fingerprints(texts, {"fp": "text"}), "doc_id", {"next_text": "text", "next_fp": "fp"},
                      keys=documents.select("doc_id"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = (pairs.withColumn("n_chars", F.char_length("text").cast("long"))
              .select("doc_id", "n_chars", "fp", "next_fp",
                      F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")),
                               F.substring("next_text", F.lit(1), cut)).alias("edited")))
    done = (add_fingerprints(edited.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)),
                             {"edited_fp": "edited"}).drop("edited"))
    return done.select(
        "doc_id", "n_chars", "edited_sha256",
        F.lower(F.hex("fp")).alias("fingerprint"), F.lower(F.hex("edited_fp")).alias("edited_fingerprint"),
        likeness("fp", "edited_fp").alias("near_edited"), likeness("fp", "next_fp").alias("near_next"))
