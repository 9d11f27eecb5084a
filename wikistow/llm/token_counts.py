"""Token counts of documents, without their token ids.

A byte-level tokenizer cuts a text into pre-tokens and splits each of them on
its own.  So the tokens of every distinct pre-token are counted once, and a
document's count is the sum over its pre-tokens, each times its frequency.

A few pre-tokens make up most of all text.  Those, at most ``FREQUENT`` of them,
are sent to every task and summed where the text is read.  All others are
joined by hash, and none of them is frequent enough to weigh on one task.
Pre-tokens are named by 64-bit hashes: among a billion different ones, the
chance that any two share a name is about 3 %.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow.llm import hashing, pretokens, runs
from wikistow.session import ship_package, stage

#: Most pre-tokens whose counts go to every task (16 bytes each).
FREQUENT = 1 << 17
_STEPS = 8  # classes of frequency per factor e


def _read(path: str) -> tuple[str, tuple[str, ...]]:
    """A tokenizer's JSON text and its special tokens."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    split = spec["pre_tokenizer"] or {}
    if split.get("type") != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]:
        raise ValueError(f"{path}: only byte-level pre-tokens are supported")
    return text, tuple(t["content"] for t in spec["added_tokens"])


def _distinct(documents: DataFrame, text: str, special: tuple[str, ...]) -> DataFrame:
    """Every distinct pre-token with its hash and frequency: ``piece, spelling, n``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in hashing.text_blocks(batch.column(0)):
                starts = pretokens.cut(data, offsets, special)
                keys, first, n = np.unique(pretokens.piece_hashes(data, starts), return_index=True, return_counts=True)
                spelled = runs.strings(data, starts[first], np.append(starts[1:], len(data))[first])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), spelled, pa.array(n)], ["piece", "spelling", "n"])

    found = documents.select(text).mapInArrow(cut, "piece long, spelling string, n long")
    return found.groupBy("piece", "spelling").agg(F.sum("n").alias("n"))


def count_pieces(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """The number of tokens of every distinct pre-token: ``piece, n, tokens`` (staged)."""
    spec, special = _read(tokenizer)
    shared = documents.sparkSession.sparkContext.broadcast(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps all cores busy
        from tokenizers import Tokenizer
        library = Tokenizer.from_str(shared.value)
        library.no_truncation()
        library.no_padding()
        for batch in batches:
            spelled = library.encode_batch(batch["spelling"].to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch["piece"], batch["n"], pa.array(map(len, spelled), pa.int32())],
                                             ["piece", "n", "tokens"])

    return stage(_distinct(documents, text, special).mapInArrow(count, "piece long, n long, tokens int"), "pieces")


def most_frequent(rows: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the greatest counts, ``most`` at most; rows of about equal counts stay together."""
    level = F.floor(F.log(count) * _STEPS)
    limit, total = None, 0
    for row in sorted(rows.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect(), reverse=True):
        total += row["rows"]
        if total > most:
            break
        limit = row["level"]
    return rows.where(F.lit(False) if limit is None else level >= F.lit(limit))


def _frequent(pieces: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and token counts of the most frequent pre-tokens."""
    table = most_frequent(pieces, "n", FREQUENT).select("piece", "tokens").toArrow()
    keys = table["piece"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["tokens"].to_numpy()[order].astype(np.int64)


def _sum_frequent(texts: pa.Array, special: tuple[str, ...], keys: np.ndarray, tokens: np.ndarray) -> pa.Array:
    """Per text its bytes, the tokens of its frequent pre-tokens, and the frequencies of all others."""
    sizes, sums, cuts, others, counts = [], [], [np.zeros(1, dtype=np.int64)], [], []
    for _, _, data, offsets in hashing.text_blocks(texts):
        starts = pretokens.cut(data, offsets, special)
        found = pretokens.piece_hashes(data, starts)
        n = len(offsets) - 1
        row = np.repeat(np.arange(n), np.diff(np.searchsorted(starts, offsets)))
        place = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
        known = keys[place] == found if len(keys) else np.zeros(len(found), dtype=bool)
        sums.append(np.bincount(row[known], tokens[place[known]], minlength=n).astype(np.int64))
        sizes.append(np.diff(offsets))
        row, found = row[~known], found[~known]
        order = np.lexsort((found, row))
        row, found = row[order], found[order]
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (found[1:] != found[:-1]))[:len(row)])
        counts.append(np.diff(np.append(first, len(row))))
        others.append(found[first])
        cuts.append(cuts[-1][-1] + np.searchsorted(row[first], np.arange(1, n + 1)))
    if not sizes:
        return pa.array([], _COUNTS)
    pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(others).view(np.int64)), pa.array(np.concatenate(counts).astype(np.int64))],
                                       fields=list(_PAIR))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(cuts).astype(np.int32)), pairs, type=pa.list_(_PAIR))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.array(np.concatenate(sums)), lists], fields=list(_COUNTS))


_PAIR = pa.struct([("piece", pa.int64()), ("n", pa.int64())])
_COUNTS = pa.struct([("n_bytes", pa.int64()), ("frequent", pa.int64()), ("others", pa.list_(_PAIR))])


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    ``tokenizer`` is the JSON file of a byte-level tokenizer; its special tokens
    count as one where their strings occur in a text, and none are added.  A NULL
    text counts as empty and has no tokens.  Repeated rows and ids each keep their row.
    """
    ship_package(documents.sparkSession)
    _, special = _read(tokenizer)
    pieces = count_pieces(documents, tokenizer)
    shared = documents.sparkSession.sparkContext.broadcast(_frequent(pieces))
    counts = F.arrow_udf(lambda texts: _sum_frequent(texts, special, *shared.value),
                         "struct<n_bytes: long, frequent: long, others: array<struct<piece: long, n: long>>>")
    # The row numbers are stored, so they stay the same however often the table is read.
    rows = stage(documents.select("doc_id", counts("text").alias("_c"), F.monotonically_increasing_id().alias("_row"))
                 .select("doc_id", "_row", "_c.*"), "token-counts")
    others = (rows.select("_row", F.explode("others").alias("_o")).select("_row", "_o.piece", F.col("_o.n").alias("_times"))
              .join(pieces.select("piece", "tokens"), "piece").groupBy("_row").agg(F.sum(F.col("_times") * F.col("tokens")).alias("_rest")))
    total = F.col("frequent") + F.coalesce("_rest", F.lit(0))
    return rows.drop("others").join(others, "_row", "left").select(
        "doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))
