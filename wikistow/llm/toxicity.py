"""Toxicity scores from subword embeddings.

A word is the mean of the embeddings of its character n-grams, so a misspelling
shares most of its vector with the word it imitates.  The words of a passage of
``PASSAGE_WORDS`` words are averaged and go through a linear softmax layer; a
text is as toxic as its worst passage.  Embeddings and layer are trained
together with numpy, on a bounded sample of labelled texts, with a soft maximum
over passages so that the model itself finds the passages that matter.

For scoring, embeddings and layer collapse to one number per n-gram, and whole
batches are scored without a loop over words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikistow.llm import hashing
from wikistow.session import ship_package

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
DIMENSIONS = 8
PASSAGE_WORDS = 4
#: Labelled texts used for training at most, per class.
TRAIN_TEXTS = 800
STEPS = 60
#: Share of the training texts that an n-gram must occur in to get an embedding.
MIN_SHARE = 0.01
RATE = 0.1
FLOOR = 0.3
GAIN = 8.0
THRESHOLD = 0.3


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and word of every n-gram, and each text's bounds in the words.

    A word counts with the space before and after it, A-Z as lower case.
    """
    # Each text gets a space at both ends, so that its first and last word have theirs.
    sizes = np.diff(offsets)
    shift = np.repeat(np.arange(len(sizes)) * 2 + 1, sizes)
    padded = np.full(len(data) + 2 * len(sizes), 0x20, dtype=np.uint8)
    padded[np.arange(len(data)) + shift] = hashing.lowered(data)
    offsets = offsets + 2 * np.arange(len(offsets))
    space = hashing.is_space(padded)
    padded[space] = 0x20
    opens = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    word_of = np.cumsum(np.bincount(opens, minlength=len(padded) + 1)) - 1
    gaps = np.concatenate([[0], np.cumsum(space)])
    value = padded.astype(np.uint32) + np.uint32(1)
    buckets, words = [], []
    run = value.copy()
    for size in range(2, max(SIZES) + 1):
        run = run[:-1] * np.uint32(0x01000193) ^ value[size - 1:]
        if size in SIZES:
            # Inside an n-gram, all but the first and last character belong to one word.
            at = np.flatnonzero(gaps[size - 1:len(run) + size - 1] == gaps[1:len(run) + 1])
            mixed = (run[at] + np.uint32(size)) * np.uint32(0x9E3779B1)
            buckets.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS))
            words.append(word_of[at + 1])
    return (np.concatenate(buckets).astype(np.int32), np.concatenate(words).astype(np.int32), np.searchsorted(opens, offsets))


def _passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's passage, and each text's bounds in the passages (an empty text has one, without words)."""
    words = np.diff(bounds)
    counts = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], words)
    return np.repeat(first[:-1], words) + within // PASSAGE_WORDS, first


def _mean_over(owner: np.ndarray, values: np.ndarray, n: int, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(owner, values, n) / sizes


def _score_block(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    buckets, word, bounds = _ngrams(data, offsets)
    n = int(bounds[-1])
    passage, first = _passages(bounds)
    each = _mean_over(word, weights[buckets], n, np.maximum(1, np.bincount(word, minlength=n)))
    logits = _mean_over(passage, each, first[-1], np.maximum(1, np.bincount(passage, minlength=first[-1]))) + bias
    return 1 / (1 + np.exp(-np.clip(np.maximum.reduceat(logits, first[:-1]), -50, 50)))


def train(texts: list[str], labels: np.ndarray, share: float, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit the model; ``share`` is the true share of toxic texts, which the sample need not have.

    Returns one weight per n-gram bucket and the bias.
    """
    rng = np.random.default_rng(seed)
    parts, done, texts_with = [], 0, np.zeros(BUCKETS, dtype=np.int32)
    for _, _, data, offsets in hashing.text_blocks(pa.array(texts, pa.large_string())):
        buckets, word, bounds = _ngrams(data, offsets)
        text = np.searchsorted(bounds, word, side="right") - 1
        texts_with += np.bincount(np.unique(text * BUCKETS + buckets) % BUCKETS, minlength=BUCKETS)
        parts.append((buckets, word + np.int32(done), np.diff(bounds)))
        done += int(bounds[-1])
    buckets, word = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([p[2] for p in parts]))])
    del parts
    passage, first = _passages(bounds)
    passage = passage.astype(np.int32)
    # What each n-gram contributes to its passage's mean.
    per_word = np.bincount(word, minlength=done)
    per_passage = np.maximum(1, np.bincount(passage, minlength=first[-1]))
    owner = passage[word]
    weight = (GAIN / per_word[word] / per_passage[owner]).astype(np.float32)
    text_of = np.repeat(np.arange(len(labels)), np.diff(first))
    # N-grams of few texts would only help to learn those texts by heart.
    common = texts_with >= MIN_SHARE * len(labels)
    used, place = np.flatnonzero(common), np.cumsum(common, dtype=np.int32) - 1
    seen = common[buckets]
    buckets, owner, weight = place[buckets[seen]], owner[seen], weight[seen]

    y = np.asarray(labels, dtype=np.float64)
    toxic = max(1.0, y.sum())
    importance = np.where(y > 0, share / toxic, (1 - share) / max(1.0, len(y) - toxic))
    embeddings = np.zeros((len(used), DIMENSIONS), dtype=np.float32)
    layer, bias = rng.normal(0, 0.5, DIMENSIONS), np.array([np.log(share / (1 - share))])
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (embeddings, layer, bias)]
    for step in range(1, STEPS + 1):
        # The passage logits need only each n-gram's share in the layer's output.
        logits = np.bincount(owner, weight * (embeddings @ layer)[buckets], first[-1]) + bias[0]
        top = np.maximum.reduceat(logits, first[:-1])
        soft = np.exp(logits - top[text_of])
        soft /= np.bincount(text_of, soft)[text_of]
        pooled = np.bincount(text_of, soft * logits)
        error = (1 / (1 + np.exp(-pooled)) - y) * importance
        push = error[text_of] * soft * (1 + logits - pooled[text_of])
        per_bucket = np.bincount(buckets, weight * push[owner], len(used))
        slopes = (per_bucket[:, None] * layer, embeddings.T @ per_bucket, np.array([push.sum()]))
        for p, (mean, square), slope in zip((embeddings, layer, bias), state, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            # The floor keeps rare n-grams, whose slopes are small, from moving as fast as telling ones.
            scale = np.sqrt(square / (1 - 0.99 ** step))
            p -= RATE * (mean / (1 - 0.9 ** step)) / (scale + FLOOR * scale.max() + 1e-12)
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[used] = GAIN * (embeddings @ layer)
    return weights, float(bias[0])


def fit_on(documents: DataFrame, labels: DataFrame, texts_per_class: int = TRAIN_TEXTS) -> tuple[np.ndarray, float]:
    """Train on at most ``texts_per_class`` labelled documents of each class, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or NULL, which is left out).
    Without examples of both classes every text gets the known share of toxic ones.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    if len(counts) < 2:
        return np.zeros(BUCKETS, dtype=np.float32), float(np.log(share / (1 - share)))
    chosen = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class).unionAll(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_class))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").toArrow()
    return train([t or "" for t in rows["text"].to_pylist()], rows["toxic"].to_numpy(), share)


def toxicity(df: DataFrame, text: str, model: tuple[np.ndarray, float]) -> Column:
    """Probability (0 to 1) that a text is toxic; NULL counts as the empty text."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        weights, bias = shared.value
        blocks = [_score_block(data, offsets, weights, bias) for _, _, data, offsets in hashing.text_blocks(texts)]
        return pa.array(np.concatenate(blocks) if blocks else np.zeros(0))

    return F.arrow_udf(run, "double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows whose labels are kept from training, by a checksum of the id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labels that are not held out and score every document."""
    model = fit_on(documents, labels.where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity(documents, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
