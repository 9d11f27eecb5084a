"""Mixing document sources to target weights.

A source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the natural mix, 0 makes all sources equal.  The exponent
is found by bisection, so that the mix has a given entropy, or so that the
source repeated most appears at most a given number of times as often as the
one repeated least.

The weights are then realised within a token budget.  Each source's documents
lie in ``BLOCKS`` blocks by a hash.  Every pass over a source takes its blocks
in a new random order and stops when the source's part of the budget is used
up.  A block's place in a pass is its place in the whole mix.  Only token sums per source and block are ordered, never documents, so a
source of any size is mixed alike.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikistow.session import stage

BLOCKS = 64
MAX_REPEATS = 2.0


def n_tokens(text: str) -> Column:
    """Tokens as counted for the weights: runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _bisect(measure: Callable[[float], float], target: float, rounds: int = 40) -> float:
    """The exponent in [0, 1] at which the falling ``measure`` meets ``target``, or the nearer end."""
    if measure(1.0) >= target:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(rounds):
        middle = (low + high) / 2
        low, high = (middle, high) if measure(middle) > target else (low, middle)
    return high


def _entropy_at(shares: DataFrame, exponent: float) -> float:
    """Entropy in bits of the mix at an exponent, from one sum over all sources."""
    power = F.pow("share", F.lit(exponent))
    total, logs = shares.agg(F.sum(power), F.sum(power * F.log2("share"))).first()
    return float(math.log2(total) - exponent * logs / total)


def find_exponent(shares: DataFrame, entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> float:
    """The exponent for a target entropy (bits), or else for a repetition limit.

    ``shares`` has one positive ``share`` per source.  An entropy below that of
    the natural mix, or above that of equal sources, gives the nearer of the two.
    """
    least, most = shares.agg(F.min("share"), F.max("share")).first()
    if least is None or least == most:
        return 1.0
    if entropy is not None:
        return _bisect(lambda x: _entropy_at(shares, x), entropy, rounds=20)
    return _bisect(lambda x: (most / least) ** (1 - x), max(1.0, max_repeats))


def mixing_plan(blocks: DataFrame, exponent: float, budget: int | None = None, seed: int = 0) -> DataFrame:
    """Which pass takes which block, and where in the mix: ``source, block, pass, at``.

    ``blocks`` has ``source, block, tokens``.  Without a ``budget`` (in tokens)
    the smallest one is used that takes every document once.  ``at`` (0 to 1) is the
    part of the source's own share that comes before the block in that pass.
    """
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    power = F.pow("total", F.lit(exponent))
    scale = sources.agg(F.sum(power), F.max(F.col("total") / power)).first()
    factor = scale[1] if budget is None else budget / (scale[0] or 1)
    # Whole passes take every block; the last pass takes blocks in its own order up to the quota.
    quotas = (sources.withColumn("quota", power * F.lit(float(factor or 0)))
              .withColumn("whole", F.floor(F.col("quota") / F.col("total") + 1e-9)))
    known = blocks.join(quotas, blocks.source.eqNullSafe(quotas.source)).drop(quotas.source)
    passes = known.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("whole").cast("int") + 1)))
    order = Window.partitionBy("source", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    rest = F.col("quota") - F.col("whole") * F.col("total")
    placed = passes.withColumn("before", before).where(
        (F.col("pass") <= F.col("whole")) | (F.col("before") + F.col("tokens") / 2 <= rest))
    return placed.select("source", "block", "pass", (
        ((F.col("pass") - 1) * F.col("total") + F.col("before")) / F.greatest("quota", "total")).alias("at"))


def mix_sources(documents: DataFrame, budget: int | None = None, entropy: float | None = None,
                max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """``documents`` with each row repeated as often as the mix takes it, with ``_pass`` (from 1), ``_block`` and ``_at``.

    Sorted by ``_at``, the rows are the mix.  NULL is a source of its own.  Documents
    without tokens count as one token, so that they are mixed like the others.
    With a budget below one pass, rows are left out; the budget is met to within
    half a block per source.  Names that start with an underscore are reserved.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")
    tokens = F.greatest(n_tokens("text"), F.lit(1))
    blocks = stage(documents.select("source", block.alias("block"), tokens.alias("tokens"))
                   .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mixing-blocks")
    total = blocks.agg(F.sum("tokens")).first()[0] or 1
    shares = blocks.groupBy("source").agg((F.sum("tokens") / total).alias("share"))
    plan = stage(mixing_plan(blocks, find_exponent(shares, entropy, max_repeats), budget, seed), "mixing-plan")
    plan = plan.select(F.col("source").alias("_source"), F.col("block").alias("_block"), F.col("pass").alias("_pass"), F.col("at").alias("_at"))
    return documents.withColumn("_own", block).join(
        plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_own") == F.col("_block"))).select(
        *documents.columns, "_pass", "_block", "_at")


def in_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` in the order of the mix; those of one block in random order."""
    return mixed.orderBy("_at", F.xxhash64("doc_id", "_pass"), "doc_id")


def mixing_schedule(documents: DataFrame) -> DataFrame:
    """Which document is taken in which pass, and where in the mix: ``doc_id, source, pass, block, at``."""
    mixed = mix_sources(documents.select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", F.col("_pass").alias("pass"), F.col("_block").alias("block"),
                        F.col("_at").alias("at"))
