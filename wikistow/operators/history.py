"""What the archive held for a page just before each run wrote it.

The audits of the write history (changes, regressions, blanked pages) need,
for every ``(run_id, page_id)`` write, the stored row just before that run:
the previous run's write of the page, or the prior archive row for its first
write.  A plain ``lag`` over ``partitionBy("page_id")`` would put every write
of a heavily refetched page into one task, so the writes are split into
chunks of ``2**chunk_bits`` consecutive runs: ``lag`` runs within a chunk,
and the first write of a chunk takes the last write of the page's previous
non-empty chunk (one row per page and chunk, computed by an aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ["rev_id", "text_bytes", "text_nonempty"]


def _state(df: DataFrame) -> list:
    return [F.col("rev_id"), F.octet_length("text").cast("long").alias("text_bytes"),
            ((F.col("text").isNotNull()) & (F.col("text") != "")).alias("text_nonempty")]


def previous_state(writes: DataFrame, base: DataFrame, chunk_bits: int = 10) -> DataFrame:
    """For each write, the page's stored state just before its run.

    ``writes`` has one row per (run_id, page_id) with ``seq`` (the run's
    1-based position in run order), ``rev_id`` and ``text``.  Adds
    ``old_stored`` (whether any row was stored), ``old_rev_id``,
    ``old_text_bytes`` and ``old_text_nonempty``.
    """
    chunk = F.shiftright(F.col("seq"), chunk_bits)
    narrow = writes.select("run_id", "page_id", "seq", *_state(writes)).withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy("page_id", "_chunk").orderBy("seq")
    narrow = narrow.withColumn("_prev", F.lag(F.struct(*STATE)).over(in_chunk))

    lasts = narrow.groupBy("page_id", "_chunk").agg(F.max_by(F.struct(*STATE), F.col("seq")).alias("_last"))
    lasts = lasts.withColumn("_prior", F.lag("_last").over(Window.partitionBy("page_id").orderBy("_chunk")))
    prior_chunk = lasts.select("page_id", "_chunk", "_prior")

    firsts = narrow.where(F.col("_prev").isNull()).join(prior_chunk, ["page_id", "_chunk"], "left")
    # Writes with nothing earlier from any run read the prior archive row; these
    # are the page's first writes, one per page id.
    base_state = base.select("page_id", F.struct(*_state(base)).alias("_base"))
    firsts = firsts.join(base_state, "page_id", "left").select(
        "run_id", "page_id", F.coalesce("_prior", "_base").alias("_old"))
    later = narrow.where(F.col("_prev").isNotNull()).select("run_id", "page_id", F.col("_prev").alias("_old"))
    old = firsts.unionByName(later)
    return (writes.join(old, ["run_id", "page_id"])
            .withColumn("old_stored", F.col("_old").isNotNull())
            .withColumn("old_rev_id", F.col("_old.rev_id"))
            .withColumn("old_text_bytes", F.col("_old.text_bytes"))
            .withColumn("old_text_nonempty", F.col("_old.text_nonempty"))
            .drop("_old"))
