"""Every past state of the archive as one table, and the changes from one state to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikistow import schemas

VALUES = schemas.ARCHIVE_VALUES
SLOT = list(schemas.SLOT)


def archive_timeline(writes: DataFrame, runs: DataFrame, base: DataFrame) -> DataFrame:
    """Every row that the archive ever held, with the runs between which it was current.

    ``writes`` has one row per run and page, with its slot; ``runs`` has ``run_id, seq`` (the run's position).
    ``from_seq`` is the run that wrote the row, 0 for the prior archive; ``until_seq``
    the next run that wrote the page, or NULL.
    """
    # Without the texts: at most one short row per run for any page.
    slots = writes.select("page_id", *SLOT).join(runs.select("run_id", F.col("seq").cast("int").alias("from_seq")), "run_id")
    states = slots.unionByName(base.select("page_id", F.lit(0).alias("from_seq")), allowMissingColumns=True)
    order = Window.partitionBy("page_id").orderBy("from_seq")
    spans = states.withColumn("until_seq", F.lead("from_seq").over(order))
    # The last writes come dealt by page and slot, so joined by these their texts are not moved again.
    written = writes.join(spans.where("from_seq > 0"), ["page_id", *SLOT])
    prior = base.join(spans.where("from_seq = 0").drop(*SLOT), "page_id")
    columns = ["page_id", "from_seq", "until_seq", *VALUES]
    return prior.select(*columns).unionByName(written.select(*columns))


def archive_at(timeline: DataFrame, seq: int) -> DataFrame:
    """The archive just after run number ``seq`` (0: before all runs)."""
    current = (F.col("from_seq") <= seq) & (F.col("until_seq").isNull() | (F.col("until_seq") > seq))
    return timeline.where(current).select("page_id", *VALUES)


def _lines(text: str) -> Column:
    return F.when(F.col(text) != "", F.split(text, "\n", -1)).otherwise(F.array().cast("array<string>"))


def page_text_changes(timeline: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines that each write added to or removed from a stored page: ``run_id, page_id, added, removed``.

    Only writes that changed the text count.  A line that the new text has more often
    than the old one is added as often as that, and the other way round.  ``runs`` has
    ``run_id, seq``.
    """
    # Digests tell which writes changed anything, so only their texts are moved.
    digests = timeline.select("page_id", "from_seq", "until_seq", F.sha2("text", 256).alias("_text"))
    old = digests.where("until_seq is not null").select("page_id", "from_seq", F.col("until_seq").alias("seq"), F.col("_text").alias("_old"))
    new = digests.select("page_id", F.col("from_seq").alias("seq"), "_text")
    changed = old.join(new, ["page_id", "seq"]).where("_old <> _text").select("page_id", "seq", "from_seq")
    texts = timeline.select("page_id", "from_seq", "text")
    after = changed.select("page_id", "seq").join(texts.withColumnRenamed("from_seq", "seq"), ["page_id", "seq"])
    before = changed.join(texts, ["page_id", "from_seq"])
    lines = after.select("page_id", "seq", F.explode(_lines("text")).alias("line"), F.lit(1).alias("_n")).unionByName(
        before.select("page_id", "seq", F.explode(_lines("text")).alias("line"), F.lit(-1).alias("_n")))
    surplus = lines.groupBy("page_id", "seq", "line").agg(F.sum("_n").cast("int").alias("_n")).where("_n <> 0")

    def sorted_lines(sign: int) -> Column:
        kept = F.collect_list(F.when(F.col("_n") * sign > 0, F.array_repeat("line", F.abs("_n"))))
        return F.sort_array(F.flatten(kept))

    diffs = surplus.groupBy("page_id", "seq").agg(sorted_lines(1).alias("added"), sorted_lines(-1).alias("removed"))
    none = F.array().cast("array<string>")
    return changed.join(diffs, ["page_id", "seq"], "left").join(runs.select("run_id", "seq"), "seq").select(
        "run_id", "page_id", F.coalesce("added", none).alias("added"), F.coalesce("removed", none).alias("removed"))
