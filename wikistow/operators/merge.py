"""Merging writes into the archive: last write wins, compaction, upsert.

The archive applies writes unconditionally in write order: runs in
``(started_at, run_id)`` order and, within a run, slots in
``(ns_ord, batch_no, pos)`` order.  A later write replaces all eleven value
columns of its page id even when its revision is older; ids never written
keep their prior row, and no row is ever deleted.

Write order is data here (Spark has no row order), and every fold takes the
greatest order per page.  That aggregate combines on the map side before the
shuffle, so a page fetched in a large share of all rows still reaches the
reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikistow import schemas

VALUES = schemas.ARCHIVE_VALUES
COLUMNS = schemas.ARCHIVE_COLUMNS


SLOT = list(schemas.SLOT)


def write_order() -> Column:
    """Sort key of a write."""
    return F.struct("started_at", *SLOT)


def last_write_wins(rows: DataFrame) -> DataFrame:
    """Reduce each run's repeated writes of one page id to the last one.

    The last write is the one with the greatest ``(ns_ord, batch_no, pos)``,
    whatever its revision id.  It is found without the page texts.
    """
    return rows.join(_winners(rows, "run_id", "page_id"), ["page_id", *SLOT], "left_semi")


def _winners(rows: DataFrame, *group: str) -> DataFrame:
    """The page and slot of each group's last write, from narrow columns only."""
    last = rows.groupBy(*group).agg(F.max(F.struct(write_order().alias("at"), "page_id")).alias("_last"))
    return last.select("_last.page_id", *[F.col("_last.at")[c].alias(c) for c in SLOT])


def run_compaction(rows: DataFrame) -> DataFrame:
    """Fold every run's writes into the state running them in order would leave.

    One row per page id written by any run, taken from the last run that
    wrote it and that run's last write; ``run_id`` names that run.
    """
    return rows.join(_winners(rows, "page_id"), ["page_id", *SLOT], "left_semi").select("run_id", *COLUMNS)


def apply_writes(base: DataFrame, rows: DataFrame) -> DataFrame:
    """The archive after applying ``rows`` (archive rows with write order columns) to ``base``.

    Each page id keeps the values of its last write, or its prior row when
    nothing wrote it.  The last writes are found without the page texts, so
    texts are moved once and only by plans that need them.
    """
    kept = base.join(rows.select("page_id").distinct(), "page_id", "left_anti")
    return kept.select(*COLUMNS).unionByName(run_compaction(rows).select(*COLUMNS))


def upsert(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new ids and replace every value column of known ids; keep the rest.

    ``incoming`` must hold at most one row per page id (for example the
    ``last_write_wins`` rows of one run).
    """
    kept = archive.join(incoming.select("page_id"), "page_id", "left_anti")
    return kept.select(*COLUMNS).unionByName(incoming.select(*COLUMNS))
