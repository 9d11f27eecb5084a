"""Ordered scans (ranks, running totals, running maxima) that stay distributed.

A window without ``partitionBy``, or one partitioned by a key that holds a
large share of the rows, runs in a single task.  These helpers split such
scans into bounded pieces:

* ``global_rank`` and ``running_max_before`` range-partition the rows by the
  order, scan each range partition on its own and add the totals of the
  partitions before it (a table with one row per partition, so it is safe to
  broadcast).  The range-partitioned rows are checkpointed first so that the
  partition numbers stay fixed between the two passes.
* ``running_sum`` without groups works the same way.  With groups it splits an integral order into chunks of ``2**chunk_bits``
  consecutive values, scans each chunk, and offsets it by the sum of the
  chunks before it.  A window group never holds more than one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikistow.session import checkpoint_dir

_PART, _POS = "_scan_part", "_scan_pos"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def range_scan_frame(df: DataFrame, order: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Rows sorted into range partitions by ``order``, tagged with partition and position.

    The result is checkpointed, so ``_scan_part`` and ``_scan_pos`` are stable.
    """
    checkpoint_dir(df.sparkSession)
    keys = _cols(order)
    ranged = df.repartitionByRange(_partitions(df, partitions), *keys).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn(_PART, F.spark_partition_id())
              .withColumn("_scan_mono", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    first = tagged.groupBy(_PART).agg(F.min("_scan_mono").alias("_scan_first"))
    return (tagged.join(F.broadcast(first), _PART)
            .withColumn(_POS, F.col("_scan_mono") - F.col("_scan_first"))
            .drop("_scan_mono", "_scan_first"))


def _partition_offsets(tagged: DataFrame, value: Column, combine: str) -> DataFrame:
    """Per range partition, the ``combine`` (sum or max) of ``value`` over all earlier partitions.

    The totals have one row per partition, a count fixed by the partitioning
    rather than by the data, so they are combined on the driver and joined
    back as a broadcast table.
    """
    totals = {r[_PART]: r["_scan_total"] for r in
              tagged.groupBy(_PART).agg(getattr(F, combine)(value).alias("_scan_total")).collect()}
    rows, running = [], None
    for part in sorted(totals):
        rows.append((part, running))
        total = totals[part]
        if total is not None:
            running = total if running is None else (running + total if combine == "sum" else max(running, total))
    dtype = "long" if combine == "sum" else tagged.select(value.alias("v")).schema["v"].dataType.simpleString()
    return tagged.sparkSession.createDataFrame(rows, f"{_PART} int, _scan_before {dtype}")


def global_rank(df: DataFrame, order: Sequence[str | Column], out: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` (keys must be unique)."""
    tagged = range_scan_frame(df, order, partitions)
    offsets = _partition_offsets(tagged, F.lit(1), "sum")
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(out, (F.coalesce("_scan_before", F.lit(0)) + F.col(_POS) + 1).cast("long"))
            .drop(_PART, _POS, "_scan_before"))


def running_max_before(df: DataFrame, order: Sequence[str | Column], value: str, out: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly before each row in ``order``."""
    tagged = range_scan_frame(df, order, partitions)
    offsets = _partition_offsets(tagged, F.col(value), "max")
    within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.withColumn("_scan_in", F.max(value).over(within))
            .join(F.broadcast(offsets), _PART)
            .withColumn(out, F.greatest("_scan_in", "_scan_before"))
            .drop(_PART, _POS, "_scan_in", "_scan_before"))


def running_sum(df: DataFrame, group: Sequence[str], order: str, values: dict[str, str],
                chunk_bits: int = 12) -> DataFrame:
    """Add running sums within ``group`` in ascending integral ``order``, row included.

    ``values`` maps each output column to the column it sums.  ``order`` must
    be unique within a group.
    """
    if not group:
        return _global_running_sum(df, order, values)
    chunk = "_sum_chunk"
    keyed = df.withColumn(chunk, F.shiftright(F.col(order).cast("long"), chunk_bits))
    in_chunk = Window.partitionBy(*group, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for out, value in values.items():
        keyed = keyed.withColumn(f"_in_{out}", F.sum(value).over(in_chunk))
    # The chunk totals come from the windowed rows themselves, so both sides of
    # the join below share one scan and one shuffle of the input.
    totals = keyed.groupBy(*group, chunk).agg(*[F.sum(v).alias(f"_total_{o}") for o, v in values.items()])
    earlier = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*group, chunk, *[
        F.coalesce(F.sum(f"_total_{o}").over(earlier), F.lit(0)).alias(f"_before_{o}") for o in values])
    result = keyed.join(totals, [*group, chunk])
    for out in values:
        result = result.withColumn(out, F.col(f"_before_{out}") + F.col(f"_in_{out}"))
    return result.drop(chunk, *[f"_in_{o}" for o in values], *[f"_before_{o}" for o in values])


def _global_running_sum(df: DataFrame, order: str, values: dict[str, str]) -> DataFrame:
    """Running sums over all rows: one per range partition, plus the total of the partitions before it."""
    result = range_scan_frame(df, [order])
    within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    for out, value in values.items():
        before = _partition_offsets(result, F.col(value), "sum")
        result = (result.join(F.broadcast(before), _PART)
                  .withColumn(out, F.coalesce("_scan_before", F.lit(0)) + F.sum(value).over(within))
                  .drop("_scan_before"))
    return result.drop(_PART, _POS)
