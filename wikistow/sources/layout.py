"""Archive layout for lookups by namespace and title.

The archive is written partitioned by ``namespace`` and, within each
partition, range-partitioned and sorted by ``title``; a lookup's filter then
prunes namespace folders and, through Parquet row-group statistics on the
sorted titles, most row groups.  Titles compare exactly (case, white space
and Unicode form matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikistow import schemas


def write_title_layout(archive: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the archive laid out by namespace and title."""
    spark = archive.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (archive.repartitionByRange(n, "namespace", "title")
     .sortWithinPartitions("namespace", "title")
     .write.partitionBy("namespace").parquet(path))


def read_title_layout(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.ARCHIVE).parquet(path).select(*schemas.ARCHIVE_COLUMNS)


def lookup_title(spark: SparkSession, path: str, namespace: int, title: str) -> DataFrame:
    """Every archived row with this namespace and exact title (zero, one or several)."""
    return read_title_layout(spark, path).where(
        (F.col("namespace") == F.lit(namespace)) & (F.col("title") == F.lit(title)))


def lookup_page(archive: DataFrame, page_id: int) -> DataFrame:
    """The archived row of one page id: the primary-key access path."""
    return archive.where(F.col("page_id") == F.lit(page_id))
