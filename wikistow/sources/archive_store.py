"""The archive as a versioned Parquet dataset.

Layout under the store's root::

    <root>/version=000001/part-*.parquet, _SUCCESS, _COMMITTED
    <root>/version=000002/...

Every write goes to a new version folder and is marked committed (the
``_COMMITTED`` marker, holding the version's tag) only after Spark has
committed all its files.  Readers take the newest committed version, so a
failed or running write is never visible, and earlier versions stay
readable and unchanged.  There is one writer per store.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikistow import schemas
from wikistow.sources import fs

_VERSION = re.compile(r"^version=(\d+)$")
MARKER = "_COMMITTED"


def empty_archive(spark: SparkSession) -> DataFrame:
    """An archive with no rows and the fixed schema."""
    return spark.createDataFrame([], schemas.ARCHIVE)


class ArchiveStore:
    """A versioned archive at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, number: int) -> str:
        return f"{self.root}/version={number:06d}"

    def versions(self) -> list[int]:
        """All version numbers present, committed or not."""
        found = (_VERSION.match(name) for name in fs.list_dirs(self.spark, self.root))
        return sorted(int(m.group(1)) for m in found if m)

    def commit_info(self, number: int) -> dict | None:
        """The marker of a committed version, or None while it is not committed."""
        text = fs.read_text(self.spark, f"{self._path(number)}/{MARKER}")
        return None if text is None else json.loads(text)

    def committed(self) -> list[tuple[int, dict]]:
        out = []
        for n in self.versions():
            info = self.commit_info(n)
            if info is not None:
                out.append((n, info))
        return out

    def newest(self) -> int | None:
        committed = self.committed()
        return committed[-1][0] if committed else None

    def tags(self) -> set[str]:
        return {info.get("tag") for _, info in self.committed() if info.get("tag") is not None}

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed version (or ``version``), or an empty archive when none exists."""
        number = self.newest() if version is None else version
        if number is None:
            return empty_archive(self.spark)
        return self.spark.read.schema(schemas.ARCHIVE).parquet(self._path(number)).select(*schemas.ARCHIVE_COLUMNS)

    def commit(self, archive: DataFrame, tag: str | None = None, check=None,
               compression: str | None = None) -> int:
        """Write ``archive`` as a new version and mark it committed; returns its number.

        ``check``, when given, is called with the written (not yet committed)
        version read back, and may raise to leave it uncommitted.
        """
        number = (max(self.versions(), default=0)) + 1
        path = self._path(number)
        # Rows are sorted by page id inside each file, so Parquet row-group
        # statistics let a lookup by page id skip all but one row group per file.
        writer = (archive.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ARCHIVE.fields])
                  .sortWithinPartitions("page_id").write)
        if compression:
            writer = writer.option("compression", compression)
        writer.parquet(path)
        if check is not None:
            check(self.read(number))
        fs.write_text(self.spark, f"{path}/{MARKER}", json.dumps({"version": number, "tag": tag}))
        return number


def open_archive(spark: SparkSession, location: str) -> DataFrame:
    """Open the archive at ``location`` with its fixed schema.

    A store folder gives its newest committed version.  A plain Parquet
    dataset (an archive exported by another tool) is read as it is, with the
    fixed schema.  A location holding neither gives an empty archive.
    """
    store = ArchiveStore(spark, location)
    if store.versions():
        return store.read()
    if fs.exists(spark, location):
        return spark.read.schema(schemas.ARCHIVE).parquet(location).select(*schemas.ARCHIVE_COLUMNS)
    return empty_archive(spark)
