"""SQLite archive files: import existing archives and export the archive as shards.

The single-file format is the table ``pages`` with the archive columns and
an index on ``(namespace, title)``.  Export writes one such file per page-id
range (``shard-00000.sqlite`` ...), one Spark task per file; import reads
every file of a folder, one task per file.  Both are Python data sources, so
the rows move between SQLite and Spark inside the tasks and never through
the driver.  The folder must be a path every executor can open (a shared
mount), as SQLite works on files.
"""

from __future__ import annotations

import glob
import os
import re
import sqlite3
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, InputPartition,
                                    WriterCommitMessage)

from wikistow import schemas
from wikistow.functions.scans import global_rank
from wikistow.session import stage

FORMAT = "wikistow_sqlite"

# The table definition of one archive file, in column order.
PAGES_DDL = """CREATE TABLE IF NOT EXISTS pages (
  page_id INTEGER PRIMARY KEY,
  namespace INTEGER NOT NULL,
  title TEXT NOT NULL,
  text TEXT NOT NULL,
  rev_id INTEGER,
  parent_id INTEGER,
  rev_timestamp TEXT,
  rev_sha1 TEXT,
  rev_size INTEGER,
  content_model TEXT,
  content_format TEXT,
  retrieved_at TEXT NOT NULL
)"""
INDEX_DDL = "CREATE INDEX IF NOT EXISTS idx_pages_namespace_title ON pages(namespace, title)"

COLUMNS = schemas.ARCHIVE_COLUMNS
READ_SCHEMA = "page_id bigint, namespace int, title string, text string, rev_id bigint, parent_id bigint, " \
              "rev_timestamp string, rev_sha1 string, rev_size bigint, content_model string, " \
              "content_format string, retrieved_at string, shard int"
_SHARD = re.compile(r"shard-(\d+)\.sqlite$")


def local_path(path: str) -> str:
    """The POSIX path of a plain or ``file:`` path; SQLite files need one."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*://", path):
        raise ValueError(f"SQLite shards need a path on a shared mount, not {path}")
    return path


def shard_name(shard: int) -> str:
    return f"shard-{shard:05d}.sqlite"


def _create(path: str) -> sqlite3.Connection:
    con = sqlite3.connect(path)
    con.execute(PAGES_DDL)
    con.execute(INDEX_DDL)
    return con


class _File(InputPartition):
    """One page-id range ``[lo, hi]`` of one archive file (the whole file when unbounded)."""

    def __init__(self, path: str, shard: int, lo: int | None = None, hi: int | None = None):
        super().__init__((path, lo, hi))
        self.path, self.shard, self.lo, self.hi = path, shard, lo, hi


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        root = local_path(self.options["path"])
        files = sorted(glob.glob(os.path.join(root, "*.sqlite"))) if os.path.isdir(root) else [root]
        per_task = int(self.options.get("rowsPerPartition", "1000000"))
        parts = []
        for i, path in enumerate(files):
            m = _SHARD.search(os.path.basename(path))
            shard = int(m.group(1)) if m else i
            # Only the key range and row count are read here (the primary key
            # index answers them); the rows are read by the tasks.
            con = sqlite3.connect(f"file:{path}?mode=ro", uri=True)
            try:
                rows, lo, hi = con.execute("SELECT count(*), min(page_id), max(page_id) FROM pages").fetchone()
            finally:
                con.close()
            pieces = max(1, -(-rows // per_task)) if rows else 1
            if pieces == 1 or lo is None:
                parts.append(_File(path, shard))
                continue
            step = -(-(hi - lo + 1) // pieces)
            for start in range(lo, hi + 1, step):
                parts.append(_File(path, shard, start, min(hi, start + step - 1)))
        return parts

    def read(self, partition: _File):
        con = sqlite3.connect(f"file:{partition.path}?mode=ro", uri=True)
        try:
            where, args = "", ()
            if partition.lo is not None:
                where, args = " WHERE page_id BETWEEN ? AND ?", (partition.lo, partition.hi)
            cur = con.execute(f"SELECT {', '.join(COLUMNS)} FROM pages{where} ORDER BY page_id", args)
            while True:
                batch = cur.fetchmany(1000)
                if not batch:
                    break
                for row in batch:
                    yield (*row, partition.shard)
        finally:
            con.close()


class _Written(WriterCommitMessage):
    def __init__(self, shard: int, rows: int):
        self.shard, self.rows = shard, rows


class _Writer(DataSourceWriter):
    def __init__(self, options: dict):
        self.root = local_path(options["path"])
        self.shards = int(options.get("shards", "0"))

    def write(self, iterator):
        from pyspark import TaskContext
        shard = TaskContext.get().partitionId()
        os.makedirs(self.root, exist_ok=True)
        final = os.path.join(self.root, shard_name(shard))
        tmp = f"{final}.{uuid.uuid4().hex}.tmp"
        con = _create(tmp)
        rows = 0
        try:
            insert = f"INSERT INTO pages ({', '.join(COLUMNS)}) VALUES ({', '.join('?' * len(COLUMNS))})"
            batch = []
            for row in iterator:
                batch.append(tuple(row[c] for c in COLUMNS))
                if len(batch) >= 1000:
                    con.executemany(insert, batch)
                    rows += len(batch)
                    batch = []
            if batch:
                con.executemany(insert, batch)
                rows += len(batch)
            con.commit()
        finally:
            con.close()
        os.replace(tmp, final)
        return _Written(shard, rows)

    def commit(self, messages):
        # A range partitioning over few distinct ids can yield fewer tasks than
        # shards; the missing shards are written as empty files.
        done = {m.shard for m in messages if m is not None}
        for shard in range(self.shards):
            if shard not in done:
                os.makedirs(self.root, exist_ok=True)
                _create(os.path.join(self.root, shard_name(shard))).close()


class SqliteArchiveSource(DataSource):
    """``spark.read.format("wikistow_sqlite").load(folder)`` and the matching writer."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return READ_SCHEMA

    def reader(self, schema):
        return _Reader(self.options)

    def writer(self, schema, overwrite):
        return _Writer(self.options)


def register(spark: SparkSession) -> None:
    from wikistow.session import ship_package
    ship_package(spark)
    spark.dataSource.register(SqliteArchiveSource)


#: Rows and bytes of page text per SQLite file, at most on average, if the number of shards is not given.
SHARD_ROWS = 250_000
SHARD_BYTES = 256 << 20


def write_sqlite_shards(archive: DataFrame, path: str, shards: int | None = None) -> None:
    """Write the archive as SQLite files, each holding one page-id range of equal size.

    The ranges follow from the ranks of the page ids alone, so a repeated
    export puts each page into the same file.
    """
    if shards is not None and shards < 1:
        raise ValueError("shards must be at least 1")
    register(archive.sparkSession)
    staged = stage(archive.select(*COLUMNS), "sqlite-rows")
    if shards is None:
        # One task writes a file, so long texts need more files than short ones.
        rows, size = staged.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()
        shards = max(1, -(-rows // SHARD_ROWS), -(-size // SHARD_BYTES))
    if shards > 1:
        step = -(-staged.count() // shards)
        place = global_rank(staged.select("page_id"), ["page_id"], "_rank").select(
            "page_id", F.floor((F.col("_rank") - 1) / step).cast("int").alias("_shard"))
        ranged = staged.join(place, "page_id").repartitionById(shards, "_shard").select(*COLUMNS)
    else:
        ranged = staged.coalesce(1)
    ranged.write.format(FORMAT).option("shards", str(shards)).mode("append").save(path)


def read_sqlite(spark: SparkSession, path: str, rows_per_partition: int = 1_000_000) -> DataFrame:
    """Read every SQLite archive file under ``path``, with a ``shard`` column (file number).

    Each file is read by one task per page-id range of about
    ``rows_per_partition`` rows.
    """
    register(spark)
    return spark.read.format(FORMAT).option("rowsPerPartition", str(rows_per_partition)).load(path)


def read_sqlite_archive(spark: SparkSession, path: str) -> DataFrame:
    """SQLite archive files as an archive with the fixed schema."""
    return read_sqlite(spark, path).select(*[F.col(f.name).cast(f.dataType) for f in schemas.ARCHIVE.fields])
