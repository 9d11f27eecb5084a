"""The archive in buckets of pages, so that a new version writes only what changed.

Layout under the store's root::

    <root>/parts/<version>-<attempt>/bucket=<b>/part-*.parquet
    <root>/parts/ahead-<attempt>/version=<version>/bucket=<b>/part-*.parquet
    <root>/versions/<version>.json

A page belongs to the bucket ``page_id`` modulo the number of buckets.  A version's
JSON file, its manifest, names the stored part of every bucket.  A part holds
the whole bucket, or only its changed pages, over the earlier parts that it names.
A bucket is written whole again once more than half of its stored rows are
outdated, so all versions together take space in proportion to what was written.
The manifest is
written last, so a version is visible only once all its parts are complete, and
parts are never changed or removed, so every version stays readable.  There
is one writer per store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wikistow import schemas
from wikistow.sources import fs


@dataclass(frozen=True)
class Part:
    """One bucket as of the version that wrote it last; ``stored`` counts outdated rows too."""

    folder: str
    rows: int
    written_in: int
    earlier: list[str] = field(default_factory=list)
    stored: int = 0


@dataclass(frozen=True)
class Manifest:
    """What makes up one version, and which runs it applied."""

    version: int
    buckets: int
    tag: str | None = None
    run_ids: list[int] = field(default_factory=list)
    parts: dict[int, Part] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts.values())


class BucketStore:
    """Versions of an archive at ``root``; ``buckets`` counts for a new store only.

    ``schema`` may name other columns than the archive's, as long as ``page_id`` is one.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64, schema: StructType = schemas.ARCHIVE):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        newest = self.newest()
        self.buckets = newest.buckets if newest else buckets

    def bucket(self) -> Column:
        """The bucket of a row's page."""
        return F.pmod("page_id", F.lit(self.buckets)).cast("int")

    def versions(self) -> list[int]:
        """Numbers of all complete versions."""
        names = fs.list_files(self.spark, f"{self.root}/versions")
        return sorted(int(name[:-5]) for name in names if name.endswith(".json"))

    def manifest(self, version: int) -> Manifest:
        found = json.loads(fs.read_text(self.spark, f"{self.root}/versions/{version}.json"))
        parts = {int(b): Part(**part) for b, part in found.pop("parts").items()}
        return Manifest(**found, parts=parts)

    def newest(self) -> Manifest | None:
        versions = self.versions()
        return self.manifest(versions[-1]) if versions else None

    def read(self, version: int | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """A version (the newest one by default), or only some of its buckets."""
        manifest = self.newest() if version is None else self.manifest(version)
        return self._valid([part for b, part in manifest.parts.items() if buckets is None or b in buckets] if manifest else [])

    def _valid(self, parts: Sequence[Part]) -> DataFrame:
        """The rows of some parts, without outdated ones."""
        whole = self._scan([part.folder for part in parts if not part.earlier])
        layers = self._scan([folder for part in parts if part.earlier for folder in (*part.earlier, part.folder)])
        if layers is None:
            return self.spark.createDataFrame([], self.schema) if whole is None else whole.drop("_version")
        # A version writes all rows of a page that it changes, so the page's newest rows are the valid ones.
        newest = layers.groupBy("page_id").agg(F.max("_version").alias("_version"))
        valid = layers.join(newest, ["page_id", "_version"], "left_semi")
        return (valid if whole is None else whole.unionByName(valid)).select(*self.schema.names)

    def _scan(self, folders: list[str]) -> DataFrame | None:
        """All rows stored in some parts, with the version that wrote them."""
        if not folders:
            return None
        schema = StructType([*self.schema.fields, StructField("_version", IntegerType())])
        rows = self.spark.read.schema(schema).parquet(*(f"{self.root}/parts/{folder}" for folder in sorted(folders)))
        return rows.withColumn("_version", F.coalesce("_version", F.lit(-1)))

    def buckets_of(self, pages: DataFrame) -> list[int]:
        """The buckets that hold any of ``pages``."""
        return sorted(row[0] for row in pages.select(self.bucket()).distinct().collect())

    def _replaced(self, rows: DataFrame, last: Manifest) -> dict[int, tuple[int, int]]:
        """For each bucket that ``rows`` touch, how many they are and how many stored rows they replace."""
        new = rows.select("page_id")
        old = self.read(last.version).select("page_id").join(new, "page_id", "left_semi")
        both = new.select("page_id", F.lit(1).alias("new"), F.lit(0).alias("old")).unionByName(
            old.select("page_id", F.lit(0).alias("new"), F.lit(1).alias("old")))
        counts = both.groupBy(self.bucket().alias("bucket")).agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
        return {row["bucket"]: (row["new"], row["old"]) for row in counts.collect()}

    def store_ahead(self, rows: DataFrame) -> str:
        """Store the changed pages of several coming versions at once; returns their folder for ``commit_stored``.

        ``rows`` has the number of the version in ``_version``.
        """
        folder = f"ahead-{uuid.uuid4().hex[:12]}"
        self._write(rows.withColumn("version", F.col("_version")), folder, "version", "bucket")
        return folder

    def commit_stored(self, folder: str, changes: dict[int, tuple[int, int]], tag: str | None = None,
                      run_ids: Sequence[int] = ()) -> Manifest:
        """Commit the next version from what ``store_ahead`` stored for it in ``folder``.

        ``changes`` gives, for each bucket, how many rows these are and how many stored rows they replace.
        """
        last = self.newest()
        version, parts = (last.version + 1, dict(last.parts)) if last else (0, {})
        for b, (new, old) in changes.items():
            before, own = parts.get(b), f"{folder}/version={version}/bucket={b}"
            parts[b] = Part(own, before.rows + new - old, version, [*before.earlier, before.folder],
                            (before.stored or before.rows) + new) if before else Part(own, new, version, stored=new)
        outdated = [b for b in changes if parts[b].stored > 2 * parts[b].rows]
        if outdated:
            whole = f"{version:06d}-{uuid.uuid4().hex[:12]}"
            self._write(self._valid([parts[b] for b in outdated]).withColumn("_version", F.lit(version)), whole, "bucket")
            parts |= {b: Part(f"{whole}/bucket={b}", parts[b].rows, version, stored=parts[b].rows) for b in outdated}
        return self._publish(Manifest(version, self.buckets, tag, list(run_ids), parts))

    def _write(self, rows: DataFrame, folder: str, *by: str) -> None:
        # Splits large buckets over several tasks, even if one page has most of the rows, and joins small ones.
        (rows.withColumn("bucket", self.bucket()).hint("rebalance", *map(F.col, by)).sortWithinPartitions(*by, "page_id")
         .write.partitionBy(*by).parquet(f"{self.root}/parts/{folder}"))

    def _publish(self, manifest: Manifest) -> Manifest:
        fs.write_text(self.spark, f"{self.root}/versions/{manifest.version}.json", json.dumps(asdict(manifest)))
        return manifest

    def commit(self, rows: DataFrame, pages: DataFrame | None = None, tag: str | None = None,
               run_ids: Sequence[int] = ()) -> Manifest:
        """Replace the stored rows of ``pages`` (by default those of ``rows``) by ``rows``, as a new version.

        Only the buckets of those pages are written, and of these only the changed pages where that saves space.
        """
        last = self.newest()
        version, parts = (last.version + 1, dict(last.parts)) if last else (0, {})
        replaced = self._replaced(rows, last) if last and pages is None else {}
        # ``pages`` may name pages that have no rows any more, which only a whole bucket can show.
        touched = sorted(replaced) if replaced else self.buckets_of(rows if pages is None else pages)
        if touched:
            layered = {b for b, (new, old) in replaced.items()
                       if b in parts and (parts[b].stored or parts[b].rows) + new <= 2 * (parts[b].rows + new - old)}
            whole = [b for b in touched if b in parts and b not in layered]
            merged = rows.select(*self.schema.names)
            if whole:
                gone = (rows if pages is None else pages).select("page_id")
                merged = self.read(last.version, whole).join(gone, "page_id", "left_anti").select(*self.schema.names).unionByName(merged)
            folder = f"{version:06d}-{uuid.uuid4().hex[:12]}"
            self._write(merged.withColumn("_version", F.lit(version)), folder, "bucket")
            if replaced:
                counts = {b: (parts[b].rows if b in parts else 0) + new - old for b, (new, old) in replaced.items()}
            else:
                written = self.spark.read.schema("page_id long, bucket int").parquet(f"{self.root}/parts/{folder}")
                counts = {row["bucket"]: row["count"] for row in written.groupBy("bucket").count().collect()}
            for b in touched:
                before = parts.pop(b, None)
                if b in layered:
                    parts[b] = Part(f"{folder}/bucket={b}", counts[b], version, [*before.earlier, before.folder],
                                    (before.stored or before.rows) + replaced[b][0])
                elif b in counts:
                    parts[b] = Part(f"{folder}/bucket={b}", counts[b], version, stored=counts[b])
        return self._publish(Manifest(version, self.buckets, tag, list(run_ids), parts))

    def history(self) -> DataFrame:
        """All versions: ``version, tag, row_count, run_ids``."""
        rows = [(m.version, m.tag, m.rows, m.run_ids) for m in map(self.manifest, self.versions())]
        return self.spark.createDataFrame(rows, "version int, tag string, row_count long, run_ids array<long>")

    def stored_parts(self) -> DataFrame:
        """The parts of all versions: ``version, bucket, row_count, written_in``."""
        rows = [(m.version, b, part.rows, part.written_in) for m in map(self.manifest, self.versions()) for b, part in m.parts.items()]
        return self.spark.createDataFrame(rows, "version int, bucket int, row_count long, written_in int")
