"""The archive job end to end: landed responses in, a committed archive version out.

The job reads the landed tables with their fixed schemas, decodes and
validates every response, writes the rejects of every run as their own
table, and upserts the successful fetches into the prior archive by page id.
The new archive is written as a new store version, checked for key and NOT
NULL violations, and only then marked committed, so readers never see a
version that breaks the archive's rules.  Runs whose listing failed keep the
namespaces they stored before the failure; the job writes them, with the
reason, to a run-status table that its result gives to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wikistow.operators import audits, revisions
from wikistow.plans.model import ArchiveModel
from wikistow.sources.archive_store import ArchiveStore


class ConstraintViolation(RuntimeError):
    """The archive about to be committed breaks its key or NOT NULL rules."""


@dataclass
class JobResult:
    store: ArchiveStore
    version: int
    rejects_path: str
    failures_path: str

    def archive(self) -> DataFrame:
        return self.store.read(self.version)

    def rejects(self) -> DataFrame:
        return self.store.spark.read.parquet(self.rejects_path)

    def failed_runs(self) -> DataFrame:
        """Runs that a listing failure ended; empty if all went well."""
        return self.store.spark.read.parquet(self.failures_path)


def check_constraints(archive: DataFrame) -> None:
    """Raise when the archive breaks the key or NOT NULL rules."""
    broken = audits.constraint_check({"archive": archive}).limit(5).collect()
    if broken:
        found = ", ".join(f"{r['rule']} (page_id {r['page_id']})" for r in broken)
        raise ConstraintViolation(f"archive not committed: {found}")


def run_archive_job(model: ArchiveModel, store_path: str, rejects_path: str | None = None,
                    tag: str | None = None, archive: DataFrame | None = None) -> JobResult:
    """Apply every landed run to the prior archive and commit the result to ``store_path``."""
    store = ArchiveStore(model.spark, store_path)
    rejects_path = rejects_path or f"{store.root}/_rejects/{tag or 'job'}-{len(store.versions()) + 1:06d}"
    model.rejects.select(*revisions.REJECT_COLUMNS).write.mode("errorifexists").parquet(rejects_path)
    failures_path = f"{rejects_path}-failed-runs"
    model.failures.write.mode("errorifexists").parquet(failures_path)
    version = store.commit(model.archive if archive is None else archive, tag=tag, check=check_constraints)
    return JobResult(store, version, rejects_path, failures_path)


def archive_job(spark: SparkSession, root: str, store_path: str, **kw) -> JobResult:
    return run_archive_job(ArchiveModel.at(spark, root), store_path, **kw)
