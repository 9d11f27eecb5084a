"""Landed input tables, read with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikistow import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` (``<root>/<name>.parquet``) with its fixed schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class LandedTables:
    """The landed tables of one wiki archive deployment under ``root``.

    ``root`` holds one Parquet dataset per table: ``archive_runs``,
    ``listing_responses``, ``revision_responses``, ``archive_base``,
    ``release_assets`` and ``wiki_namespaces``.  Tables can also be supplied
    directly as DataFrames, which is how the streaming refresh and tests
    hand in partial landings.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.root = root
        self._supplied = dict(frames)
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "LandedTables":
        """A copy with some tables replaced."""
        return LandedTables(self.spark, self.root, **{**self._supplied, **frames})

    def refreshed(self) -> "LandedTables":
        """A copy that sees files landed since the tables were first read."""
        return self.with_tables()
