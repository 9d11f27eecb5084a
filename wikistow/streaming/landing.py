"""Land raw responses in committed chunks, so that a killed job loses and repeats none.

Layout under the store's root::

    <root>/<source>/chunks/<chunk>-<attempt>/part-*.parquet
    <root>/<source>/commits/<chunk>.json

A chunk is a range of response ids of one micro-batch.  Its commit file is written
after all its rows, and readers follow the commit files only, so they never see a part
of a chunk.  After a restart the stream goes on from its checkpoint; a micro-batch that
comes again skips the chunks it had committed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikistow import schemas
from wikistow.sources import fs
from wikistow.streaming.refresh import stream_path

CHUNK_ROWS = 1_000_000
#: Source name, its schema, and its column that holds the time of the response.
SOURCES = {"listing": (schemas.LISTING_RESPONSES, "received_at"), "revision": (schemas.REVISION_RESPONSES, "fetched_at")}
LANDED = T.StructType([T.StructField("source", T.StringType())] + [
    f for f in schemas.REVISION_RESPONSES if f.name != "fetched_at"] + [T.StructField("responded_at", T.TimestampType())])


class ResponseStore:
    """All landed responses, one row per source and response id."""

    def __init__(self, spark: SparkSession, root: str, chunk_rows: int = CHUNK_ROWS):
        self.spark, self.root, self.chunk_rows = spark, root.rstrip("/"), chunk_rows

    def _commits(self, source: str) -> dict[str, str]:
        """The folder of each committed chunk."""
        folder = f"{self.root}/{source}/commits"
        return {name[:-5]: json.loads(fs.read_text(self.spark, f"{folder}/{name}"))["folder"]
                for name in fs.list_files(self.spark, folder) if name.endswith(".json")}

    def read(self, source: str | None = None) -> DataFrame:
        """Everything committed so far, of one source or of both."""
        folders = [f"{self.root}/{s}/chunks/{folder}" for s in ([source] if source else SOURCES) for folder in self._commits(s).values()]
        return self.spark.read.schema(LANDED).parquet(*folders) if folders else self.spark.createDataFrame([], LANDED)

    def land(self, source: str, batch: DataFrame, batch_id: int) -> None:
        """Add the responses of a micro-batch that the store lacks, chunk by chunk."""
        low, high, n = batch.agg(F.min("response_id"), F.max("response_id"), F.count("*")).first()
        if not n:
            return
        done, clock = self._commits(source), SOURCES[source][1]
        rows = batch.withColumnRenamed(clock, "responded_at").withColumn("source", F.lit(source)).select(
            *[F.col(f.name) if f.name in (*batch.columns, "source", "responded_at") else F.lit(None).cast(f.dataType).alias(f.name) for f in LANDED])
        step = (high - low) // -(-n // self.chunk_rows) + 1
        for i, first in enumerate(range(low, high + 1, step)):
            chunk = f"{batch_id}-{i}"
            if chunk in done:
                continue
            ids = F.col("response_id").between(first, first + step - 1)
            known = self.read(source).where(ids).select("response_id")
            folder = f"{chunk}-{uuid.uuid4().hex[:12]}"
            (rows.where(ids).dropDuplicates(["response_id"]).join(known, "response_id", "left_anti").select(LANDED.fieldNames())
             .write.parquet(f"{self.root}/{source}/chunks/{folder}"))
            fs.write_text(self.spark, f"{self.root}/{source}/commits/{chunk}.json", json.dumps({"folder": folder}))


def land_responses(store: ResponseStore, paths: dict[str, str], checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land all responses now available below ``paths`` (by source) and return what the store holds.

    Call it again with the same ``checkpoint`` to go on after a stop or to land what has come since.
    """
    for source, path in paths.items():
        reader = store.spark.readStream.schema(SOURCES[source][0])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        query = (reader.parquet(stream_path(store.spark, path)).writeStream
                 .foreachBatch(lambda batch, batch_id, source=source: store.land(source, batch, batch_id))
                 .option("checkpointLocation", f"{checkpoint}/{source}").trigger(availableNow=True).start())
        query.awaitTermination()
    return store.read()
