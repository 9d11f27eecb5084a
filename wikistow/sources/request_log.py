"""Every answer of a site, kept from the moment it arrives, so that no request is sent twice."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikistow.sources import fs
from wikistow.sources.site import ANSWER

MAX_REDIRECTS = 10
KEY = ["run_id", "url"]


class RequestLog:
    """The answers that ``site`` gave to each run, below the folder ``root``.

    A task's answers are in place as soon as the task ends, even if the job around it is killed
    later.  A new log on the same folder goes on from there.  One job at a time may use a folder.
    """

    def __init__(self, spark: SparkSession, root: str, site):
        self.spark, self.root, self.site = spark, root.rstrip("/"), site

    def read(self) -> DataFrame:
        """All answers so far."""
        folders = [f"{self.root}/{name}" for name in fs.list_dirs(self.spark, self.root)]
        return self.spark.read.schema(ANSWER).parquet(*folders) if folders else self.spark.createDataFrame([], ANSWER)

    def ask(self, requests: DataFrame) -> None:
        """Send those of ``requests`` (run_id, url, user_agent) that have no answer yet."""
        wanted = requests.dropDuplicates(KEY)
        while True:
            missing = wanted.join(self.read().select(*KEY), KEY, "left_anti")
            if missing.isEmpty():
                return
            # Version 2 of the committer moves each task's file to its place when the task ends.
            (self.site.send(missing).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
             .parquet(f"{self.root}/{uuid.uuid4().hex}"))
            if self.site.answers_all:
                return

    def follow(self, requests: DataFrame) -> DataFrame:
        """The final answer to each distinct request: run_id, url, status, body, error, answered_at."""
        hop = requests.select(*KEY, "user_agent", F.col("url").alias("first_url")).dropDuplicates(KEY)
        final = []
        for _ in range(MAX_REDIRECTS + 1):
            self.ask(hop)
            answers = hop.join(self.read(), KEY)
            final.append(answers.where("location is null"))
            hop = answers.where("location is not null").select("run_id", F.col("location").alias("url"), "user_agent", "first_url")
            if hop.isEmpty():
                break
        else:
            final.append(hop.selectExpr("*", "cast(null as int) status", "cast(null as string) body",
                                        "'too many redirects' error", "cast(null as timestamp) answered_at"))
        columns = ["run_id", F.col("first_url").alias("url"), "status", "body", "error", "answered_at"]
        return reduce(DataFrame.unionByName, [answers.select(*columns) for answers in final])
