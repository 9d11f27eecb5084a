"""A training corpus from raw documents, in five stages.

Documents of poor quality go, one document of each group of near duplicates
stays, secrets are masked, sources are mixed, and the texts become token ids.
Each stage is written to Parquet before the next one reads it, so a lost
executor costs no more than the stage that it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikistow.llm import mixing, near_dedup, quality, secret_scan
from wikistow.llm.bpe import Bpe
from wikistow.session import stage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are more likely good than bad."""
    return quality.keep_good(docs.select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates, and all without words."""
    return near_dedup.drop_near_duplicates(docs.select(*COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    found = docs.select(*COLUMNS, secret_scan.secret_spans(docs, "text").alias("_found"))
    masked = found.withColumn("text", secret_scan.redact("text", "_found"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, stored in the order of the mix."""
    return mixing.in_order(mixing.mix_sources(docs.select(*COLUMNS))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    bpe = Bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "source", "text", bpe.encode("text").alias("token_ids"))
    return encoded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                          (bpe.decode("token_ids") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
