"""The corpus operators applied to the tables of a corpus folder.

Each function takes the session and the folder and returns a DataFrame over
the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikistow.llm import (fingerprints, main_text, mixing, near_dedup, quality, secret_scan, source_audit, spelling, token_counts,
                          toxicity, url_filter)
from wikistow.llm.bpe import Bpe


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, with their likeness."""
    return fingerprints.edited_fingerprints(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, on shingles of four words."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle_words=4)


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to.

    ``tokenizer`` is a vocabulary file, by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    bpe = Bpe(spark, tokenizer or _vocabulary())
    encoded = _table(spark, folder, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids").cast("binary"), 256).alias("decoded_sha256"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the quality verdict of every document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model trained on three quarters of the labels."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.page_texts(_table(spark, folder, "pages"))


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Which document the source mix takes in which pass."""
    return mixing.mixing_schedule(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 1024 tokens.  ``tokenizer`` as above."""
    return token_counts.token_counts(_table(spark, folder, "documents"), tokenizer or _vocabulary())


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the documents with its near words and its most common form."""
    return spelling.spelling_variants(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_audit.divergence(_table(spark, folder, "documents"))
