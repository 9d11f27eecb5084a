"""A full-text index of the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A Han character by itself, or a run of other letters, combining marks and decimal digits.
TERM = r"\p{IsHan}|[\p{L}\p{M}\p{Nd}&&[^\p{IsHan}]]+"


def terms(text: str | Column) -> Column:
    """All terms of a text in order, in their own letter case."""
    return F.regexp_extract_all(text, F.lit(TERM), F.lit(0))


def search_index(archive: DataFrame) -> DataFrame:
    """How often each page has each term: ``term, page_id, in_title, in_text``.

    Terms are in lower case.  Markup is read like other text.
    """
    found = [archive.select("page_id", F.explode(terms(column)).alias("term"), F.lit(column == "title").alias("_title"))
             for column in ("title", "text")]
    counted = found[0].unionByName(found[1]).groupBy(F.lower("term").alias("term"), "page_id")
    return counted.agg(F.count_if("_title").alias("in_title"), F.count_if(~F.col("_title")).alias("in_text"))


def find_pages(index: DataFrame, words: str) -> DataFrame:
    """Pages of an index that have every term of ``words``: ``page_id, in_title, in_text`` (sums over the terms)."""
    wanted = index.sparkSession.range(1).select(F.explode(F.array_distinct(F.transform(terms(F.lit(words)), F.lower))).alias("term"))
    asked = [row["term"] for row in wanted.collect()]
    hits = index.where(F.col("term").isin(asked)).groupBy("page_id").agg(
        F.count("*").alias("_terms"), F.sum("in_title").alias("in_title"), F.sum("in_text").alias("in_text"))
    return hits.where(F.col("_terms") == len(asked)).drop("_terms")
