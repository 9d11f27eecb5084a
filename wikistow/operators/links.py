"""Links between archived pages, and listed pages that the archive still lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# "[[" and the title up to "|" or "]]"; other brackets or a line end in between make it no link.
_LINK = r"\[\[([^\[\]{}<>|\n]*)(?=\||\]\])"


def _title(link: Column) -> Column:
    """The title a link leads to: no section, single spaces, no leading colon, first letter in upper case."""
    title = F.trim(F.regexp_replace(F.translate(F.regexp_replace(link, "(?s)#.*", ""), "_", " "), " +", " "))
    title = F.regexp_replace(title, "^: *", "")
    first = F.substring(title, 1, 1)
    return F.when(first.rlike("^[a-z]"), F.concat(F.upper(first), F.substring(title, F.lit(2), F.length(title)))
                  ).otherwise(title)


def page_links(archive: DataFrame) -> DataFrame:
    """How often each wikitext page links to each title, and the archived page of that title.

    Columns: page_id, target_title, links, target_page_id (the page retrieved
    last if several share the title, NULL if none is archived).
    """
    wikitext = archive.where("coalesce(content_model, '') in ('', 'wikitext')")
    found = wikitext.select("page_id", F.explode(F.regexp_extract_all("text", F.lit(_LINK), F.lit(1))).alias("_link"))
    links = (found.select("page_id", _title(F.col("_link")).alias("target_title")).where("target_title <> ''")
             .groupBy("page_id", "target_title").agg(F.count("*").alias("links")))
    titles = archive.groupBy(F.col("title").alias("target_title")).agg(
        F.max(F.struct("retrieved_at", "page_id"))["page_id"].alias("target_page_id"))
    return links.join(titles, "target_title", "left").select("page_id", "target_title", "links", "target_page_id")


def archive_backlog(listed: DataFrame, fetched: DataFrame, archive: DataFrame, links: DataFrame) -> DataFrame:
    """Pages that some listing response names but the archive does not hold.

    ``listed`` has one row per distinct response with ``allpages``, ``namespace``
    and ``received_at``.  Columns: page_id, namespace and title (as last
    listed), last_listed_at, listings (responses naming the page), tried
    (whether a fetch was made) and linked_from (archived pages linking to it).
    """
    entries = listed.select("response_id", "namespace", "received_at", F.posexplode("allpages").alias("pos", "entry"))
    last = F.struct("received_at", "response_id", "pos", "namespace", F.col("entry.title").alias("title"))
    per_response = (entries.where("entry.pageid is not null").groupBy(F.col("entry.pageid").alias("page_id"), "response_id")
                    .agg(F.max(last).alias("_last")))
    pages = per_response.groupBy("page_id").agg(F.max("_last").alias("_last"), F.count("*").alias("listings"))
    missing = pages.join(archive.select("page_id"), "page_id", "left_anti").select(
        "page_id", "_last.namespace", "_last.title", F.col("_last.received_at").alias("last_listed_at"), "listings")
    tried = fetched.select(F.col("listed_page_id").alias("page_id"), F.lit(True).alias("tried")).distinct()
    linked = links.groupBy(F.col("target_title").alias("title")).agg(F.count("*").alias("linked_from"))
    return missing.join(tried, "page_id", "left").join(linked, "title", "left").select(
        "page_id", "namespace", "title", "last_listed_at", "listings", F.coalesce("tried", F.lit(False)).alias("tried"),
        F.coalesce("linked_from", F.lit(0).cast("long")).alias("linked_from"))
