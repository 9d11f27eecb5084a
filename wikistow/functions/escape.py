"""Query-string escaping of titles and cursors, as the archive job sends them.

The API requests escape each value as form-style query text: the UTF-8
bytes of ``A-Z a-z 0-9 - _ . ~`` stay as they are, a space becomes ``+`` and
every other byte becomes ``%XX`` in upper case.  Spark's ``url_encode``
(Java's URLEncoder) differs in exactly two characters: it keeps ``*`` and
escapes ``~``, so those two are fixed up after it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def query_escape(value: Column) -> Column:
    """Escape a string column for use as a query-string value."""
    encoded = F.url_encode(value)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


# Fixed parts of the two request URLs, appended to the configured API URL.
LISTING_QUERY = "?action=query&format=json&list=allpages&apnamespace="
LISTING_QUERY_END = "&aplimit=max"
REVISION_QUERY = "?action=query&format=json&titles="
REVISION_QUERY_END = "&prop=revisions&rvlimit=1&rvprop=content|ids|timestamp|size|sha1&rvslots=*"


def listing_url(api_url: Column, namespace: Column, cont: Column | None = None,
                apcontinue: Column | None = None) -> Column:
    """URL of one ``list=allpages`` request; the cursor is added when given."""
    url = F.concat(api_url, F.lit(LISTING_QUERY), namespace.cast("string"), F.lit(LISTING_QUERY_END))
    if cont is None:
        return url
    return F.concat(url, F.lit("&continue="), query_escape(F.coalesce(cont, F.lit(""))),
                    F.lit("&apcontinue="), query_escape(F.coalesce(apcontinue, F.lit(""))))


def revision_url(api_url: Column, title: Column) -> Column:
    """URL of the latest-revision request for one title."""
    return F.concat(api_url, F.lit(REVISION_QUERY), query_escape(title), F.lit(REVISION_QUERY_END))
