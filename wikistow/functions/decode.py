"""Decoding of landed API response bodies with fixed JSON schemas.

Bodies are parsed by ``from_json`` with an explicit schema, so only the
fields the archive uses are materialised and unknown keys are ignored.  Keys
match exactly (case matters).  A body is undecodable when the parser flags it
as a corrupt record (HTML, truncated JSON, single quotes, a non-object top
level, an integer field holding a string or a fraction) or when a text field
holds something else than text or null.  Text fields are parsed as variants,
which keep their JSON type, so each is checked at its own place in the body.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikistow import schemas

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT, "allowSingleQuotes": "false"}


def parse_listing(body: Column) -> Column:
    """Parse a listing body into ``struct<query, continue, _corrupt>``."""
    return F.from_json(body, schemas.LISTING_BODY, _OPTIONS)


def parse_revision(body: Column) -> Column:
    """Parse a revision body; the JSON value ``null`` reads as an empty object."""
    fixed = F.when(F.trim(body) == F.lit("null"), F.lit("{}")).otherwise(body)
    return F.from_json(fixed, schemas.REVISION_BODY, _OPTIONS)


def text(field: Column) -> Column:
    """A parsed text field as a string; NULL where it is absent or null."""
    return F.try_variant_get(field, "$", "string")


def length(items: Column) -> Column:
    """The number of items of an array or map, 0 if it is NULL."""
    return F.when(items.isNull(), 0).otherwise(F.size(items))


def _not_text(*fields: Column) -> Column:
    """True if a field is present with another JSON type than text or null."""
    return reduce(lambda a, b: a | b, [
        ~F.coalesce(F.schema_of_variant(f), F.lit("VOID")).isin("STRING", "VOID") for f in fields])


def _any(items: Column, test) -> Column:
    return F.coalesce(F.exists(items, test), F.lit(False))


def _broken(body: Column, parsed: Column) -> Column:
    return parsed.isNull() | parsed.getField(schemas.CORRUPT).isNotNull() | (F.trim(body) == "")


def undecodable_listing(body: Column, parsed: Column) -> Column:
    """True when a present body is not of the listing shape.  The cursor may hold any JSON value."""
    return _broken(body, parsed) | _any(parsed["query"]["allpages"], lambda entry: _not_text(entry["title"]))


def undecodable_revision(body: Column, parsed: Column) -> Column:
    """True when a present body is not of the revision shape."""
    def revision_broken(revision: Column) -> Column:
        main = revision["slots"]["main"]
        return _not_text(revision["timestamp"], revision["sha1"], main["*"], main["contentmodel"],
                         main["contentformat"])

    return _broken(body, parsed) | _any(F.map_values(parsed["query"]["pages"]), lambda page: (
        _not_text(page["title"]) | _any(page["revisions"], revision_broken)))


def transport_failed(status: Column, error: Column, body: Column | None = None) -> Column:
    """A request that never produced a response: no status, an error, or no body."""
    failed = status.isNull() | error.isNotNull()
    return failed if body is None else failed | body.isNull()


def chosen_page(pages: Column) -> Column:
    """The page the archive takes from ``query.pages``.

    Among entries whose ``revisions`` array is non-empty, the one with the
    lowest ``pageid`` (an absent id counts as 0; ties go to the lower map
    key).  NULL when no entry has a revision.
    """
    keyed = F.transform(F.map_entries(pages), lambda e: F.struct(
        F.coalesce(e["value"]["pageid"], F.lit(0)).alias("order_id"),
        e["key"].alias("key"),
        e["value"].alias("page")))
    with_revisions = F.filter(keyed, lambda p: length(p["page"]["revisions"]) > 0)
    ordered = F.array_sort(with_revisions, lambda a, b: _compare_pages(a, b))
    return F.get(ordered, 0)["page"]


def _compare_pages(a: Column, b: Column) -> Column:
    return (F.when(a["order_id"] < b["order_id"], -1).when(a["order_id"] > b["order_id"], 1)
            .when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))
