"""Fixed schemas of the landed tables, the archive and the API responses.

Nothing is inferred: every table is read with the schema below, so a file
whose types drift fails loudly instead of silently widening a column.
"""

from pyspark.sql import types as T

_L, _I, _S, _B, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()
# A text field of a JSON body.  Parsed as a variant, it keeps the type that the server sent.
_TEXT = T.VariantType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The archive table: one row per page id.  Column order is part of the format.
ARCHIVE = _struct(
    ("page_id", _L), ("namespace", _I), ("title", _S), ("text", _S),
    ("rev_id", _L), ("parent_id", _L), ("rev_timestamp", _S), ("rev_sha1", _S),
    ("rev_size", _L), ("content_model", _S), ("content_format", _S), ("retrieved_at", _S),
)
ARCHIVE_COLUMNS = ARCHIVE.fieldNames()
# The eleven columns a write replaces (all but the key).
ARCHIVE_VALUES = ARCHIVE_COLUMNS[1:]
# Columns that must never be NULL in a committed archive version.
ARCHIVE_NOT_NULL = ("page_id", "namespace", "title", "text", "retrieved_at")

WIKI_NAMESPACES = _struct(("namespace", _I), ("prefix", _S), ("is_content", _B), ("is_talk", _B))

ARCHIVE_RUNS = _struct(
    ("run_id", _L), ("api_url", _S), ("user_agent", _S), ("from_config_file", _B),
    ("namespaces", T.ArrayType(_I, True)), ("page_limit", _I),
    ("started_at", _TS), ("finished_at", _TS),
    ("release_upload", _B), ("release_tag", _S), ("asset_name", _S), ("overwrite", _B),
)

LISTING_RESPONSES = _struct(
    ("response_id", _L), ("run_id", _L), ("ns_ord", _I), ("namespace", _I), ("batch_no", _I),
    ("status", _I), ("body", _S), ("error", _S), ("received_at", _TS),
)

REVISION_RESPONSES = _struct(
    ("response_id", _L), ("run_id", _L), ("ns_ord", _I), ("namespace", _I), ("batch_no", _I),
    ("pos", _I), ("listed_page_id", _L), ("listed_title", _S),
    ("status", _I), ("body", _S), ("error", _S), ("fetched_at", _TS),
)

RELEASE_ASSETS = _struct(
    ("asset_id", _L), ("release_tag", _S), ("asset_name", _S), ("uploaded_at", _TS), ("size_bytes", _L),
)

TABLES = {
    "wiki_namespaces": WIKI_NAMESPACES,
    "archive_runs": ARCHIVE_RUNS,
    "listing_responses": LISTING_RESPONSES,
    "revision_responses": REVISION_RESPONSES,
    "archive_base": ARCHIVE,
    "release_assets": RELEASE_ASSETS,
}

# Slot of a listing entry inside a run: the write order of the job.
SLOT = ("run_id", "ns_ord", "batch_no", "pos")

CORRUPT = "_corrupt"

# Body of an ``list=allpages`` response.
LISTING_BODY = _struct(
    ("query", _struct(("allpages", T.ArrayType(_struct(("pageid", _L), ("ns", _I), ("title", _TEXT)))))),
    ("continue", _struct(("continue", _TEXT), ("apcontinue", _TEXT))),
    (CORRUPT, _S),
)

MAIN_SLOT = _struct(("*", _TEXT), ("contentmodel", _TEXT), ("contentformat", _TEXT))
REVISION = _struct(
    ("revid", _L), ("parentid", _L), ("timestamp", _TEXT), ("size", _L), ("sha1", _TEXT),
    ("slots", _struct(("main", MAIN_SLOT))),
)
PAGE = _struct(("pageid", _L), ("ns", _I), ("title", _TEXT), ("revisions", T.ArrayType(REVISION)))

# Body of a ``prop=revisions`` response: pages keyed by page id.
REVISION_BODY = _struct(
    ("query", _struct(("pages", T.MapType(_S, PAGE)))),
    (CORRUPT, _S),
)

REJECTS = _struct(
    ("run_id", _L), ("ns_ord", _I), ("batch_no", _I), ("pos", _I), ("namespace", _I),
    ("listed_page_id", _L), ("listed_title", _S), ("reason", _S),
)
