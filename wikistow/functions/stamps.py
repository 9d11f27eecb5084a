"""UTC stamps: archive retrieval times and default snapshot tags.

Both are computed from the instant's epoch value, so the session time zone
never changes the text: ``2024-12-30 01:02:03.9 UTC`` gives
``2024-12-30T01:02:03Z`` (the fraction is dropped, not rounded) and the tag
``2024.12.30``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _epoch_seconds(ts: Column) -> Column:
    # Whole seconds since the epoch, rounded down also before 1970.
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, as a DATE."""
    return F.date_from_unix_date(F.floor(_epoch_seconds(ts) / F.lit(_DAY)).cast("int"))


def retrieved_at(ts: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss'Z'`` in UTC, fraction of a second dropped."""
    secs = F.pmod(_epoch_seconds(ts), F.lit(_DAY))

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    return F.when(ts.isNotNull(), F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(secs, F.lit(60))), F.lit("Z")))


def snapshot_tag(ts: Column) -> Column:
    """Default snapshot tag: the UTC date as ``yyyy.MM.dd``."""
    return F.date_format(utc_date(ts), "yyyy.MM.dd")


STAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def parse_retrieved_at(text: Column) -> Column:
    """Parse an archive stamp ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC instant; NULL if it does not parse.

    Only the exact shape with a literal ``Z`` is accepted; other offsets,
    fractions or invalid dates give NULL.
    """
    return F.when(text.rlike(STAMP_SHAPE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
