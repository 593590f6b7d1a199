"""Action-time strings: strict parsing and the string-cut hour bucket.

Times are wall-clock ``yyyy-MM-dd HH:mm:ss`` strings with no zone. They are
parsed strictly (no leading or trailing text, no rolled-over impossible dates)
into zone-free timestamps, built from their digits, so the result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_KEY_FORMAT = "yyyyMMdd"
HOUR_FORMAT = "yyyy-MM-dd_HH"


# Second 60 is excluded here, as the timestamp constructor would roll it over.
EXACT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of an exact 'yyyy-MM-dd HH:mm:ss' string; NULL on anything else.

    Impossible calendar values (February 30, hour 24) give NULL rather than
    rolling over.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")
    return F.when(text.rlike(EXACT_TIME), F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2).cast("decimal(16,6)")))


def hour_bucket_text(text: Column) -> Column:
    """'yyyy-MM-dd_HH' cut from a time string without parsing it.

    The string is split at single spaces (trailing empty pieces dropped); with
    fewer than two pieces the bucket is '', otherwise it is the first piece,
    '_' and the second piece up to its first ':'. NULL stays NULL.
    """
    trimmed = F.rtrim(text)
    pieces = F.split(trimmed, " ")
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when((trimmed == "") | (F.size(pieces) < 2), F.lit(""))
            .otherwise(F.concat(F.get(pieces, 0), F.lit("_"),
                                F.substring_index(F.get(pieces, 1), ":", 1))))


def seconds_between(end: Column, start: Column) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (BIGINT)."""
    return F.timestamp_diff("SECOND", start, end)


def utc_date(timestamp: Column) -> Column:
    """The UTC date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """The start of a timestamp's UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)
