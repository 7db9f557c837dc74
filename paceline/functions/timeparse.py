"""Parsing of the ISO-8601 text the API sends for dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a zone: 'Z' or a numeric offset in hours, or in
# hours and minutes with or without a colon, and optional fractional seconds.
_ISO_WITH_ZONE = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X",
)

_MICROS_PER_DAY = 86_400_000_000


def iso_timestamp(text: Column) -> Column:
    """ISO-8601 text with 'Z' or a numeric offset -> timestamp (an instant).

    Text without a zone, or that does not parse, gives NULL rather than an
    error, so one bad value never fails a batch.
    """
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(p)) for p in _ISO_WITH_ZONE])


def iso_date(text: Column) -> Column:
    """'YYYY-MM-DD' text -> date, NULL when absent or unparseable."""
    return text.try_cast("date")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )
