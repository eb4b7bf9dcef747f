"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with a numeric offset or Z, as git and the search API print it.
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def parse_iso_instant(col: Column) -> Column:
    """ISO-8601 text with an offset as an instant; null when empty or not a valid date and time."""
    text = F.trim(col)
    return F.coalesce(
        F.try_to_timestamp(text, F.lit(ISO_OFFSET_FORMAT)),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
    )


def utc_wallclock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wallclock(ts))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
