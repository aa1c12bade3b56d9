"""Date and time expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an ISO 8601 date-time; group 1 captures the local date-time without the UTC offset.
ISO_DATE_TIME = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, dropping the offset; null for malformed text or invalid dates."""
    return F.regexp_extract(text, ISO_DATE_TIME, 1).try_cast("timestamp_ntz")


def format_iso(timestamp_col: str) -> Column:
    """Format a timestamp as an ISO 8601 string that round-trips through ``parse_iso``, including fractional seconds."""
    return F.concat(
        F.replace(F.col(timestamp_col).cast("string"), F.lit(" "), F.lit("T")),
        F.lit("Z"),
    )


def load_day() -> Column:
    """Return the date on which a record was loaded."""
    return F.to_date("load_date")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def epoch_minutes(timestamp: Column | str) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return (
        F.unix_date(F.to_date(timestamp)).cast("bigint") * 24 + F.hour(timestamp)
    ) * 60 + F.minute(timestamp)


def date_key(date_col: Column | str) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return F.replace(F.to_date(date_col).cast("string"), F.lit("-"))
