"""Date and time helpers for the portal. Stored timestamps are local time without a time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, as_column

UTC_OFFSET_HOURS = -5


def local_now(now: datetime) -> datetime:
    """Convert ``now`` to the portal's local time. A naive datetime is treated as UTC."""
    if now.tzinfo is not None:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    return now + timedelta(hours=UTC_OFFSET_HOURS)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc(local_time: ColumnOrName) -> Column:
    """Convert a stored local timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("HOUR", F.lit(-UTC_OFFSET_HOURS), as_column(local_time))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds. ``timestamp_diff`` would apply the session time zone."""
    elapsed = as_column(timestamp) - timestamp_literal(datetime(1970, 1, 1))
    return F.call_function("div", elapsed, F.lit(timedelta(microseconds=1)))


def format_date(timestamp: ColumnOrName) -> Column:
    """Format the date part of a timestamp as ``dd/MM/yyyy``."""
    return F.date_format(as_column(timestamp).cast("date"), "dd/MM/yyyy")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year string, with or without leading zeros, into a date."""
    return F.to_date(as_column(text), "d/M/yyyy")
