"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)")


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ``2024-01-05 07:00:00+00:00``, truncating fractional seconds."""
    timestamp_ntz = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return F.expr(f"string({timestamp_ntz}) || '+00:00'")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours elapsed from ``start`` to ``end``."""
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) / 3600e6")
