"""Timestamp truncation in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(col_name: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(col_name) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(col_name: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(col_name) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
