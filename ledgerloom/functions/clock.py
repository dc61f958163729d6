"""Timestamp column expressions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_timestamp_ltz, unix_micros


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC ``TIMESTAMP_NTZ`` literal that is independent of the driver's time zone."""
    utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return expr(f"TIMESTAMP_NTZ '{utc.isoformat()}'")


def to_epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp, with or without a time zone, to microseconds since the Unix epoch."""
    return unix_micros(to_timestamp_ltz(timestamp))
