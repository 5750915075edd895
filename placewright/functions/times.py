"""Arithmetic on timestamp_ntz values that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a timestamp_ntz literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact number of seconds since the Unix epoch as a decimal."""
    return seconds_between(timestamp_literal(_EPOCH), timestamp)


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket that contains the timestamp."""
    return F.floor(F.floor(epoch_seconds(timestamp)).cast("long") / bucket_seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def latest_first_sort_key(timestamp: Column) -> Column:
    """Return a sort key that orders timestamps descending with nulls last, for use with `min_by`."""
    return F.struct(
        timestamp.isNull().alias("missing"),
        (timestamp_literal(_EPOCH) - timestamp).alias("age"),
    )
