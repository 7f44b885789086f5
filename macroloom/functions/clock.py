"""Arithmetic and formatting for UTC ``TIMESTAMP_NTZ`` values, independent of session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring

MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((moment - _epoch()).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(
        "bigint"
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return _epoch() + seconds.cast("interval second")


def day_text(moment: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD``."""
    return moment.cast("date").cast("string")


def clock_text(moment: Column) -> Column:
    """Format a timestamp as ``HH:MM``, truncating seconds."""
    return substring(moment.cast("string"), 12, 5)
