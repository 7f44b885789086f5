"""Strict parsers for number, date and time strings.

Every parser returns null for malformed input, so one bad value never fails a job. Spark's casts
alone are too lenient (``1d``, ``NaN``, ``2020-01-05 junk``), so a regex validates the format and
the cast validates the value. Results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, unix_seconds, when

from macroloom.functions.clock import from_epoch_seconds
from macroloom.functions.core import finite_or_null

_YEAR = r"(?!0000)\d{4}"
_TIME = r"\d\d:\d\d:\d\d"
_NUMBER = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"
_DATE = _YEAR + r"-\d\d?-\d\d?"
_PARTIAL_DATE = rf"{_DATE}|{_YEAR}(-\d\d)?"
_DATE_TIME = rf"{_YEAR}-\d\d-\d\dT{_TIME}"
_INSTANT = rf"{_YEAR}-\d\d-\d\d( {_TIME}[+-]\d\d|T{_TIME}Z)"
_TIME_OF_DAY = r"([01]?\d|2[0-3]):[0-5]?\d"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces.

    ``.`` and ``NA`` yield null.
    """
    return when(full_match(text, _NUMBER), finite_or_null(text.try_cast("double")))


def to_day(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, allowing a single-digit month or day."""
    return when(full_match(text, _DATE), text.try_cast("date"))


def to_first_day(text: Column) -> Column:
    """Parse a full or partial date; ``YYYY-MM`` and ``YYYY`` resolve to the period's first day."""
    return when(full_match(text, _PARTIAL_DATE), text.try_cast("date"))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` as a timestamp without time zone."""
    return when(full_match(text, _DATE_TIME), text.try_cast("timestamp_ntz"))


def to_instant(text: Column) -> Column:
    """The UTC time of ``2024-03-05 08:30:00-06`` or ``2024-03-05T14:30:00Z``, without a zone."""
    timestamp = when(full_match(text, _INSTANT), text.try_cast("timestamp"))
    return from_epoch_seconds(unix_seconds(timestamp))


def to_clock(text: Column) -> Column:
    """Normalize a time of day such as ``8:05`` to zero-padded ``HH:MM``."""
    return when(
        full_match(text, _TIME_OF_DAY), regexp_replace(text, r"\b(\d)\b", "0$1")
    )
