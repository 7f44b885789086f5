"""Parse and validate job options, raising ``OptionError`` before any table is read."""

from collections.abc import Collection, Iterable
from datetime import date, datetime, time

DateLike = date | str
Terms = str | Iterable[str]


class OptionError(ValueError):
    """Raised when a job option has an invalid value."""


def parse_date(value: DateLike, name: str) -> date:
    """Convert a date, datetime or ``YYYY-MM-DD`` string to a date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    try:
        return datetime.strptime(value, "%Y-%m-%d").date()
    except (TypeError, ValueError):
        raise OptionError(
            f"{name} must be a real date as YYYY-MM-DD, not {value!r}"
        ) from None


def parse_dates(values: DateLike | Iterable[DateLike | None], name: str) -> list[date]:
    """Parse a date, list or comma-separated string into sorted, distinct dates, skipping None."""
    if isinstance(values, str):
        values = [part.strip() for part in values.split(",")]
    elif isinstance(values, date):
        values = [values]
    dates = sorted({parse_date(value, name) for value in values if value is not None})
    if not dates:
        raise OptionError(f"{name} must hold at least one date")
    return dates


def parse_period(start: DateLike, end: DateLike, name: str) -> tuple[date, date]:
    """Parse the inclusive start and end dates of a period, which must span at least one day."""
    start_date = parse_date(start, f"start of the {name}")
    end_date = parse_date(end, f"end of the {name}")
    if end_date < start_date:
        raise OptionError(
            f"the {name} ends on {end_date}, before it starts on {start_date}"
        )
    return start_date, end_date


def parse_time_of_day(value: datetime | time | str, name: str) -> str:
    """Normalize a time of day to a zero-padded ``HH:MM`` string, which sorts chronologically."""
    if not isinstance(value, datetime | time):
        try:
            value = datetime.strptime(value, "%H:%M")
        except (TypeError, ValueError):
            raise OptionError(
                f"{name} must be a time as HH:MM, not {value!r}"
            ) from None
    return value.strftime("%H:%M")


def parse_terms(values: Terms) -> list[str]:
    """Parse a list or semicolon-separated string into sorted, distinct tag names."""
    if isinstance(values, str):
        values = values.split(";") if values else []
    return sorted(set(values))


def parse_choice(value: str, choices: Collection[str], name: str) -> str:
    """Validate that ``value`` is one of ``choices`` and return it."""
    if value not in choices:
        raise OptionError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
    return value


def parse_count(value: int, name: str, least: int = 1) -> int:
    """Validate that ``value`` is an integer no smaller than ``least`` and return it."""
    if isinstance(value, bool) or not isinstance(value, int) or value < least:
        raise OptionError(f"{name} must be a whole number from {least}, not {value!r}")
    return value
