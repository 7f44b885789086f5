"""Frequency codes and calendar period helpers."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    date_add,
    datediff,
    lit,
    lower,
    make_date,
    max_by,
    month,
    pmod,
    when,
    year,
)

from macroloom.functions.core import lookup, snap_to_zero

# Sentinel dates for the unbounded start and end of a real-time period.
OPEN_START = date(1776, 7, 4)
OPEN_END = date(9999, 12, 31)

# Month-based frequencies and their length in months. Periods are labelled by their first day.
MONTH_PERIODS = {"m": 1, "q": 3, "sa": 6, "a": 12}

# Day-based frequencies as (length in days, anchor date on which a period ends). Periods are
# labelled by their last day. 2 January 1994 was a Sunday.
DAY_PERIODS = {
    "d": (1, date(1994, 1, 2)),
    "w": (7, date(1994, 1, 2)),
    "wesu": (7, date(1994, 1, 2)),
    "wem": (7, date(1994, 1, 3)),
    "wetu": (7, date(1994, 1, 4)),
    "wew": (7, date(1994, 1, 5)),
    "weth": (7, date(1994, 1, 6)),
    "wef": (7, date(1994, 1, 7)),
    "wesa": (7, date(1994, 1, 8)),
    "bw": (14, date(1994, 1, 2)),
    "bwem": (14, date(1994, 1, 3)),
    "bwew": (14, date(1994, 1, 5)),
}

FREQUENCY_CODES = (*DAY_PERIODS, *MONTH_PERIODS)
WEEK_CODES = tuple(code for code, (length, _) in DAY_PERIODS.items() if length > 1)

# Periods per year for each base frequency; a daily series has 260 business days.
PERIODS_PER_YEAR = {"d": 260, "w": 52, "bw": 26, "m": 12, "q": 4, "sa": 2, "a": 1}

# The pandas period alias of each frequency code.
CALENDAR_ALIASES = {
    "d": "D",
    "w": "W",
    "wesu": "W-SUN",
    "wem": "W-MON",
    "wetu": "W-TUE",
    "wew": "W-WED",
    "weth": "W-THU",
    "wef": "W-FRI",
    "wesa": "W-SAT",
    "bw": "2W",
    "bwem": "2W-MON",
    "bwew": "2W-WED",
    "m": "M",
    "q": "Q",
    "sa": "2Q",
    "a": "Y",
}

# Mean, sum and end-of-period value.
AGGREGATION_METHODS = ("avg", "sum", "eop")


def period_label(day: Column, code: Column) -> Column:
    """Return the label date of the period containing ``day`` at frequency ``code``.

    Unknown codes yield null.
    """
    period_months = lookup(MONTH_PERIODS, code)
    first_day = make_date(
        year(day), month(day) - (month(day) - 1) % period_months, lit(1)
    )
    period_days = lookup({name: days for name, (days, _) in DAY_PERIODS.items()}, code)
    anchor = lookup({name: end for name, (_, end) in DAY_PERIODS.items()}, code)
    last_day = date_add(day, pmod(datediff(anchor, day), period_days))
    return when(period_months.isNotNull(), first_day).otherwise(last_day)


def base_frequency(code: Column) -> Column:
    """Strip the weekday from a frequency code: ``wef`` becomes ``w``, ``bwem`` becomes ``bw``."""
    return (
        when(code.startswith("bw"), "bw")
        .when(code.startswith("w"), "w")
        .otherwise(code)
    )


def periods_per_year(frequency: Column) -> Column:
    """Return the number of periods per year for a base frequency, or null for any other value."""
    return lookup(PERIODS_PER_YEAR, frequency)


def calendar_alias(code: Column) -> Column:
    """Return the pandas alias for a frequency code (case-insensitive), or null if unknown."""
    return lookup(CALENDAR_ALIASES, lower(code))


def month_index(day: Column) -> Column:
    """Return a month ordinal in which consecutive months differ by one."""
    return year(day) * 12 + month(day)


def period_aggregates(value: Column, day: Column) -> dict[str, Column]:
    """Return the aggregate expression for each aggregation method.

    Nulls are ignored, and an all-null group yields null.
    """
    return {
        "avg": snap_to_zero(avg(value)),
        "sum": snap_to_zero(F.sum(value)),
        "eop": max_by(value, when(value.isNotNull(), day)),
    }
