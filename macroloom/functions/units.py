"""Unit transformations for series values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ln, try_divide

from macroloom.functions.core import select_by_code, finite_or_null

# Level; change and percent change from the previous period or a year ago; compounded annual rate;
# continuously compounded rate per period and per year; natural logarithm.
UNIT_CODES = ("lin", "chg", "ch1", "pch", "pc1", "pca", "cch", "cca", "log")
YEAR_AGO_UNITS = ("ch1", "pc1")
LEVEL_UNITS = ("lin", "log")


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base``, or null if ``base`` is 0."""
    return finite_or_null(100 * (try_divide(value, base) - 1))


def log_change(value: Column, base: Column) -> Column:
    """Return the continuously compounded percent change, or null unless both values are positive."""
    return 100 * (ln(value) - ln(base))


def period_units(
    value: Column, previous: Column, periods_per_year: Column
) -> dict[str, Column]:
    """Return the level and period-over-period transformations, keyed by unit code."""
    return {
        "lin": value,
        "chg": finite_or_null(value - previous),
        "pch": percent_change(value, previous),
        "pca": finite_or_null(
            100 * (F.pow(try_divide(value, previous), periods_per_year) - 1)
        ),
        "cch": log_change(value, previous),
        "cca": periods_per_year * log_change(value, previous),
        "log": ln(value),
    }


def year_ago_units(value: Column, year_ago: Column) -> dict[str, Column]:
    """Return the year-over-year transformations, keyed by unit code."""
    return {
        "ch1": finite_or_null(value - year_ago),
        "pc1": percent_change(value, year_ago),
    }


def convert_units(
    code: Column, value: Column, base: Column, periods_per_year: Column
) -> Column:
    """Convert the value to unit ``code``, using ``base`` as that unit's comparison value."""
    return select_by_code(
        code, period_units(value, base, periods_per_year) | year_ago_units(value, base)
    )
