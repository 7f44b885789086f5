"""Gap detection: find the periods in a series' date range that have no observations.

Periods are numbered consecutively, so gaps can be derived from adjacent observed period numbers
without enumerating the missing periods.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    datediff,
    floor,
    get,
    inline,
    least,
    lit,
    make_date,
    month,
    pmod,
    sort_array,
    struct,
    transform,
    weekday,
    when,
    year,
)

from macroloom.functions.core import bind_once, lookup
from macroloom.functions.periods import MONTH_PERIODS

# A Monday that starts both a weekly and a biweekly period.
_EPOCH_MONDAY = date(1994, 1, 3)
_PERIOD_LENGTH_DAYS = {"w": 7, "bw": 14}
_FRIDAY = 4


def with_gaps(series: DataFrame) -> DataFrame:
    """Add ``expected_periods`` and ``gaps``, an array of ``first`` and ``last`` period numbers.

    Expects a base ``frequency``, ``span_start``, ``span_end`` and ``dates`` for each series. Both
    new columns are null if the frequency or either bound of the span is unknown.
    """
    start = col("span_start")
    end = col("span_end")
    is_daily = col("frequency") == "d"
    # A weekend date maps to the preceding Friday's number but belongs to no daily period.
    first = when(is_daily, _date_to_period_number(date_sub(start, 1)) + 1).otherwise(
        _date_to_period_number(start)
    )
    last = when(start > end, first - 1).otherwise(_date_to_period_number(end))
    valid_dates = F.filter("dates", lambda day: ~is_daily | (weekday(day) <= _FRIDAY))
    before, after = col("_before"), col("_after")
    observed = F.filter(
        transform(valid_dates, _date_to_period_number),
        lambda n: (before < n) & (n < after),
    )

    def find_gaps(periods: Column) -> Column:
        def build_gap(period: Column, index: Column) -> Column:
            return struct(
                (period + 1).alias("first"), (get(periods, index + 1) - 1).alias("last")
            )

        return F.filter(
            transform(periods, build_gap), lambda gap: gap.first <= gap.last
        )

    bounds = array(before, after)
    gaps = bind_once(sort_array(coalesce(concat(bounds, observed), bounds)), find_gaps)
    return (
        series.withColumns({"_before": first - 1, "_after": last + 1})
        .withColumns(
            {"expected_periods": after - before - 1, "gaps": when(before < after, gaps)}
        )
        .drop("_before", "_after")
    )


def explode_gaps(series: DataFrame) -> DataFrame:
    """Return one row per gap from ``with_gaps``, with its first and last period's date labels."""
    first, last = col("first"), col("last")
    return series.select("series_id", "frequency", inline("gaps")).select(
        "series_id",
        _period_number_to_date(first).alias("first_period"),
        _period_number_to_date(last).alias("last_period"),
        (last - first + 1).alias("period_count"),
    )


def _date_to_period_number(day: Column) -> Column:
    frequency = col("frequency")
    days = datediff(day, lit(_EPOCH_MONDAY))
    weekdays = 5 * floor(days / 7) + least(weekday(day), lit(_FRIDAY))
    return coalesce(
        when(frequency == "d", weekdays),
        floor(days / lookup(_PERIOD_LENGTH_DAYS, frequency)),
        floor((year(day) * 12 + month(day) - 1) / lookup(MONTH_PERIODS, frequency)),
    )


def _period_number_to_date(period: Column) -> Column:
    frequency = col("frequency")
    days = when(
        frequency == "d", 7 * floor(period / 5) + pmod(period, lit(5))
    ).otherwise((period + 1) * lookup(_PERIOD_LENGTH_DAYS, frequency) - 1)
    months = (period * lookup(MONTH_PERIODS, frequency)).cast("int")
    return coalesce(
        date_add(lit(_EPOCH_MONDAY), days.cast("int")),
        make_date((months / 12).cast("int"), months % 12 + 1, lit(1)),
    )
