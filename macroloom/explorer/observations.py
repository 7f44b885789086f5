"""Multi-series observation queries with unit conversion, resampling and vintage selection."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, max_by, struct

from macroloom.explorer.selection import Selection
from macroloom.functions.periods import (
    AGGREGATION_METHODS,
    FREQUENCY_CODES,
    OPEN_END,
    OPEN_START,
)
from macroloom.functions.units import UNIT_CODES
from macroloom.operators.catalog import with_native_frequency
from macroloom.operators.correlation import correlations
from macroloom.operators.output_types import BY_PERIOD, FIRST_ONLY, report_views
from macroloom.operators.serving import OBSERVATION_LIMIT
from macroloom.operators.timeseries import can_affect_range, convert, in_range
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    get_current_rows,
    of_series,
    compute_effective_periods,
    deduplicate_versions,
)
from macroloom.options import (
    DateLike,
    OptionError,
    parse_choice,
    parse_date,
    parse_dates,
    parse_period,
)
from macroloom.sources.tables import LandedTables


class Observations(Selection):
    """Observations with one value per series and date."""

    KEY = ("obs_date", "series_id")
    DEFAULT_LIMIT = OBSERVATION_LIMIT

    def wide(self, by: str, columns: Sequence[object]) -> DataFrame:
        """Pivot to wide format, with one column per given ``series_id`` or ``realtime_start``."""
        long_df = self.rows.withColumn(by, col(by).cast("string"))
        pivot_values = [str(column) for column in columns]
        group_keys = [name for name in self.KEY if name != by]
        return (
            long_df.where(col(by).isin(pivot_values))
            .groupBy(group_keys)
            .pivot(by, pivot_values)
            .max("value")
        )

    def spread_over(self, benchmark_id: str) -> DataFrame:
        """Subtract the benchmark's value from each other series on their common dates."""
        is_benchmark = col("series_id") == benchmark_id
        join_keys = [name for name in self.KEY if name != "series_id"]
        benchmark_df = self.rows.where(is_benchmark).select(
            *join_keys, col("value").alias("base")
        )
        joined_df = self.rows.where(~is_benchmark).join(benchmark_df, join_keys)
        return joined_df.select(
            "series_id", *join_keys, (col("value") - col("base")).alias("spread")
        )

    def correlations(self) -> DataFrame:
        """Compute pairwise correlations between series over their common dates."""
        values_df = self._latest().dropna(subset="value")
        return correlations(values_df.select("series_id").distinct(), values_df, [])

    def _latest(self) -> DataFrame:
        return self.rows


class Versions(Observations):
    """Observation versions with their reported real-time periods."""

    KEY = ("obs_date", "realtime_start", "series_id")

    def _latest(self) -> DataFrame:
        return self.rows.groupBy(OBSERVATION_KEY).agg(
            max_by("value", "realtime_start").alias("value")
        )


def build_conversion_columns(
    frequency: str | None, aggregation_method: str, units: str
) -> dict[str, Column]:
    """Validate the conversion options and return them as literal columns for ``convert``."""
    if frequency is not None:
        parse_choice(frequency, FREQUENCY_CODES, "frequency")
    return {
        "frequency": lit(frequency).cast("string"),
        "aggregation_method": lit(
            parse_choice(aggregation_method, AGGREGATION_METHODS, "aggregation_method")
        ),
        "units": lit(parse_choice(units, UNIT_CODES, "units")),
    }


def select_observations(
    landed: LandedTables,
    series: DataFrame,
    *,
    observation_start: DateLike | None = None,
    observation_end: DateLike | None = None,
    frequency: str | None = None,
    aggregation_method: str = "avg",
    units: str = "lin",
    realtime_start: DateLike | None = None,
    realtime_end: DateLike | None = None,
    vintage_dates: DateLike | Iterable[DateLike | None] | None = None,
    output_type: int | None = None,
) -> Observations:
    """Return the observations for each ``series_id`` in ``series``.

    If none of the last four options is set, return the current values. Otherwise, report on each
    of ``vintage_dates`` or on the real-time period, where an omitted bound is open-ended.
    ``output_type`` sets the format: 1 by real-time period, 2 full vintages, 3 new and revised
    values only, 4 first releases only.
    """
    date_bounds = {
        "observation_start": observation_start,
        "observation_end": observation_end,
    }
    option_columns = build_conversion_columns(frequency, aggregation_method, units) | {
        name: lit(bound and parse_date(bound, name)).cast("date")
        for name, bound in date_bounds.items()
    }
    ids_df = series.select("series_id").distinct()
    requests_df = with_native_frequency(ids_df, landed["series_catalog"]).withColumns(
        option_columns
    )
    if (realtime_start, realtime_end, vintage_dates, output_type) == (None,) * 4:
        current_df = get_current_rows(of_series(landed["observations"], ids_df))
        converted_df = convert(
            current_df.join(requests_df, "series_id").where(can_affect_range()),
            ["series_id"],
        )
        in_range_df = converted_df.withColumns(option_columns).where(in_range())
        return Observations(landed, in_range_df.select(converted_df.columns))

    if vintage_dates is None:
        realtime_bounds = realtime_start or OPEN_START, realtime_end or OPEN_END
        date_ranges = [parse_period(*realtime_bounds, "real-time period")]
    else:
        date_ranges = [
            (day, day) for day in parse_dates(vintage_dates, "vintage_dates")
        ]
    return _select_versions(
        landed,
        requests_df,
        date_ranges,
        BY_PERIOD if output_type is None else output_type,
    )


def _select_versions(
    landed: LandedTables,
    requests_df: DataFrame,
    date_ranges: Sequence[tuple[date, date]],
    output_type: int,
) -> Versions:
    if output_type not in range(BY_PERIOD, FIRST_ONLY + 1):
        raise OptionError(f"output_type must be 1, 2, 3 or 4, not {output_type!r}")
    range_structs = array(*(struct(lit(start), lit(end)) for start, end in date_ranges))
    views_df = requests_df.select(
        "*", inline(range_structs).alias("first_day", "last_day")
    ).withColumns(
        {"view": struct("series_id", "first_day"), "output_type": lit(output_type)}
    )
    periods_df = compute_effective_periods(
        deduplicate_versions(of_series(landed["observations"], requests_df))
    )
    return Versions(
        landed,
        report_views(views_df, periods_df).select("view.series_id", "*").drop("view"),
    )
