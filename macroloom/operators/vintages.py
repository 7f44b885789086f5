"""Versioning and point-in-time queries for observations.

An *observation* is identified by a series and a date. Each *version* holds the value published from
``realtime_start`` (its vintage) to ``realtime_end``. A version is ingested again whenever it is
refetched, closed or corrected, and the row with the highest ``row_id`` takes precedence.

Raw rows are always aggregated first. This leaves at most one row per observation and calendar day,
so window partitions stay small even for skewed series. Large inputs are repartitioned by
observation key before that aggregation, since a single file split holds millions of keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
)

from macroloom.functions.parsing import to_number
from macroloom.functions.periods import OPEN_END, OPEN_START
from macroloom.operators.joins import join_periods_to_days
from macroloom.operators.sizing import spread, estimate_tasks_for_files
from macroloom.sources.scratch import materialize_and_check_broadcast

OBSERVATION_KEY = ["series_id", "obs_date"]
VERSION_KEY = [*OBSERVATION_KEY, "realtime_start"]
PERIOD_COLUMNS = ("realtime_start", "realtime_end")


def vintage_window(key_cols: Sequence[str] = OBSERVATION_KEY) -> WindowSpec:
    """Return a window over each observation's versions, ordered oldest first."""
    return Window.partitionBy(*key_cols).orderBy("realtime_start")


def of_series(observations: DataFrame, requested_series: DataFrame) -> DataFrame:
    """Prefilter observations to ``requested_series``, if cheap, to reduce aggregation work.

    If the series IDs are small enough to broadcast, other series are dropped in the scan. Otherwise
    all rows are returned, since joining the raw rows of a skewed series costs more than it saves.
    """
    series_ids, can_broadcast = materialize_and_check_broadcast(
        requested_series.select("series_id").distinct()
    )
    return (
        observations.join(broadcast(series_ids), "series_id", "semi")
        if can_broadcast
        else observations
    )


def deduplicate_versions(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per version with ``realtime_end``, numeric ``value`` and ``extra_aggs``."""
    parsed = spread(observations, *OBSERVATION_KEY).withColumn(
        "value", to_number(col("value"))
    )
    return parsed.groupBy(VERSION_KEY).agg(
        max_by("realtime_end", "row_id").alias("realtime_end"),
        max_by("value", "row_id").alias("value"),
        *extra_aggs,
    )


def get_latest_versions(observations: DataFrame) -> DataFrame:
    """Return the ``value`` and real-time period of each observation's latest version."""
    latest_version = F.max(struct("realtime_start", "row_id", "realtime_end", "value"))
    value = to_number(col("newest.value")).alias("value")
    return (
        spread(observations, *OBSERVATION_KEY)
        .groupBy(OBSERVATION_KEY)
        .agg(latest_version.alias("newest"))
        .select(*OBSERVATION_KEY, value, "newest.realtime_start", "newest.realtime_end")
    )


def get_current_rows(observations: DataFrame) -> DataFrame:
    """Return each observation's current ``value`` and its ``realtime_start``.

    If the latest version is closed, the observation is withdrawn, even if an older row is open.
    """
    current_versions = get_latest_versions(observations).where(
        col("realtime_end") == OPEN_END
    )
    return current_versions.drop("realtime_end")


def get_current_numeric_rows(observations: DataFrame) -> DataFrame:
    """Return the current rows that have a non-null numeric value."""
    return get_current_rows(observations).where(col("value").isNotNull())


def first_releases(observations: DataFrame) -> DataFrame:
    """Return each observation's first published ``value`` and its ``released_on`` date."""
    # Bitwise NOT reverses the sort order of row IDs without overflowing.
    first_version = F.min(struct("realtime_start", bitwise_not("row_id"), "value"))
    return (
        spread(observations, *OBSERVATION_KEY)
        .groupBy(OBSERVATION_KEY)
        .agg(first_version.alias("first"))
        .select(
            *OBSERVATION_KEY,
            to_number(col("first.value")).alias("value"),
            col("first.realtime_start").alias("released_on"),
        )
    )


def day_before_next_version(key_cols: Sequence[str] = OBSERVATION_KEY) -> Column:
    """Return the day before the next version starts, or ``OPEN_END`` for the last version."""
    return coalesce(
        date_sub(lead("realtime_start").over(vintage_window(key_cols)), 1),
        lit(OPEN_END),
    )


def compute_effective_periods(versions: DataFrame) -> DataFrame:
    """Cap each version's ``realtime_end`` at the day before the next version starts.

    A version that ends before it starts is kept: its period is empty, but it was still a release.
    """
    return versions.withColumn(
        "realtime_end", least("realtime_end", day_before_next_version())
    )


def clip_to_period(
    df: DataFrame, start: date | Column, end: date | Column
) -> DataFrame:
    """Return rows that overlap a real-time period, clipped to it. Null bounds are open-ended."""
    clipped_bounds = {
        "realtime_start": greatest(
            coalesce("realtime_start", lit(OPEN_START)), lit(start)
        ),
        "realtime_end": least(coalesce("realtime_end", lit(OPEN_END)), lit(end)),
    }
    return df.withColumns(clipped_bounds).where(
        col("realtime_start") <= col("realtime_end")
    )


def validity() -> Column:
    """Wrap a catalog entry's real-time period in a struct to avoid clashes with request columns."""
    return struct(*PERIOD_COLUMNS).alias("validity")


def is_valid_in_period(validity_col: Column | None = None) -> Column:
    """Check whether an entry's validity overlaps the requested period. Null bounds are open-ended.

    Always true if the validity is null or the request specifies neither bound.
    ``validity_col`` defaults to the ``validity`` column.
    """
    validity_col = col("validity") if validity_col is None else validity_col
    overlap_start = greatest(validity_col["realtime_start"], "realtime_start")
    overlap_end = least(validity_col["realtime_end"], "realtime_end")
    is_unconstrained = validity_col.isNull() | coalesce(*PERIOD_COLUMNS).isNull()
    return is_unconstrained | ~(overlap_start > overlap_end).eqNullSafe(True)


def compute_periods_until(observations: DataFrame, cutoff_date: date) -> DataFrame:
    """Compute effective periods up to ``cutoff_date``, filtering out later versions in the scan."""
    return compute_effective_periods(
        deduplicate_versions(observations.where(col("realtime_start") <= cutoff_date))
    )


def get_observations_as_of(
    observations: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return every observation as known on each given date, with that date in ``as_of``."""
    return (
        compute_periods_until(observations, max(as_of_dates))
        .withColumn("as_of", explode(lit(list(as_of_dates))))
        .where(col("as_of").between(col("realtime_start"), col("realtime_end")))
    )


def detect_value_changes(
    versions: DataFrame, key_cols: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Return versions that are new or change the value, with ``is_new`` and ``previous_value``."""
    with_previous = versions.withColumns(
        {
            "is_new": row_number().over(vintage_window(key_cols)) == 1,
            "previous_value": lag("value").over(vintage_window(key_cols)),
        }
    )
    return with_previous.where(
        col("is_new") | ~col("value").eqNullSafe(col("previous_value"))
    )


def merge_unchanged_versions(versions: DataFrame) -> DataFrame:
    """Merge consecutive versions of equal value into contiguous periods; the last is open-ended."""
    changes = detect_value_changes(versions).drop("is_new", "previous_value")
    return changes.withColumn("realtime_end", day_before_next_version())


def get_vintage_dates(observations: DataFrame) -> DataFrame:
    """Return the distinct publication dates (``vintage_date``) of each ``series_id``."""
    vintage_dates = observations.select(
        "series_id", col("realtime_start").alias("vintage_date")
    )
    return spread(vintage_dates, *vintage_dates.columns).distinct()


def build_vintage_snapshots(periods: DataFrame, vintage_dates: DataFrame) -> DataFrame:
    """Build a snapshot of each series' full history as of each of its ``vintage_dates``."""
    date_col = "vintage_date"
    num_partitions = estimate_tasks_for_files(periods)
    snapshots = join_periods_to_days(
        periods,
        vintage_dates,
        ["series_id"],
        date_col,
        spread_by=date_col,
        partitions=num_partitions,
    )
    return snapshots.select("series_id", date_col, "obs_date", "value")


def get_latest_value_as_of(periods: DataFrame, as_of_dates: DataFrame) -> DataFrame:
    """Return the latest non-null observation known for each ``series_id`` and ``as_of`` date.

    Most versions are never the latest observation. Among versions with the same end date, one that
    starts later supersedes the others only if it has a later ``obs_date``. This leaves one
    candidate per end date for any ``as_of``, instead of the series' full history.
    """
    end_date_window = vintage_window(["series_id", "realtime_end"])
    observation = struct(
        "obs_date", "value", col("realtime_start").alias("vintage_date")
    )
    candidates = (
        periods.where(col("value").isNotNull())
        .groupBy("series_id", "realtime_start", "realtime_end")
        .agg(
            F.max("obs_date").alias("obs_date"),
            max_by("value", "obs_date").alias("value"),
        )
        .select(
            "series_id",
            "realtime_start",
            least(
                "realtime_end", day_before_next_version(["series_id", "realtime_end"])
            ).alias("until"),
            F.max(observation).over(end_date_window).alias("figure"),
        )
        .withColumnRenamed("until", "realtime_end")
    )
    return (
        join_periods_to_days(candidates, as_of_dates, ["series_id"], "as_of")
        .groupBy("series_id", "as_of")
        .agg(F.max("figure").alias("figure"))
        .select("series_id", "as_of", "figure.*")
    )
