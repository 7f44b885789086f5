"""Point-in-time queries over the vintage archive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    lag,
    last,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from macroloom.functions.core import first_match
from macroloom.functions.periods import OPEN_END
from macroloom.functions.units import percent_change
from macroloom.operators import vintages
from macroloom.operators.joins import join_periods_to_days
from macroloom.operators.vintages import OBSERVATION_KEY, VERSION_KEY
from macroloom.options import DateLike, parse_dates, parse_period
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import LandedTables

# Number of earliest versions collected per observation as candidate base values for the next date.
_EARLY_VERSION_COUNT = 4


def latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of each observation, excluding withdrawn observations."""
    return vintages.get_current_rows(LandedTables(spark, data_dir)["observations"])


def first_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation as first published, with its publication lag in days."""
    first_releases = vintages.first_releases(
        LandedTables(spark, data_dir)["observations"]
    )
    return first_releases.withColumn("lag_days", datediff("released_on", "obs_date"))


def as_of_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: str | Iterable[DateLike] = "2020-04-15,2023-01-01,2024-11-15",
) -> DataFrame:
    """Return all observations as of each given date. The dates need not be vintage dates."""
    snapshot_dates = parse_dates(dates, "dates")
    snapshots = vintages.get_observations_as_of(
        LandedTables(spark, data_dir)["observations"], snapshot_dates
    )
    return snapshots.select(
        "as_of", *OBSERVATION_KEY, "value", col("realtime_start").alias("vintage_date")
    )


def realtime_period_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    realtime_start: DateLike = "2023-07-01",
    realtime_end: DateLike = "2024-11-30",
    observation_start: DateLike = "2020-01-01",
    observation_end: DateLike = "2024-10-31",
) -> DataFrame:
    """Return the versions valid during a real-time period, clipped to that period."""
    start, end = parse_period(realtime_start, realtime_end, "real-time period")
    first_date, last_date = parse_period(
        observation_start, observation_end, "observation range"
    )
    observations = LandedTables(spark, data_dir)["observations"]
    in_range = observations.where(col("obs_date").between(first_date, last_date))
    clipped = vintages.clip_to_period(
        vintages.compute_periods_until(in_range, end), start, end
    )
    return clipped.select(*VERSION_KEY, "realtime_end", "value")


def vintage_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    realtime_start: DateLike = "2024-11-01",
    realtime_end: DateLike = "2024-12-31",
) -> DataFrame:
    """Return a full snapshot of each series at each of its vintages in a period, in long format."""
    start, end = parse_period(realtime_start, realtime_end, "real-time period")
    observations = LandedTables(spark, data_dir)["observations"]
    vintage_dates = vintages.get_vintage_dates(
        observations.where(col("realtime_start").between(start, end))
    )
    periods = vintages.clip_to_period(
        vintages.compute_periods_until(observations, end), start, end
    )
    return vintages.build_vintage_snapshots(periods, vintage_dates)


def realtime_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's percent change at first release and in the latest vintage.

    The base value comes from the nearest earlier observation known on the release date. This is
    almost always an early version of the preceding observation, which a lag resolves. All earlier
    dates are searched only as a fallback, e.g. if that observation was withdrawn or released later.
    """
    observations = LandedTables(spark, data_dir)["observations"]
    releases = materialize(
        _first_and_latest_releases(vintages.deduplicate_versions(observations))
    )
    unresolved = releases.where("must_search").drop("base")
    fallback_rows = unresolved.join(
        _find_nearest_known_bases(unresolved, observations), OBSERVATION_KEY, "left"
    )
    with_base = releases.where("NOT must_search").unionByName(fallback_rows)
    first_pch = percent_change(col("first_value"), col("base"))
    return with_base.select(
        *OBSERVATION_KEY, "released_on", first_pch.alias("first_pch"), "latest_pch"
    )


def _first_and_latest_releases(versions: DataFrame) -> DataFrame:
    """Return each observation's first release, candidate ``base`` and latest percent change."""
    series_window = Window.partitionBy("series_id").orderBy("obs_date")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    released_on = col("released_on")
    with_previous = _summarize_version_histories(versions).withColumns(
        {
            "base_now": last("now", ignorenulls=True).over(preceding_window)["value"],
            "first_out": F.min(released_on).over(preceding_window),
            "early": lag("early").over(series_window),
        }
    )
    early_versions = [col("early")[index] for index in range(_EARLY_VERSION_COUNT)]
    is_published = [
        (version["realtime_start"] <= released_on).eqNullSafe(True)
        for version in early_versions
    ]
    # Latest version published by the release date; null if one beyond `early` might supersede it.
    last_published = first_match(
        (is_published[n] & ~is_published[n + 1], early_versions[n])
        for n in range(len(early_versions) - 1)
    )
    is_resolved = (col("last_out.realtime_end") >= released_on).eqNullSafe(True)
    may_have_base = col("first_value").isNotNull() & (col("first_out") <= released_on)
    return with_previous.withColumn("last_out", last_published).select(
        *OBSERVATION_KEY,
        released_on,
        "first_value",
        when(is_resolved, col("last_out.value")).alias("base"),
        (may_have_base.eqNullSafe(True) & ~is_resolved).alias("must_search"),
        percent_change(col("now.value"), col("base_now")).alias("latest_pch"),
    )


def _summarize_version_histories(versions: DataFrame) -> DataFrame:
    """Return each observation's first value, ``early`` versions and current version (``now``)."""
    start = col("realtime_start")
    end = col("realtime_end")
    version_window = vintages.vintage_window()
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_versions = (
        lead("version", offset).over(version_window)
        for offset in range(1, _EARLY_VERSION_COUNT)
    )
    annotated = versions.withColumn("version", struct(start, end, "value")).withColumns(
        {
            "is_first": row_number().over(version_window) == 1,
            "early": array("version", *next_versions),
            "last": last("version").over(unbounded_window),
        }
    )
    return annotated.where("is_first").select(
        *OBSERVATION_KEY,
        start.alias("released_on"),
        when(start <= end, col("value")).alias("first_value"),
        "early",
        when(col("last.realtime_end") == OPEN_END, col("last")).alias("now"),
    )


def _find_nearest_known_bases(
    releases: DataFrame, observations: DataFrame
) -> DataFrame:
    """Find each release's ``base``: the nearest earlier observation's value as of that release."""
    periods = vintages.compute_effective_periods(
        vintages.deduplicate_versions(vintages.of_series(observations, releases))
    )
    candidates = periods.withColumnRenamed("obs_date", "base_date")
    return (
        join_periods_to_days(
            candidates, releases, ["series_id"], "released_on", spread_by="released_on"
        )
        .where(col("base_date") < col("obs_date"))
        .groupBy(OBSERVATION_KEY)
        .agg(max_by("value", "base_date").alias("base"))
    )
