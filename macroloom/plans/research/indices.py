"""Aggregate indices and co-movement measures across all monthly series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    date_add,
    explode,
    lag,
    lit,
    sequence,
    stddev_samp,
    when,
)

from macroloom.functions.core import clip
from macroloom.operators import comovement
from macroloom.operators.catalog import filter_by_frequency
from macroloom.operators.forecasting import by_month, monthly_points
from macroloom.operators.vintages import get_current_numeric_rows, first_releases
from macroloom.options import DateLike, parse_count, parse_date
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize_with_metric
from macroloom.sources.tables import LandedTables

TREND_MONTHS = 12
MAX_ABS_SURPRISE = 3.0

_FACTOR_SCHEMA = (
    "month_start date, factor double, series_count bigint, explained_share double"
)


def surprise_index(spark: SparkSession, data_dir: str, *, days: int = 90) -> DataFrame:
    """Compute a daily index of how far first releases of monthly series deviate from trend.

    A surprise is the z-score of a month's change relative to the previous twelve changes, using
    only first releases published by then. The index is the rolling mean of the surprises
    released in the last ``days`` days.
    """
    parse_count(days, "days")
    release_day = col("release_day")
    index_day = col("counted_on")
    is_release_day = release_day == index_day
    # Explode each release day's totals to every day whose rolling window includes them.
    return (
        _compute_surprises(LandedTables(spark, data_dir))
        .groupBy(release_day)
        .agg(F.count("*").alias("count"), F.sum("surprise").alias("total"))
        .withColumn(
            "counted_on",
            explode(sequence(release_day, date_add(release_day, days - 1))),
        )
        .groupBy(index_day)
        .agg(
            F.max(when(is_release_day, col("count"))).alias("surprise_count"),
            F.max(when(is_release_day, col("total") / col("count"))).alias(
                "mean_surprise"
            ),
            (F.sum("total") / F.sum("count")).alias("index_value"),
        )
        .where(col("surprise_count").isNotNull())
        .withColumnRenamed("counted_on", "release_day")
    )


def _compute_surprises(tables: LandedTables) -> DataFrame:
    releases = first_releases(tables["observations"]).dropna(subset="value")
    history_window = by_month().rangeBetween(-TREND_MONTHS - 1, -1)
    trend_window = by_month().rangeBetween(-TREND_MONTHS, -1)
    has_published_history = (F.count("*").over(history_window) == TREND_MONTHS + 1) & (
        F.max("released_on").over(history_window) <= col("released_on")
    )
    return (
        monthly_points(releases, tables["series_catalog"])
        .withColumn("change", col("value") - lag("value").over(by_month()))
        .withColumns(
            {
                "scored": has_published_history,
                "excess": col("change") - avg("change").over(trend_window),
                "spread": stddev_samp("change").over(trend_window),
            }
        )
        .where(col("scored") & (col("spread") > comovement.FLAT))
        .select(
            col("released_on").alias("release_day"),
            clip(col("excess") / col("spread"), MAX_ABS_SURPRISE).alias("surprise"),
        )
    )


def common_factor_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_month: DateLike = "2022-01-01",
    months: int = 24,
) -> DataFrame:
    """Compute an activity index as the leading common factor of changes in all monthly series.

    Only series with a value in every month are included. Each series' correlation with the factor
    is written to ``factor_loadings``.
    """
    start_month = parse_date(first_month, "first_month").replace(day=1)
    profiles, series_count = materialize_with_metric(
        _build_monthly_profiles(LandedTables(spark, data_dir), start_month, months),
        F.count("*"),
    )
    loadings_table = Output(spark, output_dir).table("factor_loadings")
    if not series_count:
        loadings_table.replace(profiles.select("series_id", lit(0.0).alias("loading")))
        return spark.createDataFrame([], _FACTOR_SCHEMA)
    factor, explained_share = comovement.leading_factor(profiles, months)
    loadings_table.replace(
        profiles.select(
            "series_id", comovement.correlation_with(factor).alias("loading")
        )
    )
    month_offset = col("id").cast("int")
    return spark.range(months, numPartitions=1).select(
        add_months(lit(start_month), month_offset).alias("month_start"),
        lit(factor.tolist())[month_offset].alias("factor"),
        lit(series_count).cast("bigint").alias("series_count"),
        lit(explained_share).alias("explained_share"),
    )


def correlated_series_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: DateLike = "2022-01-01",
    months: int = 24,
    count: int = 5,
) -> DataFrame:
    """Find each monthly series' nearest neighbours in the database by correlation of changes.

    The correlations are exact, but the neighbour search is approximate on large datasets.
    """
    start_month = parse_date(first_month, "first_month").replace(day=1)
    profiles = _build_monthly_profiles(
        LandedTables(spark, data_dir), start_month, months
    )
    neighbours = comovement.nearest_profiles(profiles, parse_count(count, "count"))
    return neighbours.select("series_id", "position", "neighbour_id", "correlation")


def _build_monthly_profiles(
    tables: LandedTables, first_month: date, months: int
) -> DataFrame:
    parse_count(months, "months", least=2)
    observations = filter_by_frequency(
        get_current_numeric_rows(tables["observations"]),
        tables["series_catalog"],
        ["m"],
    )
    return comovement.profiles(observations, first_month, months)
