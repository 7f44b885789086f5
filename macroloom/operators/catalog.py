"""Filters, sort orders and derived tables for the series catalog."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bitwise_not,
    col,
    count,
    count_distinct,
    explode,
    lower,
    posexplode,
    struct,
)

from macroloom.functions.parsing import to_instant
from macroloom.operators.winners import latest_per_key

# Catalog columns that series can be filtered and sorted by.
FILTER_VARIABLES = ("frequency", "units", "seasonal_adjustment")
TEXT_SORT_FIELDS = ("series_id", "title", "units", "frequency", "seasonal_adjustment")
DATE_SORT_FIELDS = (
    "realtime_start",
    "realtime_end",
    "observation_start",
    "observation_end",
)
NUMERIC_SORT_FIELDS = ("popularity", "group_popularity")
SERIES_SORT_FIELDS = (
    *TEXT_SORT_FIELDS,
    *DATE_SORT_FIELDS,
    "last_updated",
    *NUMERIC_SORT_FIELDS,
)


def popularity_order() -> list[Column]:
    """Return sort expressions for descending popularity, nulls last, with ties broken by ID."""
    return [col("popularity").desc_nulls_last(), col("series_id")]


def popularity_key() -> Column:
    """Return ``popularity_order`` as a single struct sort key for use in min aggregations."""
    popularity = col("popularity").cast("bigint")
    return struct(
        popularity.isNull().alias("unknown"), (-popularity).alias("place"), "series_id"
    )


def with_native_frequency(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each series' lowercase frequency code as ``own_frequency``; null if not in the catalog."""
    frequencies = catalog.select(
        "series_id", lower("frequency_short").alias("own_frequency")
    )
    return df.join(frequencies, "series_id", "left")


def get_series_ids_by_frequency(
    catalog: DataFrame, frequencies: Sequence[str]
) -> DataFrame:
    """Return the IDs of catalog series that have one of the given base frequencies."""
    return catalog.where(lower("frequency_short").isin(*frequencies)).select(
        "series_id"
    )


def filter_by_frequency(
    df: DataFrame, catalog: DataFrame, frequencies: Sequence[str]
) -> DataFrame:
    """Keep rows whose series has one of the given base frequencies.

    Apply this after an aggregation has reduced skewed series. Spark pushes the semi join below
    the aggregation if, and only if, the catalog can be broadcast.
    """
    return df.join(
        get_series_ids_by_frequency(catalog, frequencies), "series_id", "semi"
    )


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Convert ``last_updated`` to UTC and lowercase the short codes."""
    short_codes = ("frequency_short", "units_short", "seasonal_adjustment_short")
    lowercased = {name: lower(name) for name in short_codes}
    return catalog.withColumns(
        {**lowercased, "last_updated": to_instant(col("last_updated"))}
    )


def explode_release_sources(releases: DataFrame) -> DataFrame:
    """Return one row per release and source entry with an ID; ``place`` is its 0-based index."""
    exploded = releases.select(
        "release_id",
        col("name").alias("release_name"),
        posexplode("sources").alias("place", "source"),
    )
    flattened = exploded.select("release_id", "release_name", "place", "source.*")
    return flattened.where(col("source_id").isNotNull())


def sources(releases: DataFrame) -> DataFrame:
    """Deduplicate sources, keeping each one's first entry in the release with the lowest ID."""
    priority = [bitwise_not("release_id"), -col("place")]
    deduplicated = latest_per_key(
        explode_release_sources(releases), ["source_id"], priority
    )
    return deduplicated.drop("release_id", "release_name", "place")


def build_release_calendar(
    releases: DataFrame, catalog: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return each scheduled release date with counts of the series and observations published."""
    schedule = releases.select(
        "release_id",
        explode(array_distinct(array_compact("release_dates"))).alias("release_date"),
        col("name").alias("release_name"),
    )
    published_counts = (
        observations.groupBy("series_id", col("realtime_start").alias("release_date"))
        .agg(count_distinct("obs_date").alias("dates"))
        .join(catalog.select("series_id", "release_id"), "series_id")
        .groupBy("release_id", "release_date")
        .agg(
            count("*").alias("series_count"), F.sum("dates").alias("observation_count")
        )
    )
    return (
        schedule.join(published_counts, ["release_id", "release_date"], "left")
        .fillna(0, ["series_count", "observation_count"])
        .withColumn("has_data", col("series_count") > 0)
    )
