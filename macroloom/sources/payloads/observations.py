"""Parsers for observation and vintage-date responses, covering single series and bulk pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, posexplode, when

from macroloom.functions.parsing import to_day, to_instant, to_number
from macroloom.sources.payloads.envelope import (
    explode_accepted_entries,
    any_entry,
    parse_responses,
    reject_responses,
    require_entry_fields,
)

OBSERVATIONS_SCHEMA = """observations array<struct<
    realtime_start string, realtime_end string, date string, value string>>"""
VINTAGE_DATES_SCHEMA = "vintage_dates array<string>"
BULK_PAGE_SCHEMA = """
    release struct<release_id bigint, name string, url string,
                   sources array<struct<name string, url string>>>,
    series array<struct<series_id string, title string, frequency string, units string,
                        seasonal_adjustment string, last_updated string, copyright_id string,
                        notes string, observations array<struct<date string, value string>>>>
"""
BULK_LINKS_SCHEMA = (
    "has_more boolean, next_cursor string, series array<struct<series_id string>>"
)


def _has_invalid_date(observation: Column) -> Column:
    return to_day(observation["date"]).isNull()


def parse_observations(responses: DataFrame) -> DataFrame:
    """Parse observation responses, rejecting those with no series ID or any invalid date."""
    parsed = parse_responses(
        responses, "observations", OBSERVATIONS_SCHEMA, col("body.observations")
    )
    return reject_responses(
        parsed,
        no_series_id=col("series_id").isNull(),
        bad_date=any_entry(_has_invalid_date),
    )


def observation_rows(parsed: DataFrame, *kept: str) -> DataFrame:
    """Return one typed row per observation; non-numeric values become null."""
    return explode_accepted_entries(parsed, "series_id", *kept).select(
        "response_id",
        "position",
        "series_id",
        to_day(col("entry.date")).alias("obs_date"),
        to_number(col("entry.value")).alias("value"),
        to_day(col("entry.realtime_start")).alias("realtime_start"),
        to_day(col("entry.realtime_end")).alias("realtime_end"),
        *kept,
    )


def parse_vintage_dates(responses: DataFrame) -> DataFrame:
    """Parse vintage-date responses, rejecting those with no series ID or any invalid date."""
    return reject_responses(
        parse_responses(
            responses, "vintage_dates", VINTAGE_DATES_SCHEMA, col("body.vintage_dates")
        ),
        no_series_id=col("series_id").isNull(),
        bad_date=any_entry(lambda text: to_day(text).isNull()),
    )


def vintage_date_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per vintage-date entry."""
    return explode_accepted_entries(parsed, "series_id").select(
        "series_id", to_day(col("entry")).alias("vintage_date"), "response_id"
    )


def parse_bulk_pages(responses: DataFrame) -> DataFrame:
    """Parse bulk download pages, where each entry is a series with nested observations."""
    parsed = parse_responses(
        responses,
        "bulk",
        BULK_PAGE_SCHEMA,
        col("body.series"),
        release=col("body.release"),
    )
    return reject_responses(
        require_entry_fields(parsed, "series_id"),
        no_release_id=col("release.release_id").isNull(),
        bad_date=any_entry(
            lambda series: exists(series["observations"], _has_invalid_date)
        ),
    )


def bulk_release_rows(parsed: DataFrame) -> DataFrame:
    """Return the release header of each accepted page, including its ``sources`` array."""
    return parsed.where(col("reason").isNull()).select("release.*", "response_id")


def bulk_series_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per page and series, with the raw ``observations`` still nested."""
    series = explode_accepted_entries(parsed, "release.release_id")
    flattened = series.select("release_id", "entry.*", "response_id", "position")
    return flattened.withColumn("last_updated", to_instant(col("last_updated")))


def bulk_observation_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per observation.

    ``position`` is the series' index in the page; ``place`` is the observation's in its series.
    """
    exploded = bulk_series_rows(parsed).select(
        "*", posexplode("observations").alias("place", "observation")
    )
    return exploded.select(
        "release_id",
        "series_id",
        to_day(col("observation.date")).alias("obs_date"),
        to_number(col("observation.value")).alias("value"),
        "title",
        "frequency",
        "units",
        "last_updated",
        "response_id",
        "position",
        "place",
    )


def parse_bulk_links(responses: DataFrame) -> DataFrame:
    """Parse bulk pagination fields. A page must be marked as the last or have a next cursor."""
    has_more = col("has_more")
    parsed = parse_responses(
        responses,
        "bulk",
        BULK_LINKS_SCHEMA,
        col("body.series"),
        has_more=col("body.has_more"),
        next_cursor=when(col("body.has_more"), col("body.next_cursor")),
    )
    return reject_responses(
        parsed, no_cursor=has_more.isNull() | (has_more & col("next_cursor").isNull())
    )
