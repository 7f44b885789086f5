"""Parsers for catalog responses: series, categories, tags, releases and sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lower, transform, when

from macroloom.functions.core import default_if_empty
from macroloom.functions.parsing import to_day, to_instant
from macroloom.sources.payloads.envelope import (
    explode_accepted_entries,
    any_entry,
    parse_responses,
    reject_responses,
    require_entry_fields,
)

_SERIES_STRUCT = """struct<
    id string, series_id string, title string, frequency string, frequency_short string,
    units string, units_short string, seasonal_adjustment string, seasonal_adjustment_short string,
    last_updated string, observation_start string, observation_end string, realtime_start string,
    realtime_end string, popularity int, group_popularity int, copyright_id string, notes string>"""
_RELEASE_STRUCT = """struct<
    id bigint, release_id bigint, name string, press_release boolean, link string, url string,
    notes string, realtime_start string, realtime_end string,
    sources array<struct<name string, url string>>>"""

SERIES_SCHEMA = f"seriess array<{_SERIES_STRUCT}>, series array<{_SERIES_STRUCT}>"
CATEGORIES_SCHEMA = "categories array<struct<id bigint, name string, parent_id bigint>>"
TAGS_SCHEMA = """tags array<struct<
    name string, group_id string, notes string, created string, popularity int,
    series_count bigint>>"""
RELEASES_SCHEMA = f"releases array<{_RELEASE_STRUCT}>"
BULK_HEADER_SCHEMA = f"release {_RELEASE_STRUCT}"
SOURCES_SCHEMA = """sources array<struct<
    id bigint, name string, link string, url string, notes string, realtime_start string,
    realtime_end string>>"""
RELEASE_DATES_SCHEMA = (
    "release_dates array<struct<release_id bigint, release_name string, date string>>"
)


def _date_columns(*fields: str) -> list[Column]:
    return [to_day(col("entry")[name]).alias(name) for name in fields]


def _link_column() -> Column:
    return default_if_empty(col("entry.link"), col("entry.url")).alias("link")


def parse_series(responses: DataFrame) -> DataFrame:
    """Parse both series layouts: ``seriess`` with ``id``, and ``series`` with ``series_id``."""
    entries = transform(
        coalesce("body.seriess", "body.series"),
        lambda entry: entry.withField(
            "series_id", default_if_empty(entry["id"], entry["series_id"])
        ),
    )
    required_fields = (
        "series_id",
        "title",
        "frequency",
        "units",
        "seasonal_adjustment",
        "last_updated",
    )
    return require_entry_fields(
        parse_responses(responses, "series", SERIES_SCHEMA, entries), *required_fields
    )


def series_rows(parsed: DataFrame) -> DataFrame:
    """Return one typed row per entry, with lowercase short codes and ``last_updated`` in UTC."""
    return explode_accepted_entries(parsed).select(
        "response_id",
        "position",
        "entry.series_id",
        "entry.title",
        "entry.frequency",
        lower("entry.frequency_short").alias("frequency_short"),
        "entry.units",
        lower("entry.units_short").alias("units_short"),
        "entry.seasonal_adjustment",
        lower("entry.seasonal_adjustment_short").alias("seasonal_adjustment_short"),
        to_instant(col("entry.last_updated")).alias("last_updated"),
        *_date_columns(
            "observation_start", "observation_end", "realtime_start", "realtime_end"
        ),
        "entry.popularity",
        "entry.group_popularity",
        "entry.copyright_id",
        "entry.notes",
    )


def parse_categories(responses: DataFrame) -> DataFrame:
    """Parse category responses, requiring an integer ID and a name in every entry."""
    parsed = parse_responses(
        responses, "categories", CATEGORIES_SCHEMA, col("body.categories")
    )
    return require_entry_fields(parsed, "id", "name")


def category_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per category entry."""
    return explode_accepted_entries(parsed).select(
        col("entry.id").alias("category_id"),
        "entry.name",
        "entry.parent_id",
        "response_id",
        "position",
    )


def parse_tags(responses: DataFrame) -> DataFrame:
    """Parse tag responses, requiring every entry field except ``notes``."""
    parsed = parse_responses(responses, "tags", TAGS_SCHEMA, col("body.tags"))
    return require_entry_fields(
        parsed, "name", "group_id", "created", "popularity", "series_count"
    )


def tag_rows(parsed: DataFrame) -> DataFrame:
    """Return one typed row per tag entry."""
    return explode_accepted_entries(parsed).select(
        col("entry.name").alias("tag_name"),
        "entry.group_id",
        "entry.notes",
        to_instant(col("entry.created")).alias("created"),
        "entry.popularity",
        "entry.series_count",
        "response_id",
        "position",
    )


def parse_releases(responses: DataFrame) -> DataFrame:
    """Parse release lists and bulk page headers, requiring an ID and a name for every release."""

    def normalize_release_ids(releases: Column) -> Column:
        return transform(
            releases,
            lambda entry: entry.withField(
                "release_id", coalesce(entry["id"], entry["release_id"])
            ),
        )

    header = when(col("body.release").isNotNull(), array("body.release"))
    release_lists = parse_responses(
        responses,
        "releases",
        RELEASES_SCHEMA,
        normalize_release_ids(col("body.releases")),
    )
    bulk_pages = parse_responses(
        responses, "bulk", BULK_HEADER_SCHEMA, normalize_release_ids(header)
    )
    return require_entry_fields(
        release_lists.unionByName(bulk_pages), "release_id", "name"
    )


def release_rows(parsed: DataFrame) -> DataFrame:
    """Return one typed row per release entry.

    ``from_list`` is false for bulk page headers, which contain fewer fields.
    """
    return explode_accepted_entries(parsed, "kind").select(
        "entry.release_id",
        "entry.name",
        "entry.press_release",
        _link_column(),
        "entry.notes",
        *_date_columns("realtime_start", "realtime_end"),
        F.filter("entry.sources", lambda source: source["name"].isNotNull()).alias(
            "sources"
        ),
        (col("kind") == "releases").alias("from_list"),
        "response_id",
        "position",
    )


def parse_sources(responses: DataFrame) -> DataFrame:
    """Parse source responses, requiring a name in every entry; IDs are optional."""
    return require_entry_fields(
        parse_responses(responses, "sources", SOURCES_SCHEMA, col("body.sources")),
        "name",
    )


def source_rows(parsed: DataFrame) -> DataFrame:
    """Return one typed row per source entry."""
    return explode_accepted_entries(parsed).select(
        "entry.name",
        col("entry.id").alias("source_id"),
        _link_column(),
        "entry.notes",
        *_date_columns("realtime_start", "realtime_end"),
        "response_id",
        "position",
    )


def parse_release_dates(responses: DataFrame) -> DataFrame:
    """Parse release-date responses, requiring an integer release ID and a valid date per entry."""
    parsed = parse_responses(
        responses, "release_dates", RELEASE_DATES_SCHEMA, col("body.release_dates")
    )
    has_invalid_date = any_entry(lambda entry: to_day(entry["date"]).isNull())
    return reject_responses(
        require_entry_fields(parsed, "release_id"), bad_date=has_invalid_date
    )


def release_date_rows(parsed: DataFrame) -> DataFrame:
    """Return one typed row per release-date entry."""
    return explode_accepted_entries(parsed).select(
        "entry.release_id",
        to_day(col("entry.date")).alias("release_date"),
        "entry.release_name",
        "response_id",
        "position",
    )
