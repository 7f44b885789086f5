"""Reporting and search jobs for the series catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
)

from macroloom.functions.clock import clock_text, day_text
from macroloom.operators.catalog import FILTER_VARIABLES, sources, normalize_catalog
from macroloom.operators.maps import get_latest_series_groups
from macroloom.operators.ranking import top_n_per_group
from macroloom.operators.search import search_rank_order, find_text_hits
from macroloom.operators.tags import filter_by_tags
from macroloom.operators.vintages import clip_to_period
from macroloom.options import (
    DateLike,
    Terms,
    parse_choice,
    parse_time_of_day,
    parse_count,
    parse_period,
    parse_terms,
)
from macroloom.sources.output import Output
from macroloom.sources.tables import LandedTables


def series_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``series_profiles``: each series with release, sources, categories, tags and map group.

    Arrays are sorted and deduplicated, and empty rather than null.
    """
    landed = LandedTables(spark, data_dir)
    releases = landed["releases"].select(
        "release_id",
        col("name").alias("release_name"),
        array_distinct(array_compact("sources.name")).alias("source_names"),
    )
    categories = (
        landed["series_categories"]
        .join(landed["categories"], "category_id", "semi")
        .groupBy("series_id")
        .agg(collect_set("category_id").alias("category_ids"))
    )
    tags = (
        landed["series_tags"]
        .groupBy("series_id")
        .agg(collect_set("tag_name").alias("tag_names"))
    )
    array_cols = ("source_names", "category_ids", "tag_names")
    profiles = (
        landed["series_catalog"]
        .join(releases, "release_id", "left")
        .join(categories, "series_id", "left")
        .join(tags, "series_id", "left")
        .join(get_latest_series_groups(landed["regional_values"]), "series_id", "left")
        .select(
            "series_id",
            "release_id",
            "release_name",
            *(sort_array(coalesce(name, array())).alias(name) for name in array_cols),
            "series_group",
        )
    )
    return Output(spark, output_dir).table("series_profiles").replace(profiles).read()


def catalog_in_period(
    spark: SparkSession,
    data_dir: str,
    *,
    realtime_start: DateLike = "2021-01-01",
    realtime_end: DateLike = "2022-12-31",
) -> DataFrame:
    """Return series, releases and sources valid in a real-time period, with dates clipped to it."""
    start, end = parse_period(realtime_start, realtime_end, "real-time period")
    landed = LandedTables(spark, data_dir)

    def build_entity_columns(entity: str, name_col: str) -> list[Column | str]:
        entity_id = col(f"{entity}_id").cast("string").alias("entity_id")
        entity_type = lit(entity).alias("entity")
        return [
            entity_type,
            entity_id,
            col(name_col).alias("name"),
            "realtime_start",
            "realtime_end",
        ]

    entries = (
        landed["series_catalog"]
        .select(build_entity_columns("series", "title"))
        .unionByName(landed["releases"].select(build_entity_columns("release", "name")))
        .unionByName(
            sources(landed["releases"]).select(build_entity_columns("source", "name"))
        )
    )
    return clip_to_period(entries, start, end)


def recent_series_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    start_time: str = "13:00",
    end_time: str = "20:30",
    count: int = 1000,
) -> DataFrame:
    """Return the most recently updated series whose update falls in a UTC time-of-day window."""
    window_start = parse_time_of_day(start_time, "start_time")
    window_end = parse_time_of_day(end_time, "end_time")
    last_updated = col("last_updated")
    catalog = normalize_catalog(LandedTables(spark, data_dir)["series_catalog"])
    series_in_window = catalog.where(
        clock_text(last_updated).between(window_start, window_end)
    )
    return top_n_per_group(
        series_in_window,
        [],
        [last_updated.desc(), "series_id"],
        parse_count(count, "count"),
    ).select(
        "series_id",
        "position",
        "title",
        "last_updated",
        day_text(last_updated).alias("update_day"),
        clock_text(last_updated).alias("update_time"),
    )


def search_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "timber price index",
    filter_variable: str = "frequency",
    filter_value: str = "Monthly",
    wanted_tags: Terms = "nsa",
    excluded_tags: Terms = "retired",
    count: int = 1000,
) -> DataFrame:
    """Return the top-ranked text search hits, filtered by an attribute and by tags."""
    filter_col = col(parse_choice(filter_variable, FILTER_VARIABLES, "filter_variable"))
    landed = LandedTables(spark, data_dir)
    hits = find_text_hits(
        landed["series_catalog"].where(filter_col == filter_value), text
    )
    hits = filter_by_tags(
        hits,
        landed["series_tags"],
        parse_terms(wanted_tags),
        parse_terms(excluded_tags),
    )
    top_hits = top_n_per_group(
        hits, [], search_rank_order(), parse_count(count, "count")
    )
    return top_hits.select(
        "series_id", "position", "matched_words", "title", "popularity"
    )
