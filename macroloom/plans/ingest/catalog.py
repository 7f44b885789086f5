"""Catalogue loaders: series, categories, tags, releases, sources and release tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
)

from macroloom.sources.loading import (
    load_new_entries,
    merge_new_entries,
    with_null_fetch_order,
    screened,
)
from macroloom.sources.merging import KeepLatest
from macroloom.sources.output import Output
from macroloom.sources.payloads import catalog as payloads
from macroloom.sources.payloads.envelope import FETCH_ORDER
from macroloom.sources.payloads.release_tables import element_rows, parse_release_tables
from macroloom.sources.series_records import merge_series_records
from macroloom.sources.tables import LandedTables

# Responses omit related categories, so preserve the existing related_ids on upsert.
_KEEP_LATEST_CATEGORY = KeepLatest(
    ["category_id"], FETCH_ORDER, greatest=["related_ids"]
)


def load_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse series records from lookup, search and update responses into ``fetched_series``.

    Each entry produces one row and retains its position. The entire response is quarantined if
    any entry is missing its id, title, frequency, units, seasonal adjustment or update time.
    """
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    records = load_new_entries(
        responses, payloads.parse_series, payloads.series_rows, output, "fetched_series"
    )
    return records.drop("copyright_id")


def upsert_series_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched records into ``series_catalog``, keeping the latest record per series.

    The table is initialized from the landed catalogue. Records are compared by ``last_updated``
    rather than fetch time, so a stale response never overwrites newer data and the result is
    independent of run order. ``merge_action`` is relative to the landed catalogue.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    merged = merge_series_records(
        landed["series_catalog"], landed["api_responses"], output
    )
    action = (
        when(~col("was_listed"), "inserted")
        .when(col("response_id").isNull(), "kept")
        .otherwise("updated")
    )
    return merged.select(
        "series_id",
        "title",
        "frequency_short",
        "popularity",
        "observation_end",
        "last_updated",
        "release_id",
        action.alias("merge_action"),
    )


def load_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched categories into ``categories``, which is initialized from the landed table.

    The latest fetched entry overwrites the name and parent, even if its parent is null.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    table = output.table("categories", _KEEP_LATEST_CATEGORY)
    if not table.exists():
        table.replace(with_null_fetch_order(landed["categories"]))

    def extract_categories(parsed: DataFrame) -> DataFrame:
        null_related_ids = lit(None).cast("array<bigint>")
        return payloads.category_rows(parsed).withColumn(
            "related_ids", null_related_ids
        )

    responses = landed["api_responses"]
    return merge_new_entries(
        responses,
        payloads.parse_categories,
        extract_categories,
        output,
        "categories",
        _KEEP_LATEST_CATEGORY,
    ).drop("related_ids", "position")


def load_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest fetched record for each tag into ``tags``."""
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    merge_strategy = KeepLatest(["tag_name"], FETCH_ORDER)
    return merge_new_entries(
        responses,
        payloads.parse_tags,
        payloads.tag_rows,
        output,
        "tags",
        merge_strategy,
    ).drop("position")


def load_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest fetched record per publisher into ``sources``, keyed by name, not id."""
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    merge_strategy = KeepLatest(["name"], FETCH_ORDER)
    return merge_new_entries(
        responses,
        payloads.parse_sources,
        payloads.source_rows,
        output,
        "sources",
        merge_strategy,
    ).drop("position")


def load_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build ``releases`` and ``release_sources`` from release lists and bulk page headers.

    Headers have fewer fields than list entries, so they are only a fallback for unlisted releases.
    """
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    merge_strategy = KeepLatest(["release_id"], ["from_list", *FETCH_ORDER])
    releases = merge_new_entries(
        responses,
        payloads.parse_releases,
        payloads.release_rows,
        output,
        "releases",
        merge_strategy,
    )
    release_sources = releases.select("release_id", inline(array_distinct("sources")))
    output.table("release_sources").replace(
        release_sources.toDF("release_id", "source_name", "source_url")
    )
    return releases.select(
        "release_id",
        "name",
        "press_release",
        "link",
        "notes",
        "realtime_start",
        "realtime_end",
        when(size("sources") > 0, col("sources.name")).alias("source_names"),
        "response_id",
    )


def load_release_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the publication calendar ``release_dates`` from all release-date responses.

    Single-release responses omit the release name, so each date uses its latest non-null name.
    """
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    name_fetch_order = when(col("release_name").isNotNull(), struct(*FETCH_ORDER))
    with screened(
        payloads.parse_release_dates(responses), output, "release_dates"
    ) as parsed:
        calendar = (
            payloads.release_date_rows(parsed)
            .groupBy("release_id", "release_date")
            .agg(
                max_by("release_name", name_fetch_order).alias("release_name"),
                count_distinct("response_id").alias("response_count"),
            )
        )
        return output.table("release_dates").replace(calendar).read()


def load_release_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten release tables of any depth into parent-child rows in ``release_elements``."""
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    return load_new_entries(
        responses, parse_release_tables, element_rows, output, "release_elements"
    )
