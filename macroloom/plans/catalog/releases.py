"""Reports on releases, their tables and their sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, zeroifnull

from macroloom.operators.catalog import (
    popularity_key,
    explode_release_sources,
    build_release_calendar,
    normalize_catalog,
)
from macroloom.operators.hierarchy import CYCLE
from macroloom.operators.joins import lookup_join
from macroloom.operators.ranking import number_rows, page_number
from macroloom.operators.release_tables import (
    ELEMENT_TREE_KEYS,
    resolve_element_ancestry,
    label_elements,
)
from macroloom.operators.rollups import compute_subtree_totals
from macroloom.operators.tags import filter_by_tags
from macroloom.operators.vintages import get_current_rows
from macroloom.operators.winners import latest_per_key
from macroloom.options import DateLike, Terms, parse_count, parse_date, parse_terms
from macroloom.sources.output import Output
from macroloom.sources.tables import LandedTables


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scheduled release dates with the amount of data actually published on each."""
    landed = LandedTables(spark, data_dir)
    return build_release_calendar(
        landed["releases"], landed["series_catalog"], landed["observations"]
    )


def release_series_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    seasonal_adjustment: str = "Not Seasonally Adjusted",
    excluded_tags: Terms = "retired;provisional",
    page_size: int = 1000,
) -> DataFrame:
    """Paginate each release's series by ID. Defaults to unadjusted, maintained series."""
    parse_count(page_size, "page_size")
    landed = LandedTables(spark, data_dir)
    filtered_catalog = landed["series_catalog"].where(
        col("seasonal_adjustment") == seasonal_adjustment
    )
    series = (
        filter_by_tags(
            filtered_catalog, landed["series_tags"], [], parse_terms(excluded_tags)
        )
        .join(landed["releases"].select("release_id", "name"), "release_id")
        .select("series_id", "release_id", col("name").alias("release_name"), "title")
    )
    numbered = number_rows(series, ["release_id"], ["series_id"]).drop("group_size")
    return numbered.withColumn("page_no", page_number(col("position"), page_size))


def release_table_values(
    spark: SparkSession, data_dir: str, *, observation_date: DateLike = "2024-01-01"
) -> DataFrame:
    """Return each release table as a tree, joined to the current values for ``observation_date``.

    An element whose parent is missing is treated as a root. Elements in a cycle and their
    descendants cannot form a tree and are excluded.
    """
    obs_date = parse_date(observation_date, "observation_date")
    landed = LandedTables(spark, data_dir)
    acyclic_elements = resolve_element_ancestry(landed["release_elements"]).where(
        col("walk_end") != CYCLE
    )
    path_elements = acyclic_elements.select(explode("path.id").alias("element_id"))
    subtree_sizes = path_elements.groupBy("element_id").count()
    observations_on_date = landed["observations"].where(col("obs_date") == obs_date)
    values = get_current_rows(observations_on_date).select("series_id", "value")
    return (
        lookup_join(acyclic_elements, values, ["series_id"], "element_id", "left")
        .join(subtree_sizes, "element_id")
        .select(
            "element_id",
            "release_id",
            col("path")[0]["id"].alias("top_id"),
            col("path.id").alias("path_ids"),
            (col("count") - 1).alias("descendant_count"),
            "name",
            "series_id",
            "value",
        )
    )


def release_table_outlines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every release table in full, in display order, to ``release_table_outlines``.

    ``position`` numbers a table's lines from its root, and a line's subtree spans ``position`` to
    ``last_position``. Any subtree, at any depth, is therefore one range of the sorted files.
    Roots and cycles are handled as in ``release_table_values``.
    """
    labelled = label_elements(LandedTables(spark, data_dir)["release_elements"])
    roots = labelled.where("depth = 1 AND NOT on_cycle")
    root_offsets = roots.select("top_id", (col("position") - 1).alias("before"))
    relative_positions = (
        (col(name) - col("before")).alias(name)
        for name in ("position", "last_position")
    )
    lines = lookup_join(
        labelled, root_offsets, ["top_id"], spread_by="element_id"
    ).select(
        "release_id",
        "element_id",
        "top_id",
        *relative_positions,
        "depth",
        "name",
        "series_id",
    )
    table = Output(spark, output_dir).table("release_table_outlines")
    return table.replace(lines.orderBy("release_id", "top_id", "position")).read()


def release_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each release table line with all of its descendants.

    A series on several lines is counted once. Among series in the catalog, ``top_series_id`` is the
    most popular and ``last_updated`` is the latest update. ``common_start`` to ``common_end`` is
    the intersection of their declared date ranges, for which the section can be shown in full.
    """
    landed = LandedTables(spark, data_dir)
    labelled = label_elements(landed["release_elements"])
    series_metadata = normalize_catalog(landed["series_catalog"]).select(
        "series_id",
        popularity_key().alias("top"),
        col("observation_start").alias("common_start"),
        col("observation_end").alias("common_end"),
        "last_updated",
    )
    lines = labelled.select("release_id", "element_id", "series_id").dropna()
    element_series = lookup_join(
        lines, series_metadata, ["series_id"], "element_id", "left"
    )
    date_aggs = {"common_start": F.max, "common_end": F.min, "last_updated": F.max}
    return compute_subtree_totals(
        labelled, element_series, *ELEMENT_TREE_KEYS, folds={"top": F.min, **date_aggs}
    ).select(
        "release_id",
        "element_id",
        col("node_count").alias("line_count"),
        col("subtree_series").alias("series_count"),
        col("top.series_id").alias("top_series_id"),
        *date_aggs,
    )


def source_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the releases published by each source, with the series count for each pair."""
    landed = LandedTables(spark, data_dir)
    key_cols = ["source_id", "release_id"]
    first_entries = latest_per_key(
        explode_release_sources(landed["releases"]), key_cols, [-col("place")]
    )
    series_counts = landed["series_catalog"].groupBy("release_id").count()
    return (
        number_rows(first_entries, ["source_id"], ["release_id"])
        .join(series_counts, "release_id", "left")
        .select(
            *key_cols,
            col("name").alias("source_name"),
            col("link").alias("source_link"),
            "release_name",
            zeroifnull("count").alias("series_count"),
            col("position").cast("int"),
        )
    )
