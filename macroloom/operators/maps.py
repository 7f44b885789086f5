"""Deduplicate regional entries, summarize their groups and join them to map shapes.

An *entry* is the value of one region in one series group on one date, and a *cross-section* is all
entries of a group and date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by, struct

from macroloom.functions.parsing import to_number
from macroloom.operators.winners import latest_per_key

# Region types that have maps.
REGION_TYPES = (
    "bea",
    "msa",
    "frb",
    "necta",
    "state",
    "country",
    "county",
    "censusregion",
    "censusdivision",
)

GROUP_KEY = ["series_group", "region_type"]
CROSS_SECTION_KEY = [*GROUP_KEY, "obs_date"]
ENTRY_KEY = [*CROSS_SECTION_KEY, "region_name"]
_DESCRIPTION_COLUMNS = ("title", "season", "units", "frequency")


def get_latest_regional_entries(
    regional_values: DataFrame, *extra_cols: str, key: Sequence[str] = ENTRY_KEY
) -> DataFrame:
    """Return the latest record for each entry, with its numeric ``value`` and ``extra_cols``."""
    parsed = regional_values.withColumn("value", to_number(col("value")))
    latest_values = (
        max_by(name, "row_id").alias(name) for name in ("value", *extra_cols)
    )
    return parsed.groupBy(*key).agg(*latest_values)


def aggregate_memberships(regional_values: DataFrame) -> DataFrame:
    """Return the latest ``row_id`` and the date range for each series, group and description.

    A hash aggregation collapses each series' dates first, so the sort needed to select the latest
    description runs on far fewer rows.
    """
    return regional_values.groupBy("series_id", *GROUP_KEY, *_DESCRIPTION_COLUMNS).agg(
        F.max("row_id").alias("row_id"),
        F.min("obs_date").alias("min_date"),
        F.max("obs_date").alias("max_date"),
    )


def get_latest_series_groups(df: DataFrame) -> DataFrame:
    """Return the latest group of each regional series, given regional values or memberships."""
    series_rows = df.where(col("series_id").isNotNull())
    latest_per_group = series_rows.groupBy("series_id", *GROUP_KEY).agg(
        F.max("row_id").alias("row_id")
    )
    return latest_per_key(latest_per_group, ["series_id"], ["row_id"]).drop("row_id")


def summarize_groups(memberships: DataFrame) -> DataFrame:
    """Aggregate memberships into each group's latest description, date range and series count."""
    summary = memberships.groupBy(GROUP_KEY).agg(
        max_by(struct(*_DESCRIPTION_COLUMNS), "row_id").alias("description"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        count_distinct("series_id").alias("member_count"),
    )
    return summary.select(
        *GROUP_KEY, "description.*", "min_date", "max_date", "member_count"
    )


def join_values_to_shapes(
    maps: DataFrame, values: DataFrame, shapes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join each map to all shapes of its ``region_type``, then left join values by region name.

    ``maps`` has one row per ``key``, and ``values`` at most one per ``key`` and ``region_name``.
    Unmatched shapes are kept with null values; unmatched values are dropped.
    """
    map_shapes = maps.join(
        shapes.select("region_type", "shape_id", "name"), "region_type"
    )
    return map_shapes.join(
        values.withColumnRenamed("region_name", "name"), [*key, "name"], "left"
    )


def with_geometry(map_rows: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add the geometry and properties columns. Call last to keep them out of earlier shuffles."""
    geometries = shapes.select("shape_id", "geometry_json", "properties_json")
    return map_rows.join(geometries, "shape_id").select(
        *map_rows.columns, *geometries.columns[1:]
    )
