"""Series group maps. Each map includes every shape of its region type, joined on exact name."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, try_divide, year

from macroloom.functions.units import percent_change
from macroloom.operators.joins import lookup_join
from macroloom.operators.maps import (
    CROSS_SECTION_KEY,
    GROUP_KEY,
    join_values_to_shapes,
    summarize_groups,
    get_latest_series_groups,
    aggregate_memberships,
    get_latest_regional_entries,
    with_geometry,
)
from macroloom.operators.timeseries import resample
from macroloom.options import DateLike, parse_period
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import LandedTables


def series_group_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regional series with its group and the group's latest metadata and dates."""
    memberships = materialize(
        aggregate_memberships(LandedTables(spark, data_dir)["regional_values"])
    )
    groups = summarize_groups(memberships)
    enriched = lookup_join(
        get_latest_series_groups(memberships), groups, GROUP_KEY, spread_by="series_id"
    )
    return enriched.select("series_id", *groups.columns)


def latest_regional_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the latest map for each group and write it with its geometry to ``latest_maps``.

    ``shade`` is the value min-max scaled to [0, 1] within the map. Regions missing on the latest
    date stay null; earlier values are not forward-filled.
    """
    landed = LandedTables(spark, data_dir)
    regional_values = landed["regional_values"]
    shapes = landed["region_shapes"]
    latest_dates = materialize(
        regional_values.groupBy(GROUP_KEY).agg(F.max("obs_date").alias("obs_date"))
    )
    latest_values = lookup_join(
        regional_values, latest_dates, CROSS_SECTION_KEY, spread_by="row_id"
    )
    entries = get_latest_regional_entries(latest_values, "series_id")
    # Each window partition has one row per shape, regardless of the number of input entries.
    map_window = Window.partitionBy(GROUP_KEY)
    min_value = F.min("value").over(map_window)
    max_value = F.max("value").over(map_window)
    maps = join_values_to_shapes(
        latest_dates, entries, shapes, CROSS_SECTION_KEY
    ).select(
        "series_group",
        "shape_id",
        "obs_date",
        "name",
        "series_id",
        "value",
        try_divide(col("value") - min_value, max_value - min_value).alias("shade"),
    )
    table = Output(spark, output_dir).table("latest_maps")
    return table.replace(with_geometry(maps, shapes)).read().select(maps.columns)


def regional_range_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2021-01-01",
    end: DateLike = "2024-06-30",
    season: str = "NSA",
) -> DataFrame:
    """Return the maps for a date range as a long-format panel, without filling across dates."""
    start_date, end_date = parse_period(start, end, "date range")
    landed = LandedTables(spark, data_dir)
    in_range = landed["regional_values"].where(
        col("obs_date").between(start_date, end_date)
    )
    entries = materialize(
        get_latest_regional_entries(in_range, "series_id", "season").where(
            col("season") == season
        )
    )
    maps = entries.select(CROSS_SECTION_KEY).distinct()
    return join_values_to_shapes(
        maps, entries, landed["region_shapes"], CROSS_SECTION_KEY
    ).select(
        "series_group",
        "obs_date",
        "shape_id",
        col("season").isNotNull().alias("matched"),
        "series_id",
        "value",
    )


def regional_growth_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a map per group and year with regional annual means and year-over-year growth."""
    landed = LandedTables(spark, data_dir)
    regional_values = landed["regional_values"]
    region_key = [*GROUP_KEY, "region_name"]
    prior_year_window = (
        Window.partitionBy(region_key).orderBy(year("period_date")).rangeBetween(-1, -1)
    )
    prior_year_avg = F.max("avg_value").over(prior_year_window)
    annual = resample(
        get_latest_regional_entries(regional_values), region_key, ["a"]
    ).select(
        *region_key,
        col("period_date").alias("year_start"),
        col("avg_value").alias("annual_value"),
        percent_change(col("avg_value"), prior_year_avg).alias("pct_change"),
    )
    maps = regional_values.select(
        *GROUP_KEY, trunc("obs_date", "year").alias("year_start")
    ).distinct()
    joined = join_values_to_shapes(maps, annual, landed["region_shapes"], maps.columns)
    return joined.select(
        "series_group", "year_start", "shape_id", "annual_value", "pct_change"
    )
