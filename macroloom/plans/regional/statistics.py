"""Regional rankings and spatial statistics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, when

from macroloom.functions.units import log_change
from macroloom.operators import spatial
from macroloom.operators.joins import lookup_join
from macroloom.operators.maps import (
    CROSS_SECTION_KEY,
    ENTRY_KEY,
    GROUP_KEY,
    get_latest_regional_entries,
)
from macroloom.operators.ranking import rank_rows
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import LandedTables


def regional_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by descending value per cross-section, with the change from the previous date.

    Tied regions share a rank. A region must have a non-null value but needs no matching shape.
    """
    entries = _get_numeric_entries_with_previous_date(LandedTables(spark, data_dir))
    ranked = rank_rows(
        entries, CROSS_SECTION_KEY, -col("value"), tie_break="region_name"
    )
    return ranked.select(
        *ENTRY_KEY,
        "value",
        col("rank").cast("int").alias("value_rank"),
        col("group_size").cast("int").alias("region_count"),
        (_value_on_previous_date("rank") - col("rank"))
        .cast("int")
        .alias("places_gained"),
    )


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Moran's I per cross-section: near 1 if neighbours are similar, near 0 if unrelated.

    Two shapes are neighbours if their polygons share a vertex (queen contiguity).
    """
    landed = LandedTables(spark, data_dir)
    polygons = materialize(spatial.parse_polygons(landed["region_shapes"]))
    units = spatial.build_spatial_units(
        get_latest_regional_entries(landed["regional_values"]), polygons
    )
    return spatial.morans_i(units, spatial.find_adjacent_shapes(polygons))


def spatial_lag_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a spatial lag model per series group to estimate growth spillover from neighbours.

    Growth is the log change between consecutive cross-sections. ``rho`` is the spatial lag
    coefficient after controlling for date fixed effects. It is null when not identifiable, for
    example when all regions are mutually adjacent. The fits are written to ``spatial_lag_fits``.
    """
    landed = LandedTables(spark, data_dir)
    polygons = materialize(spatial.parse_polygons(landed["region_shapes"]))
    growth = _get_numeric_entries_with_previous_date(landed).withColumn(
        "value", log_change(col("value"), _value_on_previous_date("value"))
    )
    fits = spatial.fit_spatial_lag(
        spatial.build_spatial_units(growth, polygons),
        materialize(spatial.find_adjacent_shapes(polygons)),
    )
    return Output(spark, output_dir).table("spatial_lag_fits").replace(fits).read()


def _get_numeric_entries_with_previous_date(landed: LandedTables) -> DataFrame:
    """Return non-null entries with ``previous_date``, the group's prior date with any value."""
    entries = materialize(
        get_latest_regional_entries(landed["regional_values"]).dropna(subset="value")
    )
    previous_date = lag("obs_date").over(
        Window.partitionBy(GROUP_KEY).orderBy("obs_date")
    )
    dates = (
        entries.select(CROSS_SECTION_KEY)
        .distinct()
        .withColumn("previous_date", previous_date)
    )
    return lookup_join(entries, dates, CROSS_SECTION_KEY, spread_by="region_name")


def _value_on_previous_date(column: str) -> Column:
    """Return the region's ``column`` on its group's previous date, or null if it had no entry."""
    region_window = Window.partitionBy(*GROUP_KEY, "region_name").orderBy("obs_date")
    return when(
        lag("obs_date").over(region_window) == col("previous_date"),
        lag(column).over(region_window),
    )
