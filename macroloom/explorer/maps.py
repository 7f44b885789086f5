"""Ad hoc queries for regional maps with GeoJSON geometry."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from macroloom.explorer.observations import build_conversion_columns
from macroloom.operators import maps
from macroloom.operators.maps import CROSS_SECTION_KEY, GROUP_KEY
from macroloom.operators.timeseries import convert
from macroloom.options import DateLike, parse_choice, parse_date, parse_period
from macroloom.sources.tables import LandedTables


@dataclass(frozen=True)
class Maps:
    """Query interface for the regional tables."""

    landed: LandedTables

    def shapes(self, region_type: str) -> DataFrame:
        """Return the boundary shapes for a region type."""
        parse_choice(region_type, maps.REGION_TYPES, "region_type")
        return self.landed["region_shapes"].where(col("region_type") == region_type)

    def group_of(self, series_id: str) -> DataFrame:
        """Return the metadata and date range of a regional series' group."""
        values_df = self.landed["regional_values"]
        group_df = maps.get_latest_series_groups(
            values_df.where(col("series_id") == series_id)
        )
        return maps.summarize_groups(maps.aggregate_memberships(values_df)).join(
            group_df, GROUP_KEY, "semi"
        )

    def of_series(
        self,
        series_id: str,
        date: DateLike | None = None,
        start_date: DateLike | None = None,
    ) -> DataFrame:
        """Return maps of a series' group from ``start_date`` to ``date``, by default the latest."""
        end = col("max_date") if date is None else lit(parse_date(date, "date"))
        start = end if start_date is None else lit(parse_date(start_date, "start_date"))
        group_df = self.group_of(series_id).select(*GROUP_KEY, "max_date")
        values_df = self.landed["regional_values"].join(group_df, GROUP_KEY)
        in_range_df = values_df.where(col("obs_date").between(start, end))
        return self._drawn(maps.get_latest_regional_entries(in_range_df, "series_id"))

    def of_group(
        self,
        series_group: str,
        region_type: str,
        date: DateLike,
        season: str,
        units: str,
        frequency: str,
        *,
        start_date: DateLike | None = None,
        transformation: str = "lin",
        aggregation_method: str = "avg",
    ) -> DataFrame:
        """Return a group's maps from ``start_date`` to ``date``, resampled and transformed."""
        start, end = parse_period(start_date or date, date, "date range")
        option_columns = build_conversion_columns(
            frequency.lower(), aggregation_method, transformation
        )
        filters = zip(
            (*GROUP_KEY, "season", "units"), (series_group, region_type, season, units)
        )
        values_df = self.landed["regional_values"]
        for name, value in filters:
            values_df = values_df.where(col(name) == value)
        entries_df = maps.get_latest_regional_entries(values_df).withColumns(
            option_columns
        )
        converted_df = convert(
            entries_df.withColumn("own_frequency", col("frequency")),
            [*GROUP_KEY, "region_name"],
        )
        return self._drawn(converted_df.where(col("obs_date").between(start, end)))

    def _drawn(self, entries_df: DataFrame) -> DataFrame:
        shapes_df = self.landed["region_shapes"]
        cross_sections_df = entries_df.select(CROSS_SECTION_KEY).distinct()
        return maps.with_geometry(
            maps.join_values_to_shapes(
                cross_sections_df, entries_df, shapes_df, CROSS_SECTION_KEY
            ),
            shapes_df,
        )
