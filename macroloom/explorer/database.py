"""Entry point for the explorer query API."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from macroloom.explorer.archive import Archive
from macroloom.explorer.catalog import Categories, Releases, Series, Sources, Tags
from macroloom.explorer.maps import Maps
from macroloom.explorer.observations import Observations, select_observations
from macroloom.functions.core import string_array
from macroloom.operators.output_types import FIRST_ONLY
from macroloom.options import DateLike
from macroloom.sources.output import Output
from macroloom.sources.search_index import SearchIndex
from macroloom.sources.series_records import read_series_records
from macroloom.sources.tables import LandedTables

SeriesIds = str | Iterable[str] | DataFrame


class Database:
    """Query the landed tables in ``data_dir``. Methods select all entities if given no IDs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.landed = LandedTables(spark, data_dir)
        self.maps = Maps(self.landed)
        self.archive = Archive(self.landed)

    def series(self, *ids: str) -> Series:
        """Select series by ID."""
        return Series.all(self.landed).with_ids(*ids)

    def indexed_search(self, query: str, index_dir: str) -> Series:
        """Search stored series for any query word, using the inverted index in ``index_dir``."""
        output = Output(self.landed.spark, index_dir)
        stored_series = Series(self.landed, read_series_records(output))
        return stored_series.found_in(SearchIndex(output), query)

    def tags(self, *names: str) -> Tags:
        """Select tags by name."""
        return Tags.all(self.landed).with_ids(*names)

    def categories(self, *ids: int) -> Categories:
        """Select categories by ID."""
        return Categories.all(self.landed).with_ids(*ids)

    def releases(self, *ids: int) -> Releases:
        """Select releases by ID."""
        return Releases.all(self.landed).with_ids(*ids)

    def sources(self, *ids: int) -> Sources:
        """Select sources by ID."""
        return Sources.all(self.landed).with_ids(*ids)

    def observations(self, series: SeriesIds, **options: Any) -> Observations:
        """Return observations for a series ID, an iterable of IDs or a DataFrame of IDs.

        The series need not be in the catalog. See ``select_observations`` for the options.
        """
        if not isinstance(series, DataFrame):
            ids = string_array([series] if isinstance(series, str) else series)
            series = self.landed.spark.range(1).select(explode(ids).alias("series_id"))
        return select_observations(self.landed, series, **options)

    def first_releases(self, series: SeriesIds, **options: Any) -> Observations:
        """Return observations as they were first published."""
        return self.observations(series, output_type=FIRST_ONLY, **options)

    def as_of(
        self, series: SeriesIds, as_of_date: DateLike, **options: Any
    ) -> Observations:
        """Return point-in-time observations as of the given date."""
        return self.observations(series, vintage_dates=as_of_date, **options)
