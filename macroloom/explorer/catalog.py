"""Selections of series, tags, categories, releases and sources, and their relationships."""

from __future__ import annotations

from dataclasses import replace
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, array_contains, col, lit, struct

from macroloom.explorer.observations import Observations, select_observations
from macroloom.explorer.selection import DatedSelection, Selection
from macroloom.functions.clock import clock_text
from macroloom.functions.text import matches_wildcard, contains_all_terms, words
from macroloom.operators import catalog
from macroloom.operators.categories import category_relations, category_subtrees
from macroloom.operators.paging import encode_cursor, filter_from_cursor
from macroloom.operators.release_tables import resolve_element_ancestry
from macroloom.operators.search import find_text_hits
from macroloom.operators.tags import filter_by_tags, build_tag_directory
from macroloom.operators.vintages import get_current_rows, get_vintage_dates
from macroloom.options import (
    DateLike,
    Terms,
    parse_choice,
    parse_time_of_day,
    parse_date,
    parse_terms,
)
from macroloom.sources.search_index import SearchIndex
from macroloom.sources.tables import LandedTables


class Series(DatedSelection):
    """Series catalog records."""

    KEY = ("series_id",)

    @classmethod
    def all(cls, landed: LandedTables) -> Self:
        """Select all series in the catalog."""
        return cls(landed, catalog.normalize_catalog(landed["series_catalog"]))

    def having(self, variable: str, value: str) -> Self:
        """Filter by frequency, units or seasonal adjustment."""
        return self.where(
            col(parse_choice(variable, catalog.FILTER_VARIABLES, "variable")) == value
        )

    def tagged(self, required: Terms = (), excluded: Terms = ()) -> Self:
        """Filter to series that have all required tags and none of the excluded tags."""
        tags_df = self.landed["series_tags"]
        return replace(
            self,
            rows=filter_by_tags(
                self.rows, tags_df, parse_terms(required), parse_terms(excluded)
            ),
        )

    def search(self, query: str) -> Self:
        """Search titles for any query word. Sort by ``search_rank`` for the best matches first."""
        return self._ranked(find_text_hits(self.rows, query))

    def found_in(self, index: SearchIndex, query: str) -> Self:
        """Search titles, units, notes and tags, reading only the query words' index postings."""
        return self._ranked(self.rows.join(index.hits(query), "series_id"))

    def _ranked(self, hits_df: DataFrame) -> Self:
        rank = struct(
            (-col("matched_words")).alias("words"),
            catalog.popularity_key().alias("place"),
        )
        return replace(self, rows=hits_df.withColumn("search_rank", rank))

    def matching(self, pattern: str) -> Self:
        """Filter by a case-insensitive series ID pattern, where ``*`` matches any text."""
        return self.where(matches_wildcard(col("series_id"), lit(pattern)))

    def updated_between(
        self, start_time: str = "00:00", end_time: str = "23:59"
    ) -> Self:
        """Filter to series last updated within a UTC time-of-day range."""
        time_range = parse_time_of_day(start_time, "start_time"), parse_time_of_day(
            end_time, "end_time"
        )
        return self.where(clock_text(col("last_updated")).between(*time_range))

    def tags(self) -> Tags:
        """Return the tags of the selected series, with counts computed over these series only."""
        series_tags_df = self.landed["series_tags"].join(
            self._keys(), "series_id", "semi"
        )
        return Tags(self.landed, build_tag_directory(series_tags_df))

    def related_tags(self, required: Terms, excluded: Terms = ()) -> Tags:
        """Return the co-occurring tags of the series that match a tag filter."""
        required = parse_terms(required)
        return (
            self.tagged(required, excluded)
            .tags()
            .where(~col("tag_name").isin(required))
        )

    def categories(self) -> Categories:
        """Return the categories that directly contain the selected series."""
        memberships_df = self.landed["series_categories"].join(
            self._keys(), "series_id"
        )
        return Categories.all(self.landed).among(memberships_df.select("category_id"))

    def releases(self) -> Releases:
        """Return the releases that contain the selected series."""
        return Releases.all(self.landed).among(self.rows.select("release_id"))

    def observations(self, **options: Any) -> Observations:
        """Return the observations of the selected series. See ``select_observations`` options."""
        return select_observations(self.landed, self._keys(), **options)

    def vintage_dates(self) -> VintageDates:
        """Return the dates on which the selected series were published or revised."""
        vintage_dates_df = get_vintage_dates(self.landed["observations"])
        return VintageDates(self.landed, vintage_dates_df).among(self._keys())


class VintageDates(Selection):
    """Dates on which series were published or revised."""

    KEY = ("vintage_date", "series_id")


class Tags(Selection):
    """Tags with their group, series count, popularity and creation time."""

    KEY = ("series_count", "tag_name")

    @classmethod
    def all(cls, landed: LandedTables) -> Self:
        """Select all tags assigned to at least one series."""
        return cls(landed, build_tag_directory(landed["series_tags"]))

    def in_group(self, group_id: str) -> Self:
        """Filter by tag group."""
        return self.where(col("group_id") == group_id)

    def search(self, query: str) -> Self:
        """Filter to tags whose name or notes contain every query word."""
        is_match = contains_all_terms(words(lit(query)), col("tag_name"), col("notes"))
        return self.among(self.landed["series_tags"].where(is_match).select("tag_name"))

    def series(self) -> Series:
        """Return the series that have any of the selected tags."""
        tagged_df = self.landed["series_tags"].join(
            self.rows.select("tag_name"), "tag_name"
        )
        return Series.all(self.landed).among(tagged_df.select("series_id"))


class Categories(Selection):
    """Nodes of the category tree."""

    KEY = ("category_id",)

    @classmethod
    def all(cls, landed: LandedTables) -> Self:
        """Select all categories."""
        return cls(landed, landed["categories"])

    def children(self) -> Self:
        """Return the direct children of the selected categories."""
        return self._linked("child")

    def related(self) -> Self:
        """Return the categories cross-referenced by the selected categories."""
        return self._linked("related")

    def subtree(self) -> Self:
        """Return the selected categories and all their descendants."""
        subtrees_df = category_subtrees(self.landed["categories"], self._keys())
        return self.all(self.landed).among(subtrees_df.select("category_id"))

    def series(self) -> Series:
        """Return the series assigned directly to the selected categories."""
        memberships_df = self.landed["series_categories"].join(
            self._keys(), "category_id"
        )
        return Series.all(self.landed).among(memberships_df.select("series_id"))

    def _linked(self, relation: str) -> Self:
        links_df = category_relations(self.landed["categories"]).where(
            col("relation") == relation
        )
        linked_ids_df = links_df.join(self._keys(), "category_id").select("linked_id")
        return self.all(self.landed).among(linked_ids_df.toDF("category_id"))


class Releases(DatedSelection):
    """Data releases in which series are published."""

    KEY = ("release_id",)

    @classmethod
    def all(cls, landed: LandedTables) -> Self:
        """Select all releases."""
        return cls(landed, landed["releases"].drop("sources", "release_dates"))

    def series(self) -> Series:
        """Return the series in the selected releases."""
        return Series.all(self.landed).among(self._keys())

    def sources(self) -> Sources:
        """Return the sources that publish the selected releases."""
        links_df = catalog.explode_release_sources(self.landed["releases"]).join(
            self._keys(), "release_id"
        )
        return Sources.all(self.landed).among(links_df.select("source_id"))

    def dates(self, include_without_data: bool = False) -> ReleaseDates:
        """Return the scheduled release dates, by default only those with published data."""
        landed = self.landed
        calendar_df = catalog.build_release_calendar(
            landed["releases"], landed["series_catalog"], landed["observations"]
        )
        dates = ReleaseDates(landed, calendar_df).among(self._keys())
        return dates if include_without_data else dates.where("has_data")

    def tables(
        self, element_id: int | None = None, observation_date: DateLike | None = None
    ) -> TableLines:
        """Return the release table lines, optionally only the descendants of ``element_id``.

        If ``observation_date`` is given, include each line's current value for that date.
        """
        elements_df = self.landed["release_elements"].join(
            self._keys(), "release_id", "semi"
        )
        ancestry_df = resolve_element_ancestry(elements_df)
        if element_id is not None:
            in_subtree = array_contains(
                array_append("path.id", col("missing_id")), element_id
            )
            ancestry_df = ancestry_df.where(
                in_subtree & (col("element_id") != element_id)
            )
        paths_df = ancestry_df.select("element_id", col("path.id").alias("path_ids"))
        lines_df = elements_df.distinct().join(paths_df, "element_id")
        if observation_date is not None:
            obs_date = parse_date(observation_date, "observation_date")
            values_df = get_current_rows(
                self.landed["observations"].where(col("obs_date") == obs_date)
            )
            lines_df = lines_df.join(values_df, "series_id", "left").select(
                *lines_df.columns, "value"
            )
        return TableLines(self.landed, lines_df)

    def observations(self, cursor: str | None = None) -> ReleaseObservations:
        """Return the releases' current observations, starting at a ``series_id,date`` cursor."""
        current_df = get_current_rows(
            filter_from_cursor(self.landed["observations"], cursor)
        )
        return ReleaseObservations(self.landed, current_df).among(self.series()._keys())


class ReleaseDates(Selection):
    """Scheduled release dates."""

    KEY = ("release_date", "release_id")


class TableLines(Selection):
    """Release table lines. The default sort order puts parents before their children."""

    KEY = ("path_ids", "element_id")


class ReleaseObservations(Observations):
    """Observations sorted for cursor-based pagination."""

    KEY = ("series_id", "obs_date")

    def next_cursor(self, limit: int | None = None) -> str | None:
        """Return the cursor for the page after the first ``limit`` rows, or None if none remain."""
        next_row_df = self.page(limit=1, offset=limit or self.DEFAULT_LIMIT)
        row = next_row_df.select(
            encode_cursor(col("series_id"), col("obs_date"))
        ).first()
        return None if row is None else row[0]


class Sources(DatedSelection):
    """Organizations that publish releases."""

    KEY = ("source_id",)

    @classmethod
    def all(cls, landed: LandedTables) -> Self:
        """Select all sources referenced by at least one release."""
        return cls(landed, catalog.sources(landed["releases"]))

    def releases(self) -> Releases:
        """Return the releases published by the selected sources."""
        links_df = catalog.explode_release_sources(self.landed["releases"]).join(
            self._keys(), "source_id"
        )
        return Releases.all(self.landed).among(links_df.select("release_id"))
