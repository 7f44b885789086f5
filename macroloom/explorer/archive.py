"""Selections of archive records, authors and subjects."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, explode

from macroloom.explorer.selection import Selection
from macroloom.operators import archive
from macroloom.options import parse_choice, parse_count
from macroloom.sources.tables import LandedTables


class ArchiveSelection(Selection):
    """Base class for archive selections, with a smaller page size and page-number pagination."""

    DEFAULT_LIMIT = archive.PAGE_SIZE

    def page_no(self, number: int, limit: int = archive.PAGE_SIZE) -> DataFrame:
        """Return a page by its 1-based number, in the default sort order."""
        return self.page(
            limit=limit, offset=(parse_count(number, "number") - 1) * limit
        )


class Records(ArchiveSelection):
    """Archive records with all their nested fields."""

    KEY = ("record_id",)

    def items(self) -> Items:
        """Return the items of the selected title records."""
        items_df = archive.join_items_to_titles(self.landed["archive_records"])
        return Items(self.landed, items_df).among(self._keys().toDF("parent_id"))

    def events(self) -> Events:
        """Return the events of the selected timeline records."""
        events_df = archive.join_events_to_timelines(self.landed["archive_records"])
        return Events(self.landed, events_df).among(self._keys().toDF("parent_id"))

    def contents(self) -> Contents:
        """Return the TOC entries of selected titles or items, and subtrees of selected entries."""
        toc_df = archive.contents(self.landed["archive_records"])
        ancestor_id = explode(array_append("path_ids", col("owner_id"))).alias(
            "record_id"
        )
        matched_df = toc_df.select("toc_id", ancestor_id).join(
            self._keys(), "record_id"
        )
        return Contents(self.landed, toc_df).among(matched_df.select("toc_id"))


class Items(ArchiveSelection):
    """Items of titles, sorted by sequence number by default."""

    KEY = ("seq", "record_id")


class Events(ArchiveSelection):
    """Timeline events, sorted by date by default."""

    KEY = ("event_date", "record_id")


class Contents(ArchiveSelection):
    """Table-of-contents entries, sorted in outline order by default."""

    KEY = ("owner_id", "numbers", "toc_id")


class Authors(ArchiveSelection):
    """People and organizations credited on records."""

    KEY = ("author_id",)

    def records(self, role: str | None = None) -> Records:
        """Return the records that credit the selected authors, optionally filtered by role."""
        credits_df = archive.extract_credit_entries(self.landed["archive_records"])
        if role is not None:
            parse_choice(role, archive.NAME_ROLES, "role")
            credits_df = credits_df.where(col("name_role") == role)
        matched_df = credits_df.join(self._keys(), "author_id")
        return Archive(self.landed).records().among(matched_df.select("record_id"))


class Subjects(ArchiveSelection):
    """Topic, theme or geographic subjects."""

    KEY = ("subject_kind", "subject_id")

    def records(self) -> Records:
        """Return the records associated with the selected subjects."""
        entries_df = archive.extract_subject_entries(self.landed["archive_records"])
        matched_df = entries_df.join(self._keys(), archive.SUBJECT_KEY)
        return Archive(self.landed).records().among(matched_df.select("record_id"))


@dataclass(frozen=True)
class Archive:
    """Entry point for document archive queries. Methods select all entities if given no IDs."""

    landed: LandedTables

    def records(self, *ids: int, record_type: str | None = None) -> Records:
        """Select records by ID and optional type, such as ``title``, ``item`` or ``timeline``."""
        records = Records(
            self.landed, self.landed["archive_records"].distinct()
        ).with_ids(*ids)
        return (
            records
            if record_type is None
            else records.where(col("record_type") == record_type)
        )

    def authors(self, *ids: int) -> Authors:
        """Select authors by ID."""
        credits_df = archive.extract_credit_entries(self.landed["archive_records"])
        return Authors(self.landed, archive.authors(credits_df)).with_ids(*ids)

    def subjects(self, *ids: int, kind: str = "topic") -> Subjects:
        """Select subjects by ID and kind (``topic``, ``theme`` or ``geographic``)."""
        entries_df = archive.extract_subject_entries(self.landed["archive_records"])
        kind_filter = col("subject_kind") == parse_choice(
            kind, archive.SUBJECT_KINDS, "kind"
        )
        return Subjects(
            self.landed, archive.subjects(entries_df.where(kind_filter))
        ).with_ids(*ids)
