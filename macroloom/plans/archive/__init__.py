"""Jobs that flatten and index the document archive's nested records."""

from macroloom.plans.archive.flatten import flatten_archive_records
from macroloom.plans.archive.indexes import (
    archive_author_records,
    archive_authors,
    archive_contents_tree,
    archive_subject_index,
    archive_subjects,
    archive_timeline_events,
    archive_title_items,
)

__all__ = [
    "flatten_archive_records",
    "archive_title_items",
    "archive_contents_tree",
    "archive_authors",
    "archive_subjects",
    "archive_author_records",
    "archive_subject_index",
    "archive_timeline_events",
]
