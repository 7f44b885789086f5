"""Jobs that build complete catalog tables in batch rather than one request at a time."""

from macroloom.plans.catalog.categories import (
    category_links,
    category_paths,
    category_subtree_totals,
    category_top_series,
)
from macroloom.plans.catalog.releases import (
    release_calendar,
    release_series_pages,
    release_table_outlines,
    release_table_totals,
    release_table_values,
    source_releases,
)
from macroloom.plans.catalog.series import (
    catalog_in_period,
    recent_series_updates,
    search_filtered,
    series_profiles,
)

__all__ = [
    "category_paths",
    "category_subtree_totals",
    "category_links",
    "category_top_series",
    "release_calendar",
    "release_series_pages",
    "release_table_values",
    "release_table_outlines",
    "release_table_totals",
    "source_releases",
    "series_profiles",
    "catalog_in_period",
    "recent_series_updates",
    "search_filtered",
]
