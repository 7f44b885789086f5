"""Batch jobs that build responses to logged requests, one job per request type.

Requests with unparseable params, or with a missing or malformed parameter for their type, get no
response. ``position`` is the 1-based row number within a result, before the offset is applied.
"""

from macroloom.plans.serving.archive import (
    serve_archive_listings,
    serve_archive_requests,
)
from macroloom.plans.serving.directories import serve_catalog_lists
from macroloom.plans.serving.listings import (
    serve_category_series,
    serve_ordered_tag_series,
    serve_release_series,
    serve_series_updates,
)
from macroloom.plans.serving.lookups import (
    serve_category_links,
    serve_entity_lookups,
    serve_entity_records,
)
from macroloom.plans.serving.maps import (
    serve_map_series,
    serve_regional_requests,
    serve_series_groups,
    serve_shape_files,
)
from macroloom.plans.serving.records import serve_archive_records
from macroloom.plans.serving.releases import (
    serve_bulk_requests,
    serve_release_dates,
    serve_release_observations,
    serve_release_tables,
    serve_stored_pages,
)
from macroloom.plans.serving.search import (
    serve_id_search,
    serve_indexed_search,
    serve_text_search,
)
from macroloom.plans.serving.tags import (
    serve_related_tag_search,
    serve_related_tags,
    serve_search_tags,
    serve_tag_drilldowns,
    serve_tag_listings,
    serve_tag_search,
    serve_tag_series,
)

__all__ = [
    "serve_entity_lookups",
    "serve_entity_records",
    "serve_catalog_lists",
    "serve_category_links",
    "serve_category_series",
    "serve_release_series",
    "serve_series_updates",
    "serve_release_tables",
    "serve_release_dates",
    "serve_release_observations",
    "serve_stored_pages",
    "serve_bulk_requests",
    "serve_tag_series",
    "serve_ordered_tag_series",
    "serve_related_tags",
    "serve_related_tag_search",
    "serve_tag_search",
    "serve_search_tags",
    "serve_tag_listings",
    "serve_tag_drilldowns",
    "serve_text_search",
    "serve_indexed_search",
    "serve_id_search",
    "serve_map_series",
    "serve_regional_requests",
    "serve_series_groups",
    "serve_shape_files",
    "serve_archive_requests",
    "serve_archive_listings",
    "serve_archive_records",
]
