"""Load raw responses into typed tables. Unparseable data is quarantined with a reason."""

from macroloom.plans.ingest.bulk import (
    build_release_store,
    bulk_resume_points,
    export_release_pages,
    load_bulk_release,
)
from macroloom.plans.ingest.catalog import (
    load_categories,
    load_release_dates,
    load_release_tables,
    load_releases,
    load_series,
    load_sources,
    load_tags,
    upsert_series_catalog,
)
from macroloom.plans.ingest.maps import (
    build_regional_maps,
    load_regional_values,
    load_series_groups,
    load_shapes,
)
from macroloom.plans.ingest.observations import load_observations, load_vintage_dates
from macroloom.plans.ingest.planning import audit_series_coverage, plan_series_refresh
from macroloom.plans.ingest.refresh import refresh_published_values, update_search_index
from macroloom.plans.ingest.triage import triage_responses

__all__ = [
    "triage_responses",
    "load_observations",
    "load_vintage_dates",
    "load_bulk_release",
    "bulk_resume_points",
    "export_release_pages",
    "build_release_store",
    "load_series",
    "upsert_series_catalog",
    "load_categories",
    "load_tags",
    "load_releases",
    "load_sources",
    "load_release_dates",
    "load_release_tables",
    "load_series_groups",
    "load_shapes",
    "load_regional_values",
    "build_regional_maps",
    "plan_series_refresh",
    "audit_series_coverage",
    "refresh_published_values",
    "update_search_index",
]
