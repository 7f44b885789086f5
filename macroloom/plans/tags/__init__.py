"""Jobs for the tag directory, tag co-occurrence and facet counts."""

from macroloom.plans.tags.directory import tag_cooccurrence, tag_search, tag_stats
from macroloom.plans.tags.facets import (
    category_tag_facets,
    release_tag_facets,
    search_tag_facets,
)

__all__ = [
    "tag_stats",
    "tag_search",
    "tag_cooccurrence",
    "category_tag_facets",
    "release_tag_facets",
    "search_tag_facets",
]
