"""Regional series: groups, maps, rankings and spatial statistics."""

from macroloom.plans.regional.maps import (
    latest_regional_map,
    regional_growth_map,
    regional_range_panel,
    series_group_directory,
)
from macroloom.plans.regional.statistics import (
    regional_rankings,
    spatial_autocorrelation,
    spatial_lag_model,
)

__all__ = [
    "series_group_directory",
    "latest_regional_map",
    "regional_range_panel",
    "regional_growth_map",
    "regional_rankings",
    "spatial_autocorrelation",
    "spatial_lag_model",
]
