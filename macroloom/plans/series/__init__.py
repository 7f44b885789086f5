"""Jobs on current series values: unit conversions, resampling, panels and reports."""

from macroloom.plans.series.panels import (
    aligned_panel,
    correlation_matrix,
    rate_spreads,
)
from macroloom.plans.series.transforms import (
    normalize_series,
    resample_calendar,
    resample_weeks,
    units_period_changes,
    units_year_ago,
)

__all__ = [
    "units_period_changes",
    "units_year_ago",
    "resample_calendar",
    "resample_weeks",
    "normalize_series",
    "aligned_panel",
    "correlation_matrix",
    "rate_spreads",
]
