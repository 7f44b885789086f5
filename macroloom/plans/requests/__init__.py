"""Request log jobs: validation, parameter normalization and usage metrics."""

from macroloom.plans.requests.conversion import frequency_aliases, normalize_requests
from macroloom.plans.requests.usage import (
    quota_audit,
    repeated_calls,
    series_demand_approx,
)
from macroloom.plans.requests.validation import (
    gate_requests,
    validate_maps_archive_requests,
    validate_request_codes,
    validate_request_formats,
    violation_summary,
)

__all__ = [
    "gate_requests",
    "validate_request_formats",
    "validate_request_codes",
    "validate_maps_archive_requests",
    "violation_summary",
    "normalize_requests",
    "frequency_aliases",
    "quota_audit",
    "repeated_calls",
    "series_demand_approx",
]
