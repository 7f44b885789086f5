"""Validation rules for each service's request parameters."""

from macroloom.functions.parameters import (
    ALPHANUMERIC,
    ALPHANUMERIC_LIST,
    TIME_OF_DAY,
    DATE,
    DATE_LIST,
    NON_EMPTY_TEXT,
    FLAG,
    TEXT,
    TEXT_OR_NUMBER,
    NON_NEGATIVE_INTEGER,
    integer_between,
    one_of,
)
from macroloom.functions.periods import AGGREGATION_METHODS, FREQUENCY_CODES
from macroloom.functions.units import UNIT_CODES
from macroloom.operators.archive import NAME_ROLES
from macroloom.operators.catalog import FILTER_VARIABLES, SERIES_SORT_FIELDS
from macroloom.operators.maps import REGION_TYPES
from macroloom.operators.ranking import SORT_ORDERS
from macroloom.operators.search import SEARCH_TYPES

# Sort fields for tags, releases and search results, in addition to the series sort fields.
_OTHER_SORT_FIELDS = (
    "series_count",
    "created",
    "name",
    "release_id",
    "press_release",
    "group_id",
    "search_rank",
)

# Main service: format rules, followed by allowed-value rules for enumerated parameters.
MAIN_FORMAT_RULES = {
    **dict.fromkeys(
        ("category_id", "release_id", "limit", "offset", "page"), NON_NEGATIVE_INTEGER
    ),
    **dict.fromkeys(("search_text", "tag_search_text", "api_key"), TEXT),
    **dict.fromkeys(("realtime_start", "realtime_end"), DATE),
    **dict.fromkeys(("start_time", "end_time"), TIME_OF_DAY),
    **dict.fromkeys(("tag_names", "exclude_tag_names"), ALPHANUMERIC_LIST),
    "include_releases_dates_with_no_data": FLAG,
    "tag_group_id": TEXT_OR_NUMBER,
    "filter_value": NON_EMPTY_TEXT,
    "vintage_dates": DATE_LIST,
    "series_id": ALPHANUMERIC,
}

MAIN_CODE_RULES = {
    **dict.fromkeys(("format", "file_type"), one_of(["json"])),
    "output_type": integer_between(1, 4),
    "sort_order": one_of(SORT_ORDERS),
    "filter_variable": one_of(FILTER_VARIABLES),
    "aggregation_method": one_of(AGGREGATION_METHODS),
    "search_type": one_of(SEARCH_TYPES),
    "season": one_of(["seasonally_adjusted", "not_seasonally_adjusted"]),
    "units": one_of(UNIT_CODES),
    "frequency": one_of(FREQUENCY_CODES),
    "order_by": one_of([*SERIES_SORT_FIELDS, *_OTHER_SORT_FIELDS]),
}

# Maps service.
MAPS_RULES = {
    **dict.fromkeys(("api_key", "series_group", "units"), TEXT),
    **dict.fromkeys(("date", "start_date"), DATE),
    **dict.fromkeys(("shape", "region_type"), one_of(REGION_TYPES)),
    "series_id": ALPHANUMERIC,
    "file_type": one_of(["json"]),
    "season": one_of(["NSA", "SA", "SSA", "SAAR", "NSAAR"]),
    "aggregation_method": one_of(AGGREGATION_METHODS),
    "transformation": one_of(UNIT_CODES),
}

# Document archive service.
ARCHIVE_RULES = {
    **dict.fromkeys(("limit", "page"), NON_NEGATIVE_INTEGER),
    "format": one_of(["json"]),
    "role": one_of(NAME_ROLES),
}

SERVICE_RULES = {
    "main": MAIN_FORMAT_RULES | MAIN_CODE_RULES,
    "maps": MAPS_RULES,
    "archive": ARCHIVE_RULES,
}
