"""Synthetic valid and malformed test requests for every API endpoint."""

import json
from datetime import datetime, timedelta
from itertools import product
from random import Random
from typing import NamedTuple

from macroloom.functions.periods import FREQUENCY_CODES
from macroloom.functions.units import UNIT_CODES
from macroloom.operators.catalog import SERIES_SORT_FIELDS
from macroloom.operators.tags import TAG_SORT_FIELDS
from tests.odd.records import SERIES
from tests.tables import make_call

JUNK_VALUES = [
    None,
    "",
    " ",
    "2",
    2,
    2.0,
    -1,
    True,
    [],
    ["a", "b"],
    ["a", None],
    [1],
    {},
    "ASC",
    "2020-02-30",
    "2020-01-01\n",
    "2024-01-05T09:30:00",
    "2024-01-05T24:00:00",
    ["2024-01-05T09:30:00", None, "x"],
]
DATES = [
    "2020-1-1",
    "2023-01-01",
    "2023-07-15",
    "2024-01-01",
    "2024-02-29",
    "2024-11-15",
]
TAG_LISTS = [
    "monthly",
    "nsa;monthly",
    "monthly;nsa;nsa",
    "retired",
    "trade term",
    "",
    "nsa;",
    "none",
]
AGGREGATION_METHODS = ["avg", "sum", "eop"]

PAGINATION_PARAMS = {
    "limit": [0, 1, 3, 10**12],
    "offset": [0, 0, 1, 2, 300],
    "sort_order": ["asc", "desc"],
}
TAG_FILTER_PARAMS = {"exclude_tag_names": TAG_LISTS, **PAGINATION_PARAMS}
LISTING_PARAMS = {
    "filter_variable": ["frequency", "units", "seasonal_adjustment"],
    "filter_value": ["Percent", "Monthly"],
    "order_by": SERIES_SORT_FIELDS,
    "tag_names": TAG_LISTS,
    **TAG_FILTER_PARAMS,
}
CONVERSION_PARAMS = {
    "observation_start": DATES,
    "observation_end": DATES[2:],
    "frequency": FREQUENCY_CODES,
    "units": UNIT_CODES,
    "aggregation_method": AGGREGATION_METHODS,
    **PAGINATION_PARAMS,
}
REALTIME_PARAMS = {"realtime_start": DATES[1:4], "realtime_end": DATES[2:5]}
SEARCH_TEXTS = [
    "timber price",
    "PRICE;index price",
    "café",
    "cafe 2",
    "?",
    "freight rates index",
]
SERIES_ID_PATTERNS = [
    "*",
    "m1",
    "M*",
    "*1",
    "x_1",
    "X%*",
    "x\\1",
    "é*",
    "*dle1*",
    "i*l*2",
    "**e**",
    "CLEAN",
    "X.1",
]
ARCHIVE_PARAMS = {
    "limit": [0, 3],
    "page": [0, 1, 2],
    "role": ["creator", "editor"],
    "format": ["json", "xml"],
}


class CallSpec(NamedTuple):
    """An endpoint, its usual and occasional request parameters, and its sampling weight."""

    endpoint: str
    usual: dict
    occasional: dict = {}
    weight: int = 1
    service: str = "main"


SERIES_PARAMS = {"series_id": SERIES}
VINTAGE_PARAMS = {"vintage_dates": ["2024-1-1,2023-01-01", "2024-01-01,"]}
TIME_RANGE_PARAMS = {
    "start_time": ["2:30", "13:00", "24:00"],
    "end_time": ["14:30", "4:0"],
}
TAG_SEARCH_PARAMS = {
    "order_by": TAG_SORT_FIELDS,
    "tag_group_id": ["gen"],
    "tag_search_text": ["RE", "a s"],
    "search_text": ["TRADE term", "rare", "É", "-", "t*e", " "],
    "tag_names": TAG_LISTS,
    **REALTIME_PARAMS,
}
RELEASE_TABLE_PARAMS = {
    "release_id": [1, 1, 2],
    "element_id": range(14),
    "include_observation_values": [True, True, False],
}
MEASURE_PARAMS = {
    "series_group": ["1", "2"],
    "region_type": ["state", "county"],
    "season": ["NSA", "SA"],
    "units": ["Tonnes"],
    "date": DATES,
    "frequency": ["m", "Q", "sa", "A", "w"],
}
MAP_PARAMS = {
    "start_date": DATES[:2],
    "transformation": UNIT_CODES,
    "aggregation_method": AGGREGATION_METHODS,
}
ARCHIVE_PATHS = [
    "/author/1/records",
    "/title/0/items",
    "/title/0/toc",
    "/item/1/toc",
    "/subject",
    "/theme",
    "/timeline",
]
ARCHIVE_LISTING_PATHS = [
    "/author",
    "/subject/-1/records",
    *(
        f"/{kind}/0{number}/records"
        for kind in ("subject", "theme")
        for number in (1, 2)
    ),
]

CALL_SPECS = [
    CallSpec("/series", SERIES_PARAMS, {"api_key": ["made-up"], "file_type": ["json"]}),
    CallSpec("/series", SERIES_PARAMS, service="Main"),
    CallSpec("/category", {"category_id": [0, 1, 777]}),
    CallSpec("/release", {"release_id": [0, 1, 777]}),
    CallSpec("/source", {"source_id": [0, 1, 2, 777]}),
    CallSpec("/category/children", {"category_id": [0, 1, 4, 8, 999]}),
    CallSpec("/category/related", {"category_id": range(9)}),
    CallSpec("/category/series", {"category_id": range(13)}, LISTING_PARAMS, 4),
    CallSpec(
        "/release/series", {"release_id": [0, 1, 99]}, LISTING_PARAMS | REALTIME_PARAMS
    ),
    CallSpec("/series/observations", SERIES_PARAMS, CONVERSION_PARAMS, 10),
    CallSpec(
        "/series/observations",
        SERIES_PARAMS | REALTIME_PARAMS,
        {"output_type": [1, 2, 3, 4]},
        4,
    ),
    CallSpec("/series/observations", SERIES_PARAMS | VINTAGE_PARAMS),
    CallSpec(
        "/series/vintagedates", SERIES_PARAMS, REALTIME_PARAMS | PAGINATION_PARAMS
    ),
    CallSpec(
        "/series/updates", {}, TIME_RANGE_PARAMS | REALTIME_PARAMS | PAGINATION_PARAMS
    ),
    CallSpec(
        "/series/search",
        {"search_text": SEARCH_TEXTS},
        {"search_type": ["full_text"]} | PAGINATION_PARAMS,
        2,
    ),
    CallSpec(
        "/series/search",
        {"search_text": SERIES_ID_PATTERNS, "search_type": ["series_id"]},
        PAGINATION_PARAMS,
        2,
    ),
    CallSpec(
        "/series/search/tags",
        {"series_search_text": SEARCH_TEXTS},
        TAG_SEARCH_PARAMS | PAGINATION_PARAMS,
    ),
    CallSpec("/tags", {}, TAG_SEARCH_PARAMS | PAGINATION_PARAMS),
    CallSpec("/tags/series", {"tag_names": TAG_LISTS}, TAG_FILTER_PARAMS, 2),
    CallSpec(
        "/related_tags",
        {"tag_names": TAG_LISTS},
        {"tag_group_id": ["gen", "geo", 3]} | TAG_FILTER_PARAMS,
        2,
    ),
    CallSpec(
        "/releases/dates",
        {"include_releases_dates_with_no_data": [True, False, "true"]},
    ),
    CallSpec(
        "/v2/release/observations",
        {"release_id": [0, 1, 7]},
        {"limit": [0, 40, 10**12]},
    ),
    CallSpec("/release/tables", RELEASE_TABLE_PARAMS, {"observation_date": DATES}, 2),
    CallSpec(
        "/series/data",
        {"series_id": ["R1", "R2", "R3", "M1", "no"]},
        {"date": DATES},
        1,
        "maps",
    ),
    CallSpec("/series/group", {"series_id": ["R1", "R2", "R 3"]}, service="maps"),
    CallSpec("/shapes/file", {"shape": ["state", "msa", "city"]}, service="maps"),
    CallSpec("/regional/data", MEASURE_PARAMS, MAP_PARAMS, 4, "maps"),
    *(CallSpec(path, {}, ARCHIVE_PARAMS, service="archive") for path in ARCHIVE_PATHS),
    CallSpec("/author", {}, ARCHIVE_PARAMS, service="archive"),
]

OWNER_ID_PARAMS = {
    "category_id": range(13),
    "release_id": [0, 1, 2],
    "source_id": [0, 1, 2],
    **SERIES_PARAMS,
}
CURSORS = [
    f"{series},{obs_date}" for series in [*SERIES, "", "zz"] for obs_date in DATES[::2]
]
LIST_ORDER_PARAMS = {
    "order_by": ["name", "press_release", "realtime_start", "realtime_end", "source_id"]
}
RELEASE_DATE_PARAMS = {
    "order_by": [
        "release_date",
        "release_id",
        "release_name",
        "realtime_start",
        "realtime_end",
    ],
    "include_releases_dates_with_no_data": [True, True, False],
}
LIST_PATHS = "/releases /sources /source/releases /release/sources /series/release /series/categories"
SERIES_FILTER_PARAMS = {
    **OWNER_ID_PARAMS,
    "series_search_text": SEARCH_TEXTS,
    "tag_names": TAG_LISTS,
}

LISTING_CALL_SPECS = [
    CallSpec(
        "/v2/release/observations",
        OWNER_ID_PARAMS,
        {"next_cursor": CURSORS, **PAGINATION_PARAMS},
        3,
    ),
    CallSpec(
        "/release/dates",
        OWNER_ID_PARAMS,
        RELEASE_DATE_PARAMS | REALTIME_PARAMS | PAGINATION_PARAMS,
        3,
    ),
    CallSpec(
        "/releases/dates",
        OWNER_ID_PARAMS,
        RELEASE_DATE_PARAMS | REALTIME_PARAMS | PAGINATION_PARAMS,
        3,
    ),
    *(
        CallSpec(
            path,
            OWNER_ID_PARAMS,
            LIST_ORDER_PARAMS | REALTIME_PARAMS | PAGINATION_PARAMS,
        )
        for path in LIST_PATHS.split()
    ),
    *(
        CallSpec(
            f"{owner}/tags", OWNER_ID_PARAMS, TAG_SEARCH_PARAMS | PAGINATION_PARAMS, 2
        )
        for owner in ("", "/category", "/release", "/series")
    ),
    *(
        CallSpec(
            f"/{owner}/related_tags",
            SERIES_FILTER_PARAMS,
            TAG_SEARCH_PARAMS | TAG_FILTER_PARAMS,
            4,
        )
        for owner in ("category", "release", "series/search")
    ),
    *(
        CallSpec(path, {}, ARCHIVE_PARAMS, service="archive")
        for path in ARCHIVE_LISTING_PATHS
    ),
]


def _random_params(rng: Random, usual: dict, occasional: dict) -> str | None:
    selected = {name: choices for name, choices in usual.items() if rng.random() < 0.97}
    selected |= {
        name: choices for name, choices in occasional.items() if rng.random() < 0.45
    }
    params = {
        name: rng.choice(JUNK_VALUES if rng.random() < 0.07 else choices)
        for name, choices in selected.items()
    }
    text = json.dumps(params, ensure_ascii=rng.random() < 0.5)
    edge_cases = [
        None,
        "",
        "null",
        "[]",
        text[:-1],
        f"{text} x",
        f" {text} ",
        text.replace('"', "'"),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.05 else text


def generate_call_log(rng: Random, specs: list[CallSpec]) -> list[dict]:
    """Generate calls over a few minutes, with many timestamps tied or exactly one minute apart."""

    def random_timestamp() -> datetime:
        offset = timedelta(
            seconds=rng.randrange(0, 200, 2), microseconds=rng.randint(0, 2)
        )
        return datetime(2025, 3, 9, 1, 59) + offset

    return [
        make_call(
            request_id,
            spec.endpoint,
            _random_params(rng, spec.usual, spec.occasional),
            service=spec.service,
            client_id=rng.choice([None, 1, 1, 1, 2]),
            requested_at=random_timestamp(),
        )
        for request_id, spec in enumerate(
            rng.choices(specs, [s.weight for s in specs], k=2500)
        )
    ]


def generate_later_searches() -> list[dict]:
    """Generate searches for each sort order and filter or page, an hour after all other calls."""
    param_variants = [
        {},
        {"limit": 3, "offset": 1},
        {"tag_names": "nsa", "exclude_tag_names": "retired"},
        {"filter_variable": "frequency", "filter_value": "Monthly"},
        {"filter_variable": "title", "filter_value": "Monthly"},
        {"realtime_start": "2024-01-01"},
    ]
    sort_fields = [
        None,
        "search_rank",
        "title",
        "popularity",
        "last_updated",
        "realtime_end",
        "rank",
    ]
    return [
        make_call(
            request_id,
            "/series/search",
            {
                "search_text": "Timber, prices nsa",
                "order_by": order_by,
                "sort_order": sort_order,
            }
            | extra_params,
            requested_at=datetime(2025, 3, 9, 3),
        )
        for request_id, (order_by, sort_order, extra_params) in enumerate(
            product(sort_fields, [None, "asc", "desc"], param_variants), 10_000
        )
    ]
