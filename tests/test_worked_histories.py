"""Test jobs on synthetic revisions, hierarchies, maps and responses against hand-computed rows.

Series A revises January 2023 and then republishes the same value. Its December value is revised
from missing to 0. B ties with A in popularity and withdraws its February observation.
U is not in the catalog.
"""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from macroloom.jobs import JOBS
from tests.tables import (
    day,
    write_tables,
    listed,
    make_response,
    collect_sorted_rows,
    make_version,
)
from tests.worked import assert_rows, make_call_rows, parse_header, run_selected_jobs

RATE = {"units": "Percent", "frequency": "Monthly", "popularity": 9, "release_id": 1}
CATALOG = [listed("A", "M", **RATE), listed("B", "m", **RATE), listed("A_1", None)]
OBSERVATIONS = [
    make_version(1, "A", "2023-01-01", 2, "2023-02-01"),
    make_version(2, "A", "2023-01-01", 2, "2023-02-01", "2024-10-31"),
    make_version(3, "A", "2023-01-01", 4, "2024-11-01"),
    make_version(4, "A", "2023-01-01", "4.0", "2024-12-01"),
    make_version(5, "A", "2023-12-01", ".", "2024-11-01", "2024-11-30"),
    make_version(6, "A", "2023-12-01", 0, "2024-12-01"),
    make_version(7, "A", "2024-01-01", 6, "2024-12-01"),
    make_version(8, "B", "2024-01-01", 5, "2024-02-01"),
    make_version(9, "B", "2024-02-01", 7, "2024-03-01", "2024-03-31"),
]
# Category 3 has an unknown parent, and categories 4 and 5 form a cycle.
CATEGORIES = [
    {"category_id": category_id, "name": "Rates", "parent_id": parent_id}
    | {"related_ids": [2, 2, 1, 99, None] if category_id == 1 else None}
    for category_id, parent_id in enumerate([0, 0, 1, 99, 5, 4])
]
CATEGORY_MEMBERS = [("A", 1), ("A", 2), ("B", 2), ("U", 2), ("A_1", 4), ("A", 99)]
TAG_DEFAULTS = {"group_id": "gen", "created": "2020-01-01 20:00:00-06", "popularity": 1}
TAGS = [
    TAG_DEFAULTS | {"series_id": series_id, "tag_name": name}
    for name, series_ids in {"monthly": "ABU", "nsa": "AB", "retired": "B"}.items()
    for series_id in series_ids
]
SHAPES = [
    {"shape_id": shape_id, "region_type": "state", "name": name}
    for shape_id, name in enumerate(["North", "South", None], 1)
]
SERIES_GROUP_FIELDS = {
    "series_group": "G",
    "region_type": "state",
    "season": "NSA",
    "frequency": "Annual",
}
REGIONS = [
    SERIES_GROUP_FIELDS
    | {"row_id": row_id, "title": f"title{row_id}", "obs_date": day(f"{year}-01-01")}
    | {"region_name": name, "value": value, "series_id": series_id}
    for row_id, year, name, value, series_id in [
        (1, 2021, "North", "2", "GN"),
        (2, 2021, "South", "4", "GS"),
        (3, 2022, "North", "1", "GN"),
        (4, 2022, "North", "5", "GN"),
        (5, 2022, "South", "3", "GS"),
        (6, 2022, "south", "5", None),
    ]
]


def make_listing_response(response_id: int, kind: str, *entries: dict) -> dict:
    return make_response(response_id, kind, {kind: entries}, series_id="A")


def make_snapshot_observation(snapshot_date: str, value: str) -> dict:
    return {
        "date": "2024-01-01",
        "realtime_start": snapshot_date,
        "realtime_end": snapshot_date,
        "value": value,
    }


def as_of(series_id: str, as_of_date: str, frequency: str) -> tuple[str, dict]:
    period = {"realtime_start": as_of_date, "realtime_end": as_of_date}
    return "/series/observations", period | {
        "series_id": series_id,
        "frequency": frequency,
    }


SCHEDULED_RELEASE_DATE = {"release_id": 1, "date": "2025-01-02"}
RESPONSES = [
    make_listing_response(
        1,
        "tags",
        *(TAG_DEFAULTS | {"name": "nsa", "series_count": count} for count in (7, 5)),
    ),
    make_listing_response(
        2, "tags", TAG_DEFAULTS | {"name": "nsa", "series_count": 9}, TAG_DEFAULTS
    ),
    make_listing_response(
        3,
        "sources",
        {"id": 7, "name": "Board", "link": "old"},
        {"id": 8, "name": "board"},
    ),
    make_listing_response(4, "sources", {"name": "Board", "link": "", "url": "new"}),
    make_listing_response(
        5,
        "release_dates",
        SCHEDULED_RELEASE_DATE | {"release_name": "Rates"},
        SCHEDULED_RELEASE_DATE,
    ),
    make_listing_response(
        6, "release_dates", SCHEDULED_RELEASE_DATE | {"date": "2025-1-2"}
    ),
    make_listing_response(
        7,
        "release_dates",
        SCHEDULED_RELEASE_DATE,
        SCHEDULED_RELEASE_DATE | {"date": "2025-02-30"},
    ),
    make_listing_response(
        8, "observations", make_snapshot_observation("2025-01-01", "2.5")
    ),
    make_listing_response(
        9,
        "observations",
        make_snapshot_observation("2025-01-05", "3"),
        make_snapshot_observation("2025-01-05", "2.50"),
    ),
    make_listing_response(
        10, "observations", make_snapshot_observation("2025-01-09", ".")
    ),
]
REQUESTS = {
    1: as_of("A", "2024-11-15", "Q"),
    2: as_of("B", "2024-04-01", "q"),
    3: as_of("a", "2024-11-15", "x"),
    4: ("/series/search", {"search_type": "series_id", "search_text": "a*"}),
    5: ("/series/search", {"search_type": "series_id", "search_text": "*_*"}),
}
MAP_REQUESTS = {
    6: ("/series/data", {"series_id": "GS", "date": "2021-01-01"}),
    7: ("/series/data", {"series_id": "GS", "date": "2020-01-01"}),
}

EXPECTED = {
    "realtime_period_rows": """series_id obs_date realtime_start realtime_end value
        A 2023-01-01 2023-07-01 2024-10-31 2.0; A 2023-01-01 2024-11-01 2024-11-30 4.0;
        A 2023-12-01 2024-11-01 2024-11-30 -; B 2024-01-01 2024-02-01 2024-11-30 5.0;
        B 2024-02-01 2024-03-01 2024-03-31 7.0""",
    "vintage_matrix": """vintage_date obs_date value
        2024-11-01 2023-01-01 4.0; 2024-11-01 2023-12-01 -;
        2024-12-01 2023-01-01 4.0; 2024-12-01 2023-12-01 0.0; 2024-12-01 2024-01-01 6.0""",
    "vintage_changes": """series_id vintage_date value previous_value change_kind
        A 2023-02-01 2.0 - new; A 2024-11-01 4.0 2.0 revised; A 2024-11-01 - - new;
        A 2024-12-01 0.0 - revised; A 2024-12-01 6.0 - new;
        B 2024-02-01 5.0 - new; B 2024-03-01 7.0 - new""",
    "series_vintage_dates": """series_id vintage_no days_since_previous observation_count
        A 1 - 1; A 2 639 2; A 3 30 3; B 1 - 1; B 2 29 1""",
    "revision_stats": """version_count preliminary_value total_revision mean_abs_revision
        3 2.0 2.0 1.0; 2 0.0 0.0 -; 1 6.0 0.0 -; 1 5.0 0.0 -; 1 7.0 0.0 -""",
    "history_from_snapshots": """realtime_start realtime_end value last_seen sighting_count
        2025-01-01 2025-01-08 2.5 2025-01-05 2; 2025-01-09 9999-12-31 - 2025-01-09 1""",
    "units_period_changes": """series_id lin chg pch pca cch
        A 4.0 - - - -; A 0.0 -4.0 -100.0 -100.0 -; A 6.0 6.0 - - -; B 5.0 - - - -""",
    "units_year_ago": """series_id value year_ago_value ch1 pc1
        A 4.0 - - -; A 0.0 - - -; A 6.0 4.0 2.0 50.0; B 5.0 - - -""",
    "resample_calendar": """frequency period_date avg_value eop_value
        m 2023-01-01 4.0 4.0; m 2023-12-01 0.0 0.0; m 2024-01-01 6.0 6.0; m 2024-01-01 5.0 5.0;
        q 2023-01-01 4.0 4.0; q 2023-10-01 0.0 0.0; q 2024-01-01 6.0 6.0; q 2024-01-01 5.0 5.0;
        sa 2023-01-01 4.0 4.0; sa 2023-07-01 0.0 0.0; sa 2024-01-01 6.0 6.0; sa 2024-01-01 5.0 5.0;
        a 2023-01-01 2.0 0.0; a 2024-01-01 6.0 6.0; a 2024-01-01 5.0 5.0""",
    "rate_spreads": """series_id obs_date benchmark_id spread inverted
        B 2024-01-01 A -1.0 True""",
    "category_paths": """category_id root_id depth child_count
        0 0 0 1; 1 0 1 1; 2 0 2 0; 3 - - 0; 4 - - 1; 5 - - 1""",
    "category_subtree_totals": """category_id category_count subtree_series top_series_id
        0 3 3 A; 1 2 3 A; 2 1 3 A; 3 1 0 -; 4 2 1 A_1; 5 2 1 A_1""",
    "category_links": """category_id relation linked_id linked_series
        0 child 1 1; 1 child 2 3; 1 related 2 3; 4 child 5 0; 5 child 4 1""",
    "category_top_series": """category_id position series_id
        1 1 A; 2 1 A; 2 2 B; 4 1 A_1""",
    "category_tag_facets": """category_id position tag_name series_count related_count
        1 1 monthly 1 -; 1 2 nsa 1 1; 2 1 monthly 3 -; 2 2 nsa 2 1; 2 3 retired 1 0""",
    "release_tag_facets": """tag_name series_count related_count
        monthly 2 -; nsa 2 -; retired 1 1""",
    "series_group_directory": """series_id title min_date max_date member_count
        GN title6 2021-01-01 2022-01-01 2; GS title6 2021-01-01 2022-01-01 2""",
    "latest_regional_map": """shape_id series_id value shade
        1 GN 5.0 1.0; 2 GS 3.0 0.0; 3 - - -""",
    "regional_range_panel": """obs_date shape_id matched value
        2021-01-01 1 True 2.0; 2021-01-01 2 True 4.0; 2021-01-01 3 False -;
        2022-01-01 1 True 5.0; 2022-01-01 2 True 3.0; 2022-01-01 3 False -""",
    "regional_growth_map": """year_start shape_id annual_value pct_change
        2021-01-01 1 2.0 -; 2021-01-01 2 4.0 -; 2021-01-01 3 - -;
        2022-01-01 1 5.0 150.0; 2022-01-01 2 3.0 -25.0; 2022-01-01 3 - -""",
    "regional_rankings": """region_name value value_rank region_count places_gained
        North 2.0 2 2 -; South 4.0 1 2 -; North 5.0 1 3 1; south 5.0 1 3 -; South 3.0 3 3 -2""",
    "serve_id_search": """request_id position series_id
        4 1 A; 4 2 A_1; 5 1 A_1""",
    "serve_map_series": """request_id shape_id value region_series_id
        6 1 2.0 GN; 6 2 4.0 GS; 6 3 - -""",
    "frequency_aliases": """code calendar_alias request_count
        q Q 2; x - 1""",
    "load_tags": """tag_name series_count response_id
        nsa 5 1""",
    "load_sources": """name source_id link
        Board - new; board 8 -""",
    "load_release_dates": """release_id release_date release_name response_count
        1 2025-01-02 Rates 2""",
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    data_dir = write_tables(
        tmp_path_factory.mktemp("histories"),
        series_catalog=CATALOG,
        categories=CATEGORIES,
        releases=[{"release_id": 1, "name": "Rates"}],
        region_shapes=SHAPES,
        observations=OBSERVATIONS * 2,
        series_tags=TAGS * 2,
        series_categories=[
            {"series_id": s, "category_id": c} for s, c in CATEGORY_MEMBERS
        ]
        * 2,
        regional_values=REGIONS * 2,
        api_responses=RESPONSES * 2,
        request_log=make_call_rows(REQUESTS) + make_call_rows(MAP_REQUESTS, "maps"),
    )

    def run_job(job_name: str) -> list[tuple]:
        return collect_sorted_rows(
            JOBS[job_name](spark, data_dir), *parse_header(EXPECTED[job_name])
        )

    yield from run_selected_jobs(request, run_job)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(answers, name):
    assert_rows(answers[name].result(), EXPECTED[name])
