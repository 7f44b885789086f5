"""Test jobs on a small synthetic dataset against hand-computed results.

Series A and B tie in popularity, B's catalog entry expired in 2024, C has no observations and U is
not in the catalog. All requests are dated 2025-06-01, and inputs that allow duplicates contain them.
"""

from collections.abc import Iterator
from concurrent.futures import Future

import pytest

from macroloom.jobs import JOBS
from macroloom.sources.output import Output
from tests.tables import day, write_tables, listed, collect_sorted_rows, make_version
from tests.worked import assert_rows, make_call_rows, parse_header, run_selected_jobs

NSA = {
    "seasonal_adjustment": "Not Seasonally Adjusted",
    "release_id": 1,
    "popularity": 5,
}
CATALOG = [
    listed("A", "M", title="Timber price", last_updated="2025-07-01T00:00:00Z", **NSA)
    | {"observation_start": day("2020-01-15"), "observation_end": day("2020-06-01")},
    listed(
        "B",
        "d",
        title="TIMBER output",
        last_updated="?",
        realtime_end=day("2024-12-31"),
        **NSA,
    )
    | {"observation_start": day("2024-01-05"), "observation_end": day("2024-01-10")},
    listed("C", None, title="Freight price", release_id=2),
]
OBSERVATIONS = [
    make_version(1, "A", "2020-01-01", 1, "2020-02-01"),
    make_version(2, "A", "2020-04-01", ".", "2020-05-01"),
    make_version(3, "A", "2020-05-01", 5, "2020-06-01", "2020-07-01"),
    make_version(4, "B", "2024-01-06", 2, "2025-02-01"),
    make_version(5, "B", "2024-01-08", 3, "2025-02-01"),
    make_version(6, "U", "2020-01-01", 9, "2020-02-01"),
]
TAGS = [
    {"series_id": series_id, "tag_name": name, "group_id": group, "notes": notes}
    | {"created": "2020-01-01T00:00:00Z", "popularity": 1}
    for name, group, notes, series_ids in [
        ("wood", "gen", "Forest products", "AB"),
        ("usa", "geo", None, "ABCU"),
        ("daily", "freq", None, "B"),
    ]
    for series_id in series_ids
]
CATEGORY_MEMBERS = [("A", 1), ("B", 1), ("U", 1), ("A", 2), ("C", 2), ("A", 99)]
CATEGORIES = [
    {"category_id": 0, "name": "All"},
    {"category_id": 1, "name": "Goods", "parent_id": 0},
    {"category_id": 2, "name": "Trade", "parent_id": 0},
]
RELEASES = [
    {
        "release_id": 1,
        "name": "Forestry",
        "press_release": False,
        "release_dates": [
            *map(day, ["2020-02-01", "2025-02-01", "2025-02-01", "2025-03-01"])
        ],
        "sources": [
            {"source_id": 7, "name": "Board"},
            {"source_id": 7, "name": "Board again"},
            {"source_id": 8, "name": "Agency", "realtime_end": day("2020-01-01")},
        ],
    },
    {
        "release_id": 2,
        "name": "Carriers",
        "release_dates": [day("2025-02-01"), None],
        "sources": [{"source_id": 7, "name": "Renamed"}, None],
    },
]
RELEASE_TABLE_LINES = [(10, None, None), (11, 10, "A"), (12, 11, None)]


def make_archive_record(
    record_id: int, kind: str, parent_id: int | None = None, **fields
) -> dict:
    base_fields = {"record_id": record_id, "record_type": kind, "parent_id": parent_id}
    return base_fields | {"title_info": [{"title": f"{kind}{record_id}"}]} | fields


def make_name_and_subject_fields(name: str, role: str, label: str) -> dict:
    names = [{"author_id": 1, "name_part": name, "role": role}]
    return {
        "name_info": names * 2,
        "subject": {"topic": [{"subject_id": 4, "label": label}] * 2},
    }


RECORDS = [
    make_archive_record(1, "title"),
    make_archive_record(
        2, "item", 1, seq=2, **make_name_and_subject_fields("Roe", "creator", "Tolls")
    ),
    make_archive_record(
        3, "item", 1, **make_name_and_subject_fields("Doe", "typist", "Roads")
    ),
    make_archive_record(4, "item", 1, seq=2, title_info=[]),
    make_archive_record(6, "toc", 1),
    make_archive_record(5, "toc", 6),
    make_archive_record(7, "timeline"),
    make_archive_record(8, "event", 7, origin_info={"date_issued": ["undated"]}),
    make_archive_record(9, "event", 7, origin_info={"date_issued": ["1931"]}),
]

BULK_ENDPOINT = "/v2/release/observations"
REALTIME_2019_PARAMS = {"realtime_start": "2019-01-01", "realtime_end": "2019-12-31"}
TABLE_WITH_VALUES_PARAMS = {
    "release_id": 1,
    "element_id": 10,
    "include_observation_values": True,
}
REQUESTS = {
    1: (BULK_ENDPOINT, {"release_id": 1, "limit": 3}),
    2: ("/releases/dates", {"include_releases_dates_with_no_data": True, "offset": 1}),
    3: (
        "/tags/series",
        {"tag_names": "usa;usa", "exclude_tag_names": "daily", "offset": 1},
    ),
    4: ("/related_tags", {"tag_names": "wood"}),
    5: ("/related_tags", {"tag_names": "usa", "tag_group_id": "gen"}),
    6: (
        "/series/search/tags",
        {"series_search_text": "price, timber", "tag_names": "usa;daily"},
    ),
    7: ("/tags", {"tag_group_id": "geo"}),
    8: ("/category/series", {"category_id": 2, "order_by": "popularity"}),
    9: (
        "/category/series",
        {"category_id": 1, "order_by": "popularity", "sort_order": "desc"},
    ),
    10: ("/release/series", {"release_id": 1, "realtime_start": "2025-01-01"}),
    11: (
        "/release/tables",
        TABLE_WITH_VALUES_PARAMS | {"observation_date": "2020-01-01"},
    ),
    12: ("/series/updates", {"start_time": "0:00", "end_time": "0:00"}),
    13: ("/series/search", {"search_text": "price timber"}),
    14: ("/series/vintagedates", {"series_id": "A", "sort_order": "desc", "limit": 2}),
}
ARCHIVE_REQUESTS = {
    15: ("/title/1/items", {"limit": 2, "page": 2}),
    16: ("/shelf", None),
}
LISTING_REQUESTS = {
    1: (BULK_ENDPOINT, {"release_id": 1, "next_cursor": "A,2020-2-1", "limit": 1}),
    2: (BULK_ENDPOINT, {"release_id": 1, "next_cursor": "AA,1999-01-01"}),
    3: (BULK_ENDPOINT, {"release_id": 1, "next_cursor": "B,2024-01-09"}),
    4: (BULK_ENDPOINT, {"release_id": 1, "next_cursor": "2020-01-01"}),
    5: ("/release/dates", {"release_id": 1}),
    6: ("/releases", {"order_by": "press_release", "sort_order": "desc"}),
    7: ("/sources", None),
    8: (
        "/release/sources",
        {"release_id": 1, "order_by": "name", **REALTIME_2019_PARAMS},
    ),
    9: ("/series/categories", {"series_id": "A", "sort_order": "desc"}),
    10: ("/category/tags", {"category_id": 1}),
    11: ("/series/tags", {"series_id": "A", "search_text": "FOREST  woo"}),
    12: (
        "/release/related_tags",
        {"release_id": 1, "tag_names": "usa", **REALTIME_2019_PARAMS},
    ),
    13: (
        "/series/search/related_tags",
        {"series_search_text": "price", "tag_names": "wood"},
    ),
    14: ("/author", None),
    15: ("/subject/004/records", {"limit": 1, "page": 2}),
    16: ("/timeline/7/events", None),
    17: ("/toc/6", None),
}

# Expected output per job: a header of selected columns, then all rows. A dash represents null.
EXPECTED = {
    "plan_series_refresh": """series_id reason fetch_from position minute_no
        A stale 2020-06-01 1 1; B unknown_update 2025-02-01 2 1; C never_fetched 1776-07-04 3 1""",
    "audit_series_coverage": """series_id is_listed row_count missing_count withdrawn_count \
            expected_periods absent_periods longest_gap
        A True 2 1 1 6 4 2; B True 2 0 0 4 3 2; C True 0 0 0 - - -; U False 1 0 0 - - -""",
    "serve_release_observations": """source_table request_id position series_id value next_cursor
        request_log 1 1 A 1.0 B,2024-01-08; request_log 1 2 A - B,2024-01-08;
        request_log 1 3 B 2.0 B,2024-01-08; listing_log 1 1 A - B,2024-01-06;
        listing_log 2 1 B 2.0 -; listing_log 2 2 B 3.0 -""",
    "serve_bulk_requests": """page_no row_count series_count missing_count first_cursor has_more
        1 3 2 1 A,2020-01-01 True; 2 1 1 0 B,2024-01-08 False""",
    "serve_release_dates": """request_id position release_id release_date has_data match_count
        2 2 1 2025-02-01 True 3; 2 3 2 2025-02-01 False 3;
        5 1 1 2020-02-01 True 2; 5 2 1 2025-02-01 True 2""",
    "serve_catalog_lists": """request_id position entity name
        6 1 release Forestry; 6 2 release Carriers; 7 1 source Board; 8 1 source Agency;
        8 2 source Board; 9 1 category Trade; 9 2 category Goods""",
    "serve_tag_listings": """request_id position tag_name series_count
        10 1 usa 2; 10 2 wood 1; 11 1 wood 2""",
    "serve_tag_drilldowns": """request_id position tag_name series_count
        12 1 wood 2; 12 2 daily 1; 13 1 usa 1""",
    "serve_archive_listings": """request_id position entry_id match_count label
        14 1 1 1 Doe; 15 2 3 2 item3; 16 1 9 2 event9; 16 2 8 2 event8; 17 1 6 2 toc6;
        17 2 5 2 toc5""",
    "serve_archive_requests": """request_id position entry_id entry_count
        15 3 3 3""",
    "serve_tag_series": """request_id position series_id match_count
        3 2 C 2""",
    "serve_related_tags": """request_id position tag_name series_count
        4 1 daily 1; 4 2 usa 2; 5 1 wood 2""",
    "serve_search_tags": """position tag_name series_count
        1 daily 1; 2 usa 3""",
    "serve_tag_search": """position tag_name series_count
        1 usa 4""",
    "serve_category_series": """request_id position series_id
        8 1 A; 8 2 C; 9 1 A; 9 2 B""",
    "serve_release_series": """position series_id
        1 A""",
    "serve_release_tables": """element_id depth series_id value
        11 1 A 1.0; 12 2 - -""",
    "serve_series_updates": """position series_id
        1 A; 2 C""",
    "serve_text_search": """position series_id matched_words
        1 A 2; 2 B 1; 3 C 1""",
    "release_calendar": """release_id release_date series_count observation_count
        1 2020-02-01 1 1; 1 2025-02-01 1 2; 1 2025-03-01 0 0; 2 2025-02-01 0 0""",
    "release_series_pages": """release_name position series_id
        Forestry 1 A; Forestry 2 B""",
    "release_table_values": """element_id top_id descendant_count value
        10 10 2 -; 11 10 1 -; 12 10 0 -""",
    "source_releases": """source_id position source_name series_count
        7 1 Board 2; 7 2 Renamed 1; 8 1 Agency 2""",
    "catalog_in_period": """entity entity_id
        series A; series B; series C; release 1; release 2; source 7""",
    "tag_stats": """tag_name group_id series_count
        daily freq 1; usa geo 4; wood gen 2""",
    "tag_cooccurrence": """tag_name position related_tag share
        daily 1 usa 1.0; daily 2 wood 1.0; usa 1 wood 0.5; usa 2 daily 0.25; wood 1 usa 1.0;
        wood 2 daily 0.5""",
    "archive_title_items": """position item_id item_name
        1 2 item2; 2 4 -; 3 3 item3""",
    "archive_contents_tree": """toc_id owner_id outline
        6 1 1; 5 1 1.1""",
    "archive_authors": """author_id author_name record_count
        1 Roe 1""",
    "archive_author_records": """author_id name_role record_id role_records
        1 creator 2 1""",
    "archive_subjects": """subject_id subject_label record_count
        4 Roads 2""",
    "archive_subject_index": """subject_label record_id record_count
        Roads 2 2; Roads 3 2""",
    "archive_timeline_events": """position event_id event_date
        1 9 1931-01-01; 2 8 -""",
}
# Expected contents of a table written by each job: the table name, then the same format as above.
EXPECTED_OUTPUT_TABLES = {
    "audit_series_coverage": """coverage_gaps series_id first_period last_period
        A 2020-02-01 2020-03-01; A 2020-05-01 2020-06-01; B 2024-01-05 2024-01-05;
        B 2024-01-09 2024-01-10""",
    "serve_release_observations": """quarantine/release_observation_pages source_table parameter
        listing_log next_cursor""",
    "serve_archive_requests": """quarantine/archive_requests request_id parameter
        16 endpoint""",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("worked")


@pytest.fixture(scope="module")
def answers(request, spark, folder) -> Iterator[dict[str, Future]]:
    element_defaults = {"release_id": 1, "element_type": "header", "name": "-"}
    data_dir = write_tables(
        folder,
        series_catalog=CATALOG,
        categories=CATEGORIES,
        releases=RELEASES,
        observations=OBSERVATIONS * 2,
        series_tags=TAGS * 2,
        series_categories=[
            {"series_id": s, "category_id": c} for s, c in CATEGORY_MEMBERS
        ]
        * 2,
        release_elements=[
            element_defaults | dict(zip(("element_id", "parent_id", "series_id"), row))
            for row in RELEASE_TABLE_LINES * 2
        ],
        archive_records=RECORDS * 2,
        api_responses=[],
        request_log=make_call_rows(REQUESTS)
        + make_call_rows(ARCHIVE_REQUESTS, "archive"),
        listing_log=make_call_rows(LISTING_REQUESTS),
    )

    def run_job(name: str) -> list[tuple]:
        output_args = [str(folder / name)] if name in EXPECTED_OUTPUT_TABLES else []
        return collect_sorted_rows(
            JOBS[name](spark, data_dir, *output_args), *parse_header(EXPECTED[name])
        )

    yield from run_selected_jobs(request, run_job)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(answers, name):
    assert_rows(answers[name].result(), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_OUTPUT_TABLES)
def test_job_writes_expected_rows(spark, answers, folder, name):
    answers[name].result()
    table_name, *columns = parse_header(EXPECTED_OUTPUT_TABLES[name])
    output_df = Output(spark, str(folder / name)).table(table_name).read()
    assert_rows(collect_sorted_rows(output_df, *columns), EXPECTED_OUTPUT_TABLES[name])
