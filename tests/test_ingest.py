"""Tests for the ingestion jobs: validation, quarantining and idempotent reruns.

All payloads, including the malformed ones, are synthetic.
"""

import pytest

from macroloom.options import OptionError
from macroloom.plans import ingest
from macroloom.sources.output import Output, Table
from tests.tables import (
    write_tables,
    listed,
    make_response,
    collect_sorted_rows,
    make_version,
)


def read_output_table(spark, output_dir, name: str):
    return Output(spark, str(output_dir)).table(name).read()


def make_observations(*values: tuple[str, str]) -> list[dict]:
    return [{"date": obs_date, "value": value} for obs_date, value in values]


def page(
    response_id: int, cursor: str | None, next_cursor: str | None, **series: list[dict]
) -> dict:
    body = {
        "has_more": next_cursor is not None,
        "next_cursor": next_cursor,
        "release": {
            "release_id": 52,
            "name": "Accounts",
            "sources": [{"name": "Board"}],
        },
        "series": [
            {"series_id": series_id, "observations": rows}
            for series_id, rows in series.items()
        ],
    }
    return make_response(
        response_id, "bulk", body, run_id=1, release_id=52, page_cursor=cursor
    )


PAGES = [
    page(
        1,
        None,
        "B,2",
        A=make_observations(("1945-10-01", "."), ("1946-01-01", "2")),
        B=make_observations(("1994-01-01", "3")),
    ),
    page(
        2, "B,2", "C,1", B=make_observations(("1994-01-01", "4"), ("1995-01-01", "5"))
    ),
    page(3, "C,1", None, C=make_observations(("2000-01-01", "6"))),
]


def test_triage_reports_first_validation_failure(spark, tmp_path):
    responses = [
        make_response(1, "tags", "<html>", http_status=500),
        make_response(2, "tags", '{"tags": [{}]'),
        make_response(3, "tags", {"Tags": [{}], "tags": 7}),
        make_response(4, "series", {"seriess": [], "series": [{}]}),
        make_response(5, "regional", {"meta": {"region": "", "data": {"2020": []}}}),
        make_response(
            6, "series_group", {"series_group": {"title": "x", "units": "y"}}
        ),
        make_response(7, "series", {"seriess": None, "series": [1, None]}),
        make_response(8, "tags", '{"tags": [{}]},0] junk'),
    ]
    result = ingest.triage_responses(
        spark, write_tables(tmp_path, api_responses=responses * 2), tmp_path / "out"
    )
    assert [row[2:] for row in collect_sorted_rows(result)] == [
        ("http_error", None),
        ("malformed", None),
        ("missing", None),
        ("empty", None),
        ("no_region", None),
        ("ok", 1),
        ("ok", 2),
        ("malformed", None),
    ]
    partitions = {path.name for path in tmp_path.glob("out/usable_responses/*/kind=*")}
    assert partitions == {"kind=series", "kind=series_group"}
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path / "out", "quarantine/responses"), "payload"
    )[0] == ("<html>",)


def test_each_response_is_loaded_once_across_reruns(spark, tmp_path):
    def fetched(response_id: int, *values, series_id="S") -> dict:
        return make_response(
            response_id,
            "observations",
            {"observations": make_observations(*values)},
            series_id=series_id,
        )

    first_batch = [
        fetched(1, ("1929-01-01", "1065.9"), ("1930-01-01", ".")),
        fetched(2, ("1931-01-01", "1"), ("1931-02-30", "2")),
        fetched(3, ("1932-01-01", "3"), series_id=None),
    ]
    ingest.load_observations(
        spark, write_tables(tmp_path, api_responses=first_batch), tmp_path / "out"
    )
    data_dir = write_tables(
        tmp_path, api_responses=[*first_batch, fetched(4, ("1929-01-01", "7"))]
    )
    for _ in range(2):
        result = ingest.load_observations(spark, data_dir, tmp_path / "out")
        assert collect_sorted_rows(result, "response_id", "position", "value") == [
            (1, 1, 1065.9),
            (1, 2, None),
            (4, 1, 7),
        ]
    quarantined = read_output_table(
        spark, tmp_path / "out", "quarantine/fetched_observations"
    )
    assert collect_sorted_rows(quarantined, "response_id", "reason") == [
        (2, "bad_date"),
        (3, "no_series_id"),
    ]


def test_interrupted_bulk_load_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    ingest.load_bulk_release(
        spark, write_tables(tmp_path, api_responses=PAGES[1:2]), output_dir
    )
    data_dir = write_tables(tmp_path, api_responses=PAGES)
    original_upsert = Table.upsert

    def interrupt_observations_upsert(table, df):
        if table.path.endswith("bulk_observations"):
            raise KeyboardInterrupt
        return original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "upsert", interrupt_observations_upsert)
        ingest.load_bulk_release(spark, data_dir, output_dir)
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "bulk_pages"), "response_id"
    ) == [(2,)]

    result = ingest.load_bulk_release(spark, data_dir, output_dir)
    assert collect_sorted_rows(result, "series_id", "value") == [
        ("A", 2),
        ("A", None),
        ("B", 4),
        ("B", 5),
        ("C", 6),
    ]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "bulk_pages"), "response_id"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "bulk_series"), "series_id"
    ) == [("A",), ("B",), ("C",)]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "bulk_sources"), "release_id", "name"
    ) == [(52, "Board")]
    assert collect_sorted_rows(
        read_output_table(spark, output_dir, "bulk_releases"), "name"
    ) == [("Accounts",)]


def test_missing_page_reports_resume_cursor(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, api_responses=[PAGES[0], PAGES[1] | {"http_status": 429}, PAGES[2]]
    )
    assert collect_sorted_rows(
        ingest.bulk_resume_points(spark, data_dir, tmp_path / "out")
    ) == [(1, 1, False, "B,2", 1)]
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path / "out", "restart_list")
    ) == [(1, 52, "B,2")]
    write_tables(tmp_path, api_responses=[PAGES[1] | {"response_id": 9}])
    assert collect_sorted_rows(
        ingest.bulk_resume_points(spark, data_dir, tmp_path / "out")
    ) == [(1, 3, True, None, 0)]
    assert (
        collect_sorted_rows(read_output_table(spark, tmp_path / "out", "restart_list"))
        == []
    )


def test_resumed_export_starts_at_cursor_key(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        series_catalog=[
            listed("A,1", release_id=1),
            listed("B", release_id=1),
            listed("C", release_id=2),
        ],
        observations=[
            make_version(
                n * 10 + month, series_id, f"2020-0{month}-01", month, "2021-01-01"
            )
            for n, series_id in enumerate(["A,1", "B", "C"])
            for month in (1, 2, 3)
        ],
    )
    pagination_cols = ("release_id", "first_cursor", "next_cursor")
    pages = collect_sorted_rows(
        ingest.export_release_pages(spark, data_dir, tmp_path / "out", page_size=2),
        *pagination_cols,
    )
    assert pages[:3] == [
        (1, "A,1,2020-01-01", "A,1,2020-03-01"),
        (1, "A,1,2020-03-01", "B,2020-02-01"),
        (1, "B,2020-02-01", None),
    ]
    assert (
        read_output_table(spark, tmp_path / "out", "release_observations").count() == 9
    )
    assert len(list(tmp_path.glob("out/release_observations/*/release_id=*"))) == 2

    def collect_exported_rows() -> list[list[tuple]]:
        tables = ("release_observations", "release_pages")
        return [
            collect_sorted_rows(read_output_table(spark, tmp_path / "out", name))
            for name in tables
        ]

    full_export = collect_exported_rows()
    for dir_name in ("elsewhere", "out"):
        resumed = ingest.export_release_pages(
            spark,
            data_dir,
            tmp_path / dir_name,
            page_size=2,
            release_id=1,
            cursor=pages[0][2],
        )
        assert collect_sorted_rows(resumed, *pagination_cols) == pages[1:3]
    assert collect_exported_rows() == full_export
    with pytest.raises(OptionError, match="release_id"):
        ingest.export_release_pages(spark, data_dir, cursor=pages[0][2])


def test_stale_response_does_not_overwrite_newer_catalog_record(spark, tmp_path):
    def make_series_response(
        response_id: int, series_id: str, title: str, last_updated: str
    ) -> dict:
        entry = listed(series_id, title=title, last_updated=last_updated)
        return make_response(response_id, "series", {"seriess": [entry]})

    data_dir = write_tables(
        tmp_path,
        series_catalog=[
            listed("A", title="listed", release_id=5),
            listed("B", title="listed"),
        ],
        api_responses=[make_series_response(1, "A", "newer", "2024-06-01 00:00:00-05")],
    )
    ingest.upsert_series_catalog(spark, data_dir, tmp_path / "out")
    second_batch = [
        make_series_response(2, "A", "stale", "2024-06-01T04:00:00Z"),
        make_series_response(3, "B", "x", "?"),
        make_series_response(4, "C", "new", "?"),
    ]
    write_tables(tmp_path, api_responses=second_batch)
    for _ in range(2):
        merged = ingest.upsert_series_catalog(spark, data_dir, tmp_path / "out")
        assert collect_sorted_rows(
            merged, "series_id", "title", "release_id", "merge_action"
        ) == [
            ("A", "newer", 5, "updated"),
            ("B", "listed", None, "kept"),
            ("C", "new", None, "inserted"),
        ]


@pytest.mark.parametrize("depth", [600, 6000, 30_000])
def test_release_tables_support_arbitrary_nesting_depth(spark, tmp_path, depth):
    node_template = (
        '{"element_id":%d,"release_id":1,"type":"header","name":"\\"}[","children":['
    )
    nested = (
        "".join(node_template % level for level in range(1, depth + 1)) + "]}" * depth
    )
    payload = '{"elements":{"9":%s,"1":%s}}' % (nested, node_template % 0 + "]}")
    malformed = [payload[:-1], payload + "]", payload.replace("[]}]}", "[,]}]}")]
    responses = [
        make_response(n, "elements", text)
        for n, text in enumerate([payload, *malformed])
    ]
    data_dir = write_tables(tmp_path, api_responses=responses)
    outcomes = collect_sorted_rows(
        ingest.triage_responses(spark, data_dir), "outcome", "entry_count"
    )
    assert outcomes == [("malformed", None)] * 3 + [("ok", 2)]
    result = ingest.load_release_tables(spark, data_dir)
    assert collect_sorted_rows(
        result, "position", "element_id", "nested_under", "depth", "child_count"
    ) == [
        *((n, n, n - 1 or None, n, int(n < depth)) for n in range(1, depth + 1)),
        (depth + 1, 0, None, 1, 0),
    ]


def test_regional_map_uses_first_date_and_last_entry_and_keeps_all_shapes(
    spark, tmp_path
):
    entries = [
        {"region": "North", "value": "1"},
        {"region": "north", "value": 2},
        {"region": "North", "value": 3},
    ]
    meta = {
        "region": "state",
        "data": {
            "2021-01-01": entries,
            "2020-01-01": [{"region": "South", "value": 9}],
        },
    }
    data_dir = write_tables(
        tmp_path,
        api_responses=[
            make_response(1, "regional", {"meta": meta}),
            make_response(2, "regional", {"meta": meta | {"region": None}}),
        ],
        region_shapes=[
            {
                "shape_id": n,
                "region_type": "state",
                "name": name,
                "properties_json": "{}",
            }
            for n, name in enumerate(["North", "South", None])
        ],
    )
    result = ingest.build_regional_maps(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(result, "shape_id", "value") == [
        (0, 3.0),
        (1, None),
        (2, None),
    ]
    assert (
        collect_sorted_rows(
            read_output_table(spark, tmp_path / "out", "regional_maps"),
            "properties_json",
        )
        == [("{}",)] * 3
    )
    assert collect_sorted_rows(
        read_output_table(spark, tmp_path / "out", "quarantine/regional_maps"), "reason"
    ) == [("no_region",)]


@pytest.mark.parametrize(
    "job",
    [
        ingest.load_categories,
        ingest.load_releases,
        ingest.load_vintage_dates,
        ingest.load_regional_values,
    ],
)
def test_rerun_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run = job(spark, odd_dir, tmp_path)
    second_run = job(spark, odd_dir, tmp_path)
    assert first_run.count() == second_run.count() > 0
    assert first_run.exceptAll(second_run).isEmpty()


def test_rerun_parses_only_new_responses(spark, tmp_path):
    def fetched(response_id: int, name: str) -> dict:
        return make_response(
            response_id, "categories", {"categories": [{"id": 1, "name": name}]}
        )

    data_dir = write_tables(
        tmp_path, categories=[], api_responses=[fetched(2, "second")]
    )
    ingest.load_categories(spark, data_dir, tmp_path / "out")
    write_tables(tmp_path, api_responses=[fetched(1, "first, but late")])
    assert collect_sorted_rows(
        ingest.load_categories(spark, data_dir, tmp_path / "out"), "name"
    ) == [("second",)]
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/out/categories").last_written(), "name"
    ) == [("first, but late",)]
