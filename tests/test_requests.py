"""Tests for request log validation, normalization and aggregation."""

from datetime import timedelta

import pytest

from macroloom.plans import requests
from macroloom.sources.output import Output
from macroloom.sql import get_job_sql
from tests.comparison import connect_duckdb
from tests.tables import NOON, make_call, day, write_tables, listed, collect_sorted_rows


def test_validation_reports_every_violation_with_its_type(spark, tmp_path):
    log = [
        make_call(
            1,
            "/x",
            {
                "category_id": 10**25,
                "tag_names": "tag1;täg2",
                "start_time": "8:5",
                "other": [],
            },
        ),
        make_call(
            2,
            "/x",
            {
                "category_id": "one",
                "limit": 2.0,
                "offset": -1,
                "sort_order": "ascending",
            },
        ),
        make_call(
            3,
            "/x",
            {
                "tag_names": "a;;b",
                "vintage_dates": "2023-01-01;2023-02-01",
                "end_time": "25:00",
            },
        ),
        make_call(4, "/x", {"season": "NSA", "limit": "any"}, service="maps"),
        make_call(5, "/x", {"season": "NSA", "limit": None}),
        make_call(6, "/x", '{"limit":', service="Main"),
        make_call(7, "/x", '{"limit":'),
        make_call(8, "/x", None, service="archive"),
    ]
    validation_df = requests.gate_requests(
        spark, write_tables(tmp_path, request_log=log * 2), tmp_path / "out"
    )
    assert [row[4] for row in collect_sorted_rows(validation_df)] == [
        [],
        ["category_id", "limit", "offset", "sort_order"],
        ["end_time", "tag_names", "vintage_dates"],
        [],
        ["season"],
        ["service"],
        ["params"],
        [],
    ]
    output = Output(spark, tmp_path / "out")
    assert collect_sorted_rows(
        output.table("accepted_requests").read(), "request_id"
    ) == [(1,), (4,), (8,)]
    quarantined_df = output.quarantine("requests").read().where("request_id = 2")
    assert collect_sorted_rows(quarantined_df, "parameter", "violation", "reason") == [
        ("category_id", "type", "must be an integer from 0"),
        ("limit", "type", "must be an integer from 0"),
        ("offset", "value", "must be an integer from 0"),
        ("sort_order", "value", "must be one of asc, desc"),
    ]
    assert (
        sum(
            row[3]
            for row in collect_sorted_rows(output.table("violation_counts").read())
        )
        == 10
    )


def test_normalization_is_idempotent(spark, tmp_path):
    params = {
        "tag_names": ["b", "a", "b"],
        "exclude_tag_names": [],
        "vintage_dates": ["2024-01-05T09:30:00", None, "2024-02-01"],
        "start_time": "2024-03-10T02:30:15",
        "date": "2024-02-30T00:00:00",
    }
    normalized_params = {
        "tag_names": "b;a;b",
        "exclude_tag_names": "",
        "vintage_dates": "2024-01-05,2024-02-01",
        "start_time": "02:30",
        "date": "2024-02-30T00:00:00",
    }
    result_df = requests.normalize_requests(
        spark,
        write_tables(
            tmp_path,
            request_log=[
                make_call(1, "/x", params),
                make_call(2, "/x", normalized_params),
            ],
        ),
    )
    assert collect_sorted_rows(result_df, "request_id", "parameter", "wire_text") == [
        (request_id, *item)
        for request_id in (1, 2)
        for item in sorted(normalized_params.items())
    ]
    assert set(collect_sorted_rows(result_df.where("request_id = 2"), "outcome")) == {
        ("unchanged",)
    }


def test_quota_window_bounds_are_inclusive(spark, tmp_path):
    offset_seconds = [-0.000001, 0, *[30] * 27, 60, 60, 60.000001]
    log = [
        make_call(
            n, "/x", None, service="archive", requested_at=NOON + timedelta(seconds=s)
        )
        for n, s in enumerate(offset_seconds)
    ]
    audit_rows = collect_sorted_rows(
        requests.quota_audit(spark, write_tables(tmp_path, request_log=log * 2))
    )
    assert [row[3:] for row in audit_rows[-4:]] == [
        (29, False, 0),
        (30, True, 0),
        (30, True, 0),
        (30, True, pytest.approx(29.999999, abs=1e-9)),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_demand_estimates_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = get_job_sql(requests.series_demand_approx, "exact_demand")
    exact_rows = connect_duckdb(data_dir).execute(query).fetchall()
    expected = [
        (*row[:3], *(pytest.approx(n, rel=0.02) for n in row[3:])) for row in exact_rows
    ]
    assert (
        collect_sorted_rows(requests.series_demand_approx(spark, data_dir)) == expected
    )
