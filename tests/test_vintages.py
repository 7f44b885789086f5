"""Test real-time periods on small vintage histories against hand-computed results."""

import pytest

from macroloom.options import OptionError
from macroloom.plans import vintages
from macroloom.sources.output import Output
from tests.tables import (
    day,
    write_tables,
    make_response,
    collect_sorted_rows,
    make_version,
)

OPEN_END_DATE = day("9999-12-31")


def make_snapshot_response(
    response_id: int, snapshot_date: str, values: dict[str, str]
) -> dict:
    entries = [
        {"date": d, "value": value, "realtime_start": snapshot_date}
        for d, value in values.items()
    ]
    return make_response(
        response_id, "observations", {"observations": entries}, series_id="S"
    )


def test_store_truncates_overlaps_and_quarantines_inverted_periods(spark, tmp_path):
    rows = [
        make_version(1, "S", "2020-01-01", 1, "2020-02-01"),
        make_version(2, "S", "2020-01-01", 1.5, "2020-02-01"),
        make_version(3, "S", "2020-01-01", 2, "2020-03-01", "2020-02-15"),
        make_version(4, "S", "2020-01-01", ".", "2020-04-01", "2020-04-30"),
    ]
    store_df = vintages.build_observation_store(
        spark, write_tables(tmp_path, observations=rows * 2), tmp_path / "out"
    )
    assert [row[2:] for row in collect_sorted_rows(store_df)] == [
        (day("2020-02-01"), day("2020-03-31"), 1.5, True, 2),
        (day("2020-04-01"), day("2020-04-30"), None, False, 1),
    ]
    quarantined_df = (
        Output(spark, tmp_path / "out").quarantine("observation_store").read()
    )
    assert collect_sorted_rows(quarantined_df, "value", "reason") == [
        (2.0, "ends_before_start")
    ]


def test_withdrawal_supersedes_older_open_ended_version(spark, tmp_path):
    rows = [
        make_version(2, "S", "2020-01-01", 1, "2020-02-01"),
        make_version(1, "S", "2020-01-01", 2, "2020-03-01", "2020-03-31"),
    ]
    data_dir = write_tables(tmp_path, observations=rows)
    assert collect_sorted_rows(vintages.latest_release(spark, data_dir)) == []
    as_of_df = vintages.as_of_dates(
        spark, data_dir, dates="2020-01-31, 2020-2-29,2020-03-31,2020-04-01"
    )
    assert collect_sorted_rows(as_of_df, "as_of", "value") == [
        (day("2020-02-29"), 1.0),
        (day("2020-03-31"), 2.0),
    ]
    assert collect_sorted_rows(
        vintages.as_of_dates(spark, data_dir, dates=[day("2020-02-01"), None]), "value"
    ) == [(1.0,)]


@pytest.mark.parametrize("dates", ["2023-02-29", "2023-01-01;2023-02-01", "", []])
def test_rejects_invalid_dates_before_reading_input(spark, dates):
    with pytest.raises(OptionError):
        vintages.as_of_dates(spark, "/no/such/folder", dates=dates)


def test_snapshot_merge_closes_revised_versions_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        observations=[
            make_version(1, "S", "2020-01-01", "2.50", "2020-02-01"),
            make_version(2, "S", "2020-02-01", 7, "2020-03-01", "2020-03-31"),
        ],
        api_responses=[
            make_snapshot_response(
                1, "2021-01-01", {"2020-01-01": "2.5", "2020-02-01": "7"}
            ),
            make_snapshot_response(2, "2021-02-01", {"2020-01-01": "3"}),
        ],
    )
    vintages.merge_snapshots_into_history(spark, data_dir, tmp_path / "out")
    write_tables(
        tmp_path,
        api_responses=[make_snapshot_response(3, "2021-03-01", {"2020-01-01": "2.5"})],
    )
    for _ in range(2):
        history_df = vintages.merge_snapshots_into_history(
            spark, data_dir, tmp_path / "out"
        )
        assert collect_sorted_rows(
            history_df, "obs_date", "realtime_start", "realtime_end", "value"
        ) == [
            (day("2020-01-01"), day("2020-02-01"), day("2021-01-31"), 2.5),
            (day("2020-01-01"), day("2021-02-01"), day("2021-02-28"), 3.0),
            (day("2020-01-01"), day("2021-03-01"), OPEN_END_DATE, 2.5),
            (day("2020-02-01"), day("2020-03-01"), day("2020-03-31"), 7.0),
            (day("2020-02-01"), day("2021-01-01"), OPEN_END_DATE, 7.0),
        ]


def test_first_release_growth_skips_unreleased_observations(spark, tmp_path):
    rows = [
        make_version(1, "S", "2020-01-01", 100, "2020-02-01"),
        make_version(2, "S", "2020-01-01", 50, "2020-09-01"),
        make_version(3, "S", "2020-02-01", 200, "2020-06-01"),
        make_version(4, "S", "2020-03-01", 150, "2020-04-01"),
    ]
    growth_df = vintages.realtime_growth(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert [row[3:] for row in collect_sorted_rows(growth_df)] == [
        (None, None),
        (100.0, 300.0),
        (50.0, -25.0),
    ]
