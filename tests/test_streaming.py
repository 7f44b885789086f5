"""Streaming results match batch results regardless of arrival order, batch size or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from macroloom import streaming
from macroloom.sources.output import Table
from macroloom.sources.tables import LandedTables
from macroloom.streaming.quota import live_quota_alerts
from macroloom.streaming.windows import EventArchive
from tests.tables import (
    NOON,
    make_call,
    day,
    write_tables,
    listed,
    make_response,
    collect_sorted_rows,
    make_version,
)


@pytest.fixture
def state_figures(monkeypatch):
    """Return a function that lists the latest query's state operator metrics per micro-batch."""
    queries = []
    original_start = DataStreamWriter.start

    def spy_start(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    return lambda: [
        op for progress in queries[-1].recentProgress for op in progress.stateOperators
    ]


def test_late_version_splits_period_and_correction_merges_it(spark, tmp_path):
    def ingest_versions(*rows: dict) -> list[tuple]:
        history_df = streaming.stream_vintage_history(
            spark, write_tables(tmp_path, observations=rows), tmp_path / "out"
        )
        return [
            (start.month, value)
            for start, value in collect_sorted_rows(
                history_df, "realtime_start", "value"
            )
        ]

    def make_vintage(row_id: int, month: int, value: int) -> dict:
        return make_version(row_id, "S", "2020-01-01", value, f"2020-0{month}-01")

    assert ingest_versions(make_vintage(1, 2, 5), make_vintage(3, 4, 5)) == [(2, 5.0)]
    assert ingest_versions(make_vintage(2, 3, 6)) == [(2, 5.0), (3, 6.0), (4, 5.0)]
    assert ingest_versions(make_vintage(4, 3, 5)) == [(2, 5.0)]


def test_processes_files_with_old_modification_times(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, observations=[make_version(1, "S", "2020-01-01", 5, "2020-02-01")]
    )
    streaming.stream_vintage_history(spark, data_dir, tmp_path / "out")
    write_tables(
        tmp_path, observations=[make_version(2, "S", "2020-01-01", 6, "2020-03-01")]
    )
    last_year = time.time() - timedelta(days=365).total_seconds()
    os.utime(tmp_path / "observations.parquet/part-1.parquet", (last_year, last_year))
    assert (
        streaming.stream_vintage_history(spark, data_dir, tmp_path / "out").count() == 2
    )


def test_withdrawal_deletes_weekly_aggregate(spark, tmp_path):
    rows = [
        make_version(1, "D", "2024-01-07", 1, "2024-02-01"),
        make_version(2, "D", "2024-01-08", 2, "2024-02-01"),
    ]
    data_dir = write_tables(
        tmp_path, series_catalog=[listed("D", "d")], observations=rows
    )
    assert (
        streaming.stream_period_aggregates(spark, data_dir, tmp_path / "out").count()
        == 2
    )
    write_tables(
        tmp_path,
        observations=[
            make_version(3, "D", "2024-01-08", 2, "2024-02-01", "2024-03-01")
        ],
    )
    weekly_df = streaming.stream_period_aggregates(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(weekly_df) == [
        ("D", day("2024-01-07"), 1, 1.0, 1.0, 1.0)
    ]


def test_polling_stream_processes_new_files(spark, tmp_path):
    history_table = Table(spark, f"{tmp_path}/out/vintage_history")

    def wait_for_periods(count: int) -> None:
        deadline = time.monotonic() + 120
        while not (history_table.exists() and history_table.read().count() == count):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    data_dir = write_tables(
        tmp_path, observations=[make_version(1, "S", "2020-01-01", 5, "2020-02-01")]
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        job = streaming.stream_vintage_history
        future = pool.submit(job, spark, data_dir, tmp_path / "out", poll_seconds=1)
        try:
            wait_for_periods(1)
            write_tables(
                tmp_path,
                observations=[make_version(2, "S", "2020-01-01", 6, "2020-03-01")],
            )
            wait_for_periods(2)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "request_log.parquet").mkdir()
    assert (
        collect_sorted_rows(streaming.stream_quota_windows(spark, str(tmp_path))) == []
    )


def test_live_alerts_deduplicate_requests(spark, tmp_path):
    burst = [
        make_call(
            n, "/x", None, service="archive", requested_at=NOON + timedelta(seconds=n)
        )
        for n in range(31)
    ]
    write_tables(tmp_path, request_log=burst[:20])
    data_dir = write_tables(tmp_path, request_log=burst[10:])
    utc_spark = spark.newSession()
    utc_spark.conf.set("spark.sql.session.timeZone", "UTC")
    alerts_df = live_quota_alerts(
        LandedTables(utc_spark, data_dir).stream("request_log", 1), "1 hour"
    )
    writer = (
        alerts_df.writeStream.format("memory").queryName("alerts").outputMode("update")
    )
    writer.option("checkpointLocation", str(tmp_path / "progress")).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert (
        collect_sorted_rows(utc_spark.table("alerts"))
        == collect_sorted_rows(streaming.stream_quota_windows(spark, data_dir))
        != []
    )


def test_small_batch_reads_only_affected_state_and_compacts_only_affected_bucket(
    spark, tmp_path, monkeypatch, state_figures
):
    monkeypatch.setattr("macroloom.sources.output.MAX_CHANGE_FOLDERS", 1)
    rows = [
        make_version(n, f"S{n}", obs_date, n, "2020-02-01")
        for n in range(40)
        for obs_date in ("2010-01-01", "2020-01-01", "2020-01-02")
    ]
    streaming.stream_vintage_history(
        spark, write_tables(tmp_path, observations=rows), tmp_path / "out"
    )
    scanned_buckets = set()
    original_read = Table._read

    def spy_read(*args):
        df = original_read(*args)
        scanned_buckets.update(path.split("/")[-2] for path in df.inputFiles())
        return df

    monkeypatch.setattr(Table, "_read", spy_read)
    monkeypatch.setattr(Table, "read", lambda table: None)
    revision = make_version(99, "S7", "2020-01-01", 70, "2020-03-01")
    data_dir = write_tables(tmp_path, observations=[*[revision] * 5000, rows[0]])
    streaming.stream_vintage_history(spark, data_dir, tmp_path / "out")
    monkeypatch.undo()
    (state_metrics,) = state_figures()
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (80, 1)
    assert 2 <= state_metrics.customMetrics["rocksdbGetCount"] <= 4
    assert len(list(tmp_path.glob("out/vintage_history/*1-full/key_bucket=*"))) > 10
    assert len(scanned_buckets) == 1
    assert {
        path.name for path in tmp_path.glob("out/*/*3-changes/key_bucket=*")
    } == scanned_buckets
    history_table = Table(spark, f"{tmp_path}/out/vintage_history")
    assert (history_table.read().count(), history_table.last_written().count()) == (
        121,
        2,
    )


def test_late_update_is_counted_without_overwriting_latest_record(spark, tmp_path):
    def ingest_updates(
        response_id: int, *updates: tuple[str, str | None]
    ) -> list[tuple]:
        entries = [
            listed("S", title=title, last_updated=updated_at)
            for title, updated_at in updates
        ]
        response = make_response(
            response_id, "series", {"series": entries}, endpoint="/series/updates"
        )
        data_dir = write_tables(tmp_path, api_responses=[response])
        latest_df = streaming.stream_series_updates(spark, data_dir, tmp_path / "out")
        return collect_sorted_rows(latest_df, "title", "update_count")

    assert ingest_updates(5, ("new", "2024-03-05T14:30:00Z")) == [("new", 1)]
    late_updates = [("same", "2024-03-05 08:30:00-06"), ("old", "2024-03-05T01:00:00Z")]
    assert ingest_updates(2, *late_updates, ("older", "2023-01-01T00:00:00Z")) == [
        ("new", 3)
    ]
    assert ingest_updates(6, ("undated", None)) == [("new", 3)]
    quarantined_df = Table(spark, f"{tmp_path}/out/quarantine/series_updates").read()
    assert collect_sorted_rows(quarantined_df, "response_id", "reason") == [
        (6, "entry_without_last_updated")
    ]


def test_weekly_windows_close_once_and_late_rows_emit_corrections(
    spark, tmp_path, monkeypatch, state_figures
):
    def ingest_versions(*rows: tuple) -> list[tuple]:
        versions = [make_version(row_id, "D", *fields) for row_id, *fields in rows]
        data_dir = write_tables(tmp_path, observations=versions)
        weekly_df = streaming.stream_closed_weeks(spark, data_dir, tmp_path / "out")
        return [
            (str(end), total)
            for end, total in collect_sorted_rows(weekly_df, "week_end", "sum_value")
        ]

    write_tables(tmp_path, series_catalog=[listed("D", "d")])
    old_row = (1, "2020-01-01", 9, "2024-02-01")
    sunday_row = (2, "2024-01-07", 1, "2024-02-01")
    closed_weeks = [("2020-01-05", 9), ("2024-01-07", 1)]
    monday_rows = (3, "2024-01-08", 2, "2024-02-01"), (4, "2024-01-15", 3, "2024-02-01")
    assert ingest_versions(old_row, sunday_row, *monday_rows) == closed_weeks
    assert sum(op.numRowsTotal for op in state_figures()[-2:]) == len(monday_rows)

    scanned_partitions = set()
    original_around = EventArchive.around

    def spy_around(*args):
        df = original_around(*args)
        scanned_partitions.update(path.split("/")[-2] for path in df.inputFiles())
        return df

    monkeypatch.setattr(EventArchive, "around", spy_around)
    late_row = (5, "2024-01-02", 10, "2024-02-01")
    on_time_row = (6, "2024-01-09", 5, "2024-02-01")
    closed_weeks[1:] = [("2024-01-07", 11), ("2024-01-14", 7)]
    assert (
        ingest_versions(late_row, on_time_row, (7, "2024-01-22", 0, "2024-02-01"))
        == closed_weeks
    )
    assert (
        len(scanned_partitions)
        == 1
        < len(list(tmp_path.glob("out/weekly_ledger_events/from_day=*")))
    )
    assert (
        ingest_versions(sunday_row, (8, "2020-01-01", 9, "2024-02-01", "2024-03-01"))
        == closed_weeks[1:]
    )
    ledger_df = Table(spark, f"{tmp_path}/out/weekly_ledger").read()
    assert [
        row[2:]
        for row in collect_sorted_rows(
            ledger_df, "start", "batch", "entry", "sum_value"
        )
    ] == [
        ("closed", 9),
        ("corrected", None),
        ("closed", 1),
        ("corrected", 11),
        ("closed", 7),
    ]


def test_late_request_triggers_quota_alert_for_closed_window(spark, tmp_path):
    def make_archive_call(request_id: int, offset_seconds: int) -> dict:
        requested_at = NOON + timedelta(seconds=offset_seconds)
        return make_call(
            request_id, "/x", None, service="archive", requested_at=requested_at
        )

    data_dir = write_tables(
        tmp_path, request_log=[make_archive_call(n, 0) for n in range(29)]
    )
    write_tables(tmp_path, request_log=[make_archive_call(50, 660)])
    assert (
        collect_sorted_rows(
            streaming.stream_closed_quota_windows(spark, data_dir, tmp_path / "out")
        )
        == []
    )
    write_tables(
        tmp_path, request_log=[make_archive_call(0, 0), make_archive_call(51, 59)]
    )
    # Increasing the watermark delay does not reopen the closed one-minute window.
    alerts_df = streaming.stream_closed_quota_windows(
        spark, data_dir, tmp_path / "out", delay_seconds=9000
    )
    assert collect_sorted_rows(alerts_df) == [(1, "archive", NOON, 30, 0)]
