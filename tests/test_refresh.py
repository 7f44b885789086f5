"""Tests for incremental ingestion of raw responses into published values and the search index."""

import json
import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from macroloom import Database, Table, streaming
from macroloom.plans import ingest, requests
from macroloom.sources.output import Output
from macroloom.sources.payload_files import payload_file_name
from macroloom.sources.search_index import SearchIndex
from macroloom.sources.tables import PAYLOAD_FOLDER, LandedTables
from macroloom.sql import get_job_sql
from tests.comparison import assert_matches_sql
from tests.tables import (
    make_call,
    day,
    write_tables,
    listed,
    make_response,
    collect_sorted_rows,
    make_version,
)


def save(folder: Path, name: str, content: bytes) -> Path:
    path = folder / PAYLOAD_FOLDER / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def save_responses(folder: Path, *responses: dict) -> str:
    for row in responses:
        save(
            folder,
            f"2025-06-01/{payload_file_name(row)}",
            (row["payload"] or " ").encode(),
        )
    return str(folder)


def make_observations_response(response_id: int, series_id: str, **values: str) -> dict:
    entries = [
        {"date": f"2020-{month[1:]}-01", "value": value}
        for month, value in values.items()
    ]
    return make_response(
        response_id, "observations", {"observations": entries}, series_id=series_id
    )


def make_series_response(response_id: int, series_id: str, year: int, **fields) -> dict:
    entry = listed(series_id, last_updated=f"{year}-01-01T00:00:00Z", **fields)
    return make_response(response_id, "series", {"series": [entry]})


def run_with_upsert_failure(monkeypatch, path_suffix: str, run) -> None:
    original_upsert = Table.upsert

    def failing_upsert(table, df):
        if table.path.endswith(path_suffix):
            raise RuntimeError("stopped on purpose")
        return original_upsert(table, df)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(Table, "upsert", failing_upsert)
        run()


@pytest.mark.parametrize(
    "job", [ingest.load_bulk_release, streaming.stream_collect_observations]
)
def test_raw_files_and_response_table_load_same_rows(spark, odd_dir, tmp_path, job):
    rows = pq.read_table(f"{odd_dir}/api_responses.parquet").to_pylist()
    null_status_response = make_observations_response(10**9, "S", m01="1") | {
        "http_status": None
    }
    data_dir = save_responses(tmp_path, *rows, null_status_response)
    assert assert_matches_sql(job(spark, data_dir), get_job_sql(job), odd_dir)


def test_file_name_round_trips_metadata_and_defaults_missing_fields(spark, tmp_path):
    metadata = {
        "series_id": "A/B &=+%20é?",
        "page_cursor": "",
        "release_id": 2**62,
        "run_id": 3,
    }
    full_response = make_response(
        1, "bulk", "{\n}", fetched_at=datetime(2025, 3, 9, 2, 30, 0, 5), **metadata
    )
    os.utime(save(tmp_path, "tags/response_id=2.json", b"\xff"), (86_400, 86_400))
    save(tmp_path, "tags/stray.json", b"{}")
    save(tmp_path, "tags/notes.txt", b"not a response")
    landed_tables = LandedTables(spark, save_responses(tmp_path, full_response))
    unrecognized_row, full_row, defaulted_row = sorted(
        landed_tables["api_responses"].collect()
    )
    assert full_row.asDict() == full_response | {"shape": None}
    assert defaulted_row[1:] == (
        datetime(1970, 1, 2),
        "tags",
        "tags",
        *[None] * 5,
        200,
        None,
    )
    assert (
        unrecognized_row.response_id < 0
        and unrecognized_row.http_status is None
        and "stray.json" in unrecognized_row.endpoint
    )


def test_ignored_json_fields_can_be_deeply_nested(spark, tmp_path):
    nested = "[" * 1100 + '"]"' + "]" * 1100
    entries = json.dumps([{"date": "2020-01-01", "value": "1.5"}])
    payloads = [
        f'{{"extra": {nested}, "observations": {entries}}}',
        f'{{"extra": {nested[1:]}}}',
        nested,
    ]
    data_dir = write_tables(
        tmp_path,
        api_responses=[
            make_response(n, "observations", text, series_id="S")
            for n, text in enumerate(payloads)
        ],
        request_log=[
            make_call(n, "/tags", f'{{"extra": {extra}, "limit": {limit}}}')
            for n, (extra, limit) in enumerate(
                [(nested, 5), (nested, 5.0), (nested[1:], 5)]
            )
        ],
    )
    loaded_df = ingest.load_observations(spark, data_dir, tmp_path / "out")
    assert collect_sorted_rows(loaded_df, "response_id", "value") == [(0, 1.5)]
    quarantined_df = Table(
        spark, f"{tmp_path}/out/quarantine/fetched_observations"
    ).read()
    assert collect_sorted_rows(quarantined_df, "response_id", "reason") == [
        (1, "malformed"),
        (2, "malformed"),
    ]
    validation_rows = sorted(requests.gate_requests(spark, data_dir).collect())
    assert [row[-1] for row in validation_rows] == [[], ["limit"], ["params"]]


def test_incremental_refresh_publishes_only_affected_series(
    spark, tmp_path, monkeypatch
):
    def refresh() -> list[tuple]:
        df = ingest.refresh_published_values(
            spark, str(tmp_path), tmp_path / "out", buckets=2
        )
        return [(row[0], row[1].month, *row[2:7]) for row in collect_sorted_rows(df)]

    existing_rows = [
        make_version(n, series, "2020-01-01", 10, "2020-02-01")
        for n, series in enumerate("ABC")
    ]
    write_tables(
        tmp_path, observations=existing_rows, series_catalog=[listed("A"), listed("C")]
    )
    write_tables(
        tmp_path,
        api_responses=[make_observations_response(5, "A", m01="10.0", m02="15")],
    )
    expected_initial = [
        ("A", 1, 10, 5, "confirmed", "m", None),
        ("A", 2, 15, 5, "new", "m", 50),
        ("B", 1, 10, None, "kept", None, None),
        ("C", 1, 10, None, "kept", "m", None),
    ]
    assert refresh() == expected_initial
    published_table = Table(spark, f"{tmp_path}/out/published_values")
    late_response = make_observations_response(3, "A", m02="99")
    revision = make_observations_response(6, "A", m01="5")
    failed_response = make_response(8, "bulk", None, http_status=500)
    save_responses(
        tmp_path,
        late_response,
        revision,
        make_series_response(7, "B", 2025, frequency_short="Q"),
        failed_response,
    )
    run_with_upsert_failure(monkeypatch, "out/published_values", refresh)
    assert collect_sorted_rows(published_table.read(), "value") == [
        (10,),
        (10,),
        (10,),
        (15,),
    ]
    expected_updated = [
        ("A", 1, 5, 6, "revised", "m", None),
        ("A", 2, 15, 5, "new", "m", 200),
        ("B", 1, 10, None, "kept", "q", None),
        expected_initial[3],
    ]
    assert refresh() == expected_updated
    assert set(collect_sorted_rows(published_table.last_written(), "series_id")) == {
        ("A",),
        ("B",),
    }
    quarantined_df = Table(spark, f"{tmp_path}/out/quarantine/published_values").read()
    assert collect_sorted_rows(quarantined_df, "response_id", "reason") == [
        (8, "http_error")
    ]
    files = set((tmp_path / "out").rglob("*"))
    assert refresh() == expected_updated and set((tmp_path / "out").rglob("*")) == files
    assert spark.table("published_values").count() == 4


def test_index_updates_incrementally_and_search_prunes_buckets(
    spark, tmp_path, monkeypatch
):
    def update_index() -> list[tuple]:
        return collect_sorted_rows(
            ingest.update_search_index(spark, str(tmp_path), tmp_path / "out")
        )

    catalog = [
        listed("A", title="Oak oak-price", notes="OAK", popularity=1),
        listed(
            "B",
            title="Price",
            units="tons",
            popularity=2,
            realtime_end=day("2019-01-01"),
        ),
    ]
    pairs = [("B", "oak oak"), ("B", "oak oak"), ("B", "Oak"), ("unlisted", "oak")]
    tags = [{"series_id": series_id, "tag_name": name} for series_id, name in pairs]
    write_tables(tmp_path, series_catalog=catalog, series_tags=tags, api_responses=[])
    expected_initial = [
        ("oak", "A", 2, 0, 1, 0, 2),
        ("oak", "B", 0, 0, 0, 2, 2),
        ("price", "A", 1, 0, 0, 0, 2),
        ("price", "B", 1, 0, 0, 0, 2),
        ("tons", "B", 0, 1, 0, 0, 1),
    ]
    assert update_index() == expected_initial
    stale_response = make_series_response(2, "B", 2000, title="Ash")
    write_tables(
        tmp_path,
        api_responses=[
            make_series_response(1, "A", 2025, title="Élm price"),
            stale_response,
        ],
    )
    index = SearchIndex(Output(spark, tmp_path / "out"))
    run_with_upsert_failure(monkeypatch, "search_index", update_index)
    assert collect_sorted_rows(index.postings()) == [
        row[:-1] for row in expected_initial
    ]
    assert update_index() == [
        ("oak", "B", 0, 0, 0, 2, 1),
        *expected_initial[2:],
        ("élm", "A", 1, 0, 0, 0, 1),
    ]
    assert set(collect_sorted_rows(index.table.last_written(), "series_id")) == {("A",)}
    files = set((tmp_path / "out/search_index").rglob("*"))
    update_index()
    assert set((tmp_path / "out/search_index").rglob("*")) == files

    scanned_buckets = {path.split("/")[-2] for path in index.hits("OAK").inputFiles()}
    assert (
        len(scanned_buckets)
        == 1
        < len({path.name for path in files if "key_bucket" in path.name})
    )
    results = Database(spark, str(tmp_path)).indexed_search(
        "oak, price", tmp_path / "out"
    )
    ranked_df = results.page("search_rank").select("series_id", "matched_words")
    assert ranked_df.collect() == [("B", 2), ("A", 1)]
    assert collect_sorted_rows(results.during("2020-01-01").rows, "title") == [
        ("Élm price",)
    ]
    assert collect_sorted_rows(
        results.having("units", "tons").tagged("Oak").rows, "series_id"
    ) == [("B",)]
