"""Tests for read efficiency of the warehouse, the release store and release date pagination."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_date

from macroloom.operators import joins
from macroloom.operators.release_dates import paginate_release_dates, release_scope
from macroloom.options import OptionError
from macroloom.plans import ingest, vintages
from macroloom.sources.output import Output
from macroloom.sources.release_store import ReleaseStore
from macroloom.sources.warehouse import BucketedTable
from macroloom.sql import get_job_sql
from tests.comparison import assert_matches_sql
from tests.tables import day, write_tables, listed, collect_sorted_rows, make_version


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_warehouse_reads_require_no_shuffle(spark, odd_dir, tmp_path, capsys):
    tables_before = {row.tableName for row in spark.sql("SHOW TABLES").collect()}
    vintages.publish_warehouse(spark, odd_dir, tmp_path, buckets=4)
    # Simulate a fresh catalog. The tables are external, so dropping them keeps their data files.
    for row in spark.sql(
        "SHOW TABLES LIKE 'observation_versions_*|listed_series_*'"
    ).collect():
        if row.tableName not in tables_before:
            spark.sql(f"DROP TABLE {row.tableName}")
    units_df = vintages.warehouse_latest_units(spark, "no/landed/tables", tmp_path)
    plan = explain_plan(units_df, capsys)
    assert "Exchange" not in plan and "SortMergeJoin" in plan and "Window" in plan
    assert (
        plan.count("Bucketed: true") == 2
        and "PartitionFilters: [isnotnull(is_current" in plan
    )
    assert assert_matches_sql(
        units_df, get_job_sql(vintages.warehouse_latest_units), odd_dir
    )
    query_template = (
        "SELECT obs_date, series_id, count(*) FROM observation_versions {} GROUP BY ALL"
    )
    assert "Exchange" not in explain_plan(spark.sql(query_template.format("")), capsys)
    assert "1 out of 4" in explain_plan(
        spark.sql(query_template.format("WHERE series_id = 'S1'")), capsys
    )


def test_failed_write_preserves_previous_bucketed_table(spark, tmp_path):
    table = BucketedTable(Output(spark, tmp_path), "counted")
    table.replace(spark.range(3), ["id"], ["id"], 2)
    failing_df = spark.range(5).selectExpr(
        "IF(id < 4, id, raise_error('stopped on purpose')) AS id"
    )
    with pytest.raises(Exception, match="on purpose"):
        table.replace(failing_df, ["id"], ["id"], 2)
    assert table.read().count() == spark.table("counted").count() == 3
    table.replace(spark.range(7), ["id"], ["id"], 2)
    assert table.read().count() == spark.table("counted").count() == 7
    with pytest.raises(OptionError):
        BucketedTable(Output(spark, tmp_path), "no name")


def test_page_scans_only_overlapping_segments(spark, tmp_path):
    keys = [(series, f"2020-01-{n:02d}") for series in "ABC" for n in range(2, 12)]
    data_dir = write_tables(
        tmp_path,
        observations=[
            make_version(n, *key, n, "2021-01-01") for n, key in enumerate(keys)
        ],
        series_catalog=[listed(series, release_id=7) for series in "ABC"],
    )
    ingest.build_release_store(spark, data_dir, tmp_path / "out", rows_per_segment=4)
    store = ReleaseStore(Output(spark, tmp_path / "out"))
    for cursor, limit, offset, segments, expected_cursor in [
        (None, 4, 0, [0], "A,2020-01-06"),
        ("A,2020-01-06", 1, 4, [1], "A,2020-01-07"),
        ("AA,2020-01-01", 7, 10, [2, 3, 4], "B,2020-01-09"),
        ("C,2020-01-09", 1000, 27, [6, 7], None),
        ("D,2020-01-01", 5, 30, [], None),
    ]:
        page_df, next_cursor = store.page(7, cursor, limit)
        expected = [
            (series, day(date_str), n) for n, (series, date_str) in enumerate(keys)
        ]
        assert (page_df.collect(), next_cursor) == (
            expected[offset : offset + limit],
            expected_cursor,
        )
        scanned_segments = sorted(path.split("/")[-2] for path in page_df.inputFiles())
        assert scanned_segments == [f"segment={segment}" for segment in segments]
    assert collect_sorted_rows(store.page(8)[0]) == []


def test_query_joins_only_dates_near_requested_page(spark, monkeypatch):
    join_results = []
    original_salted_join = joins.salted_join

    def salted_join_spy(*args, **kwargs) -> DataFrame:
        join_results.append(original_salted_join(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    # Four releases per day for 5,000 days; each query's date range ends on day 4,000 + id.
    calendar_df = spark.range(20_000).selectExpr(
        "id % 4 AS release_id",
        "date_from_unix_date(id DIV 4) AS release_date",
        "'-' AS release_name",
        "true AS has_data",
        "CAST(NULL AS struct<realtime_start date, realtime_end date>) AS validity",
    )
    queries_df = (
        spark.range(50)
        .withColumn("scope", release_scope(lit(None)))
        .selectExpr(
            *(
                "id AS question",
                "scope",
                "false AS without_data",
                "'desc' AS sort_order",
            ),
            "IF(id % 2 = 0, 'release_date', 'release_id') AS order_by",
            "date_from_unix_date(1) AS realtime_start",
            "date_from_unix_date(4000 + id) AS realtime_end",
            *("4 AS first_position", "5 AS last_position"),
        )
    )
    pages_df = paginate_release_dates(queries_df, calendar_df).withColumn(
        "day", unix_date("release_date")
    )
    assert collect_sorted_rows(
        pages_df, "question", "position", "release_id", "day", "match_count"
    ) == [
        (n, *row, 4 * (4000 + n))
        for n in range(50)
        for row in (
            [(4, 3, 4), (5, 3, 5)] if n % 2 else [(4, 3, 4000 + n), (5, 0, 3999 + n)]
        )
    ]
    assert sum(joined_df.count() for joined_df in join_results) <= 50 * 2 * 64
