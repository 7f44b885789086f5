"""Compare range and subtree aggregates with brute-force results."""

import random

from pyspark.sql import functions as F

from macroloom.operators.rollups import aggregate_ranges
from macroloom.plans import catalog
from macroloom.sources import scratch
from macroloom.sql import get_job_sql
from tests.comparison import assert_matches_sql
from tests.tables import day, make_df, write_tables, listed, collect_sorted_rows
from tests.worked import assert_rows, parse_header


def test_aggregate_ranges_matches_brute_force(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_TEXT_BYTES", 0)
    rng = random.Random(0)
    rows = [(rng.randrange(2), rng.randrange(40), 1 << n) for n in range(60)]
    ranges = [
        (scope, low, high)
        for scope in (0, 1, 2)
        for low in range(42)
        for high in range(42)
    ]
    aggregated_df = aggregate_ranges(
        make_df(spark, "scope int, low bigint, high bigint", ranges),
        make_df(spark, "scope int, position bigint, amount bigint", rows),
        ["scope"],
        {"amount": F.sum},
    )
    assert collect_sorted_rows(aggregated_df) == [
        (
            scope,
            low,
            high,
            sum(
                n
                for row_scope, pos, n in rows
                if row_scope == scope and low <= pos <= high
            )
            or None,
        )
        for scope, low, high in ranges
    ]


def test_section_totals_count_distinct_series(spark, tmp_path):
    # Elements 6 and 7 form a parent cycle, and element 9 references a parent in another release.
    lines = [
        (1, None, None),
        (2, 1, None),
        (3, 2, "A"),
        (4, 2, "B"),
        (5, 1, "A"),
        (5, 1, "A"),
    ]
    lines += [(6, 7, "A"), (7, 6, "X"), (8, 7, "X")]
    columns = ("element_id", "parent_id", "series_id", "release_id")
    elements = [dict(zip(columns, (*line, 1))) for line in (*lines, (9, 1, "B", 2))]
    series = [
        listed("A", popularity=1, observation_start=day("1990-01-01")),
        listed("B", popularity=2, observation_start=day("2000-01-01")),
    ]
    data_dir = write_tables(tmp_path, release_elements=elements, series_catalog=series)
    expected = """element_id line_count series_count top_series_id common_start
        1 5 2 B 2000-01-01; 2 3 2 B 2000-01-01; 3 1 1 A 1990-01-01; 4 1 1 B 2000-01-01;
        5 1 1 A 1990-01-01; 6 3 2 A 1990-01-01; 7 3 2 A 1990-01-01; 8 1 1 - -;
        9 1 1 B 2000-01-01"""
    totals_df = catalog.release_table_totals(spark, data_dir)
    assert_rows(collect_sorted_rows(totals_df, *parse_header(expected)), expected)


def test_subtree_totals_match_sql_for_random_categories_with_cycles(spark, tmp_path):
    rng = random.Random(1)
    data_dir = write_tables(
        tmp_path,
        categories=[
            {"category_id": n, "name": "-", "parent_id": n - n % 50 + rng.randrange(50)}
            for n in range(3000)
            if n % 70
        ],
        series_categories=[
            {"series_id": f"S{rng.randrange(40)}", "category_id": rng.randrange(3010)}
            for _ in range(6000)
        ],
        series_catalog=[
            listed(f"S{n}", popularity=rng.choice([None, 1, 2])) for n in range(30)
        ],
    )
    job = catalog.category_subtree_totals
    assert assert_matches_sql(job(spark, data_dir), get_job_sql(job), data_dir) > 2900


def test_subtree_totals_handle_30000_levels(spark, tmp_path):
    levels = range(30_000)
    data_dir = write_tables(
        tmp_path,
        categories=[
            {"category_id": n, "name": "-", "parent_id": max(n - 1, 0)} for n in levels
        ],
        series_categories=[
            {"series_id": f"S{n % 100}", "category_id": n} for n in levels
        ],
        series_catalog=[listed("S0")],
    )
    assert collect_sorted_rows(catalog.category_subtree_totals(spark, data_dir)) == [
        (n, 30_000 - n, 1, min(30_000 - n, 100), "S0" if n <= 29_900 else None)
        for n in levels
    ]
