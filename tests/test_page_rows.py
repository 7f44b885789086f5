"""Test that observation pages are joined as arrays and exploded only at the end."""

from datetime import date, timedelta
from unittest.mock import Mock

from macroloom.operators.paging import fetch_page_rows
from tests.tables import make_df, collect_sorted_rows

ROWS_SCHEMA = (
    "release_id bigint, position bigint, series_id string, obs_date date, value double"
)
PAGES_SCHEMA = "question int, release_id bigint, first_position bigint, size bigint, rows_total bigint"


def test_pages_spanning_series_and_blocks_are_enriched_before_explode(spark):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(300)]
    rows = [(series_id, day, float(day.day)) for series_id in "AB" for day in days]
    page_requests = [
        (1, 256),
        (1, 300),
        (250, 100),
        (301, 1),
        (590, 2**52),
        (600, 1),
        (601, 5),
    ]
    numbered_df = make_df(
        spark, ROWS_SCHEMA, ((1, n, *row) for n, row in enumerate(rows, 1))
    )
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        ((n, 1, *page, len(rows)) for n, page in enumerate(page_requests)),
    )
    expected = []
    for query_id, (start, size) in enumerate(page_requests):
        page, remaining = rows[start - 1 :][:size], rows[start - 1 :][size:]
        cursor = f"{remaining[0][0]},{remaining[0][1]}" if remaining else None
        expected += [
            (query_id, n, *row, cursor, bool(remaining))
            for n, row in enumerate(page, 1)
        ]
    enrich = Mock(side_effect=lambda df: df)
    columns = (
        "question",
        "position",
        "series_id",
        "obs_date",
        "value",
        "next_cursor",
        "has_more",
    )
    assert (
        collect_sorted_rows(fetch_page_rows(pages_df, numbered_df, enrich), *columns)
        == expected
    )
    assert enrich.call_args.args[0].count() <= 3 * len(page_requests)
