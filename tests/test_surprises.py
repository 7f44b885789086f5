"""Test the surprise index on synthetic series against hand-computed results."""

from itertools import accumulate

import pytest

from macroloom.plans import research
from tests.tables import day, write_tables, listed, collect_sorted_rows, make_version

# Twelve monthly changes with a mean of 1 and a sample standard deviation of 2.
TREND = [4, -2, 4, -2, 3, -1, 1, 1, 1, 1, 1, 1]


def history(series_id: str, changes: list[int], last_release_date: str) -> list[dict]:
    """Build monthly observations from January 2023, all but the last released on 2024-02-01."""
    return [
        make_version(
            100 * ord(series_id) + n,
            series_id,
            f"{2023 + n // 12}-{n % 12 + 1:02d}-01",
            value,
            last_release_date if n == len(changes) else "2024-02-01",
        )
        for n, value in enumerate(accumulate(changes, initial=100))
    ]


def test_surprises_are_clipped_and_averaged_over_90_day_window(spark, tmp_path):
    scored_rows = [
        *history("A", [*TREND, 5], "2024-03-01"),
        *history("B", [*TREND, -1], "2024-03-01"),
        *history("C", [*TREND, 101], "2024-05-29"),
        *history("D", [*TREND, 3], "2024-05-30"),
    ]
    # Not scored: released before prior months, zero variance, one month too short, and a revision.
    ignored_rows = [
        *history("E", [*TREND, 5], "2024-01-31"),
        *history("F", [1] * 12 + [5], "2024-03-01"),
        *history("G", TREND, "2024-03-01"),
        make_version(1, "A", "2024-02-01", 0, "2024-04-01"),
    ]
    data_dir = write_tables(
        tmp_path,
        observations=scored_rows + ignored_rows,
        series_catalog=map(listed, "ABCDEFG"),
    )
    assert collect_sorted_rows(research.surprise_index(spark, data_dir)) == [
        (day("2024-03-01"), 2, pytest.approx(0.5), pytest.approx(0.5)),
        (day("2024-05-29"), 1, pytest.approx(3), pytest.approx(4 / 3)),
        (day("2024-05-30"), 1, pytest.approx(1), pytest.approx(2)),
    ]
