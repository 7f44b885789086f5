"""Test that lookups return the same rows with skewed keys and tables too large to broadcast."""

from unittest.mock import Mock

import pytest

from macroloom.jobs import JOBS
from macroloom.operators import joins
from macroloom.sources import scratch


@pytest.mark.parametrize(
    "name",
    [
        "archive_title_items",
        "release_table_values",
        "revision_quantiles_approx",
        "serve_category_links",
        "serve_entity_lookups",
    ],
)
def test_salted_join_matches_broadcast_join(spark, odd_dir, monkeypatch, name):
    broadcast_rows = JOBS[name](spark, odd_dir).collect()
    monkeypatch.setattr(scratch, "BROADCAST_TEXT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    monkeypatch.setattr(joins, "salted_join", Mock(wraps=joins.salted_join))
    salted_rows = JOBS[name](spark, odd_dir).collect()
    joins.salted_join.assert_called()
    assert broadcast_rows and sorted(map(repr, salted_rows)) == sorted(
        map(repr, broadcast_rows)
    )
