"""Test that running totals over many small groups broadcast only partition-boundary groups."""

from unittest.mock import Mock

from macroloom.operators import ranking
from macroloom.operators.sizing import get_shuffle_partitions
from tests.tables import make_df, collect_sorted_rows


def test_only_groups_spanning_partitions_are_broadcast(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(
        ranking, "materialize_for_join", Mock(wraps=ranking.materialize_for_join)
    )
    rows = [
        (n, n // 3 if n < 900 else None, n % 7 if n % 100 > 5 else None)
        for n in range(1500)
    ]
    input_df = make_df(spark, "n int, key int, x int", rows)
    expected = []
    for n, key, x in rows:
        group = [
            (m, amount)
            for m, other_key, amount in rows
            if other_key == key and amount is not None
        ]
        total = sum(amount for _, amount in group) if group else None
        expected.append((n, key, x, sum(amount for m, amount in group if m < n), total))
    assert (
        collect_sorted_rows(
            ranking.with_running_totals(input_df, ["key"], ["n"], ["x"])
        )
        == expected
    )
    assert ranking.materialize_for_join.call_args.args[
        0
    ].count() <= 2 * get_shuffle_partitions(spark)
