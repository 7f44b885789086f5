"""Compare the generic operators with brute-force results on heavily skewed inputs."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from macroloom.operators import hierarchy
from macroloom.operators.cleaning import clean_series
from macroloom.operators.cooccurrence import find_top_related_tags
from macroloom.operators.correlation import correlations
from macroloom.operators.joins import (
    ROWS_PER_SALT,
    join_periods_to_days,
    lookup_join,
    salted_join,
)
from macroloom.operators.ranking import (
    number_rows,
    rank_rows,
    with_running_totals,
    top_n_per_group,
)
from macroloom.operators.search import search_rank_order, find_top_title_hits
from macroloom.operators.serving import fan_out_pages
from tests.tables import day, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def dice() -> random.Random:
    return random.Random(11)


def test_row_numbers_span_partitions_of_skewed_group(spark, dice):
    rows = [
        (dice.choice(["hot"] * 8 + ["cold", None]), dice.choice([None, 1, 2]), n)
        for n in range(3000)
    ]
    order = [col("score").desc_nulls_last(), "id"]
    df = make_df(spark, "name string, score int, id int", rows)
    expected = []
    for name in ("hot", "cold", None):
        group = sorted(
            (row for row in rows if row[0] == name), key=lambda r: (-(r[1] or 0), r[2])
        )
        expected += [
            (row[2], position, len(group)) for position, row in enumerate(group, 1)
        ]
    assert collect_sorted_rows(
        number_rows(df, ["name"], order), "id", "position", "group_size"
    ) == sorted(expected)
    for limit in (3, 1500):
        top_rows = collect_sorted_rows(
            top_n_per_group(df, ["name"], order, limit), "id", "position"
        )
        assert top_rows == sorted(row[:2] for row in expected if row[1] <= limit)


def test_number_rows_handles_no_group_keys_and_empty_input(spark):
    numbered_df = number_rows(spark.range(100), [], [desc("id")])
    assert collect_sorted_rows(numbered_df) == [(n, 100 - n, 100) for n in range(100)]
    assert collect_sorted_rows(number_rows(spark.range(0), [], ["id"])) == []


@pytest.mark.parametrize("largest_window", [100, 1000], ids=["sliced", "whole"])
def test_ties_share_a_rank(spark, dice, monkeypatch, largest_window):
    monkeypatch.setattr("macroloom.operators.ranking.LARGEST_WINDOW", largest_window)
    rows = [(n % 2, dice.choice([5.0] * 9 + [0.0, -0.0, 7.0]), n) for n in range(800)]
    ranked_df = rank_rows(
        make_df(spark, "g int, score double, id int", rows), ["g"], col("score"), "id"
    )
    expected = [(n, 1 + sum(h == g and t < s for h, t, _ in rows)) for g, s, n in rows]
    assert collect_sorted_rows(ranked_df, "id", "rank") == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, dice, how):
    keys = dice.choices([1, 2, 3, None], [20, 1, 1, 1], k=40 * ROWS_PER_SALT)
    left_df = make_df(spark, "id int, key int", enumerate(keys))
    right_df = make_df(
        spark, "key bigint, note string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    joined_df = salted_join(left_df, right_df, ["key"], "id", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    sizes = [
        size
        for _, size in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert max(sizes) < sum(sizes) / 2


@pytest.mark.parametrize("broadcast_bytes", [0, 1000], ids=["salted", "broadcast"])
def test_lookup_join_matches_plain_join_when_salted_or_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "macroloom.sources.scratch.BROADCAST_TEXT_BYTES", broadcast_bytes
    )
    df = spark.range(5 * ROWS_PER_SALT).withColumn("key", least("id", lit(3)))
    lookup_df = make_df(
        spark, "key bigint, note string", [(1, "cold"), (3, "hot"), (9, "unused")]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "id", "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )


def test_range_join_is_exact_for_periods_of_any_length(spark, dice):
    def random_date() -> date:
        return date(1965, 1, 1) + timedelta(dice.randrange(9000))

    starts = [random_date() for _ in range(300)]
    ends = [s + timedelta(dice.choice([-1, 0, 3, 40, 900, 2_000_000])) for s in starts]
    periods = [
        (n % 2, n, start, end) for n, (start, end) in enumerate(zip(starts, ends))
    ]
    days = {
        (n % 2, d)
        for n, d in enumerate(
            [*starts, *ends[:50], *(random_date() for _ in range(200))]
        )
    }
    joined_df = join_periods_to_days(
        make_df(
            spark, "key int, id int, realtime_start date, realtime_end date", periods
        ),
        make_df(spark, "key int, day date", days),
        ["key"],
        "day",
    )
    expected = [
        (n, d)
        for key, n, start, end in periods
        for k, d in days
        if k == key and start <= d <= end
    ]
    assert collect_sorted_rows(joined_df, "id", "day") == sorted(expected)


def test_resolve_ancestry_handles_deep_chains_orphans_and_cycles(spark, dice):
    parents = {n: n - 1 for n in range(1, 70)} | {0: None, 70: 70, 71: 9999}
    parents |= {n: 100 + (n + 1) % 20 for n in range(100, 120)}
    parents |= {n: dice.choice([3, 3, 3, *range(60, 200)]) for n in range(120, 200)}
    expected = []
    for node in parents:
        path, ancestor = [node], parents[node]
        while ancestor in parents and ancestor not in path:
            path = [ancestor, *path]
            ancestor = parents[ancestor]
        walk_end = (
            "root"
            if ancestor is None
            else "cycle" if ancestor in path else "missing_parent"
        )
        expected.append(
            (node, path, walk_end, ancestor if walk_end == "missing_parent" else None)
        )
    ancestry_df = hierarchy.resolve_ancestry(
        make_df(spark, "node int, up int", parents.items()), "node", col("up")
    )
    assert collect_sorted_rows(
        ancestry_df, "node", "path.id", "walk_end", "missing_id"
    ) == sorted(expected)


def test_traverse_chains_handles_broken_links_and_cycles(spark):
    long_chain = [(1, None, 1), *((1, n, n + 1) for n in range(1, 40))]
    broken_chain = [(2, None, 1), (2, 1, 2), (2, 3, 1)]
    cyclic_chain = [(3, None, 1), (3, 1, 2), (3, 2, 3), (3, 3, 1)]
    edges_df = make_df(
        spark,
        "chain int, node int, next int",
        [*long_chain, *broken_chain, *cyclic_chain, (4, 5, 5)],
    )
    steps = collect_sorted_rows(
        hierarchy.traverse_chains(edges_df, "chain", "node", "next"),
        "chain",
        "node",
        "step",
    )
    assert {(chain, node) for chain, node, step in steps if step is None} == {
        (2, 3),
        (4, 5),
    }
    assert all(step == (node or 0) for _, node, step in steps if step is not None)


@pytest.mark.parametrize("wide_above", [4, 1000])
def test_related_tags_are_exact_with_and_without_wide_series(spark, dice, wide_above):
    sizes = [60, 40, 25, 5, *(dice.randint(1, 4) for _ in range(50))]
    series_tags = [dice.sample([f"t{n}" for n in range(70)], size) for size in sizes]
    pair_counts = Counter(
        pair for tags in series_tags for pair in itertools.permutations(tags, 2)
    )
    ranked_by_tag = defaultdict(list)
    for (tag, other_tag), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        ranked_by_tag[tag].append((tag, other_tag, count, len(ranked_by_tag[tag]) + 1))
    tag_rows = [(f"S{n}", tag) for n, tags in enumerate(series_tags) for tag in tags]
    related_df = find_top_related_tags(
        make_df(spark, "series_id string, tag_name string", tag_rows), 3, wide_above
    )
    assert collect_sorted_rows(related_df) == sorted(
        row for rows in ranked_by_tag.values() for row in rows[:3]
    )


def test_tiled_correlations_cover_every_cell_once(spark, dice):
    dates = [date(2024, 1, n) for n in range(1, 13)]
    values = {
        f"S{n:02}": {d: 1e6 + dice.random() for d in dice.sample(dates, 9)}
        for n in range(11)
    }
    observations = [
        (series, d, value)
        for series, history in values.items()
        for d, value in history.items()
    ]
    matrix_df = correlations(
        make_df(
            spark,
            "section int, series_id string",
            [(1, series) for series in [*values, "S05x"]],
        ),
        make_df(spark, "series_id string, obs_date date, value double", observations),
        ["section"],
        tile_side=3,
    )
    expected = []
    for a, b in itertools.combinations(values, 2):
        overlap = [(values[a][d], values[b][d]) for d in values[a] if d in values[b]]
        expected.append(
            (
                1,
                a,
                b,
                len(overlap),
                pytest.approx(np.corrcoef(*zip(*overlap))[0, 1], abs=1e-8),
            )
        )
    assert collect_sorted_rows(matrix_df) == expected


def test_pruned_title_hits_include_exact_top_n(spark, dice):
    vocabulary = list("abcdefg")
    weights = [30, 20, 10, 5, 3, 1, 1]
    titles = {
        f"S{n:03}": set(dice.choices(vocabulary, weights, k=3)) for n in range(600)
    }
    popularity = {series: dice.randint(0, 5) for series in titles}
    searches = [
        (n, dice.sample(vocabulary, dice.randint(1, 4)), dice.randint(1, 6))
        for n in range(30)
    ]
    hits_df = find_top_title_hits(
        make_df(spark, "search int, words array<string>, reach int", searches),
        make_df(
            spark,
            "series_id string, title string, popularity int",
            [
                (series, " ".join(title), popularity[series])
                for series, title in titles.items()
            ],
        ),
        "search",
    )
    top_hits = collect_sorted_rows(
        top_n_per_group(hits_df, ["search"], search_rank_order(), 6),
        "search",
        "position",
        "series_id",
    )
    unpruned_count = 0
    for search_id, words, limit in searches:
        match_counts = {
            s: len(title & set(words))
            for s, title in titles.items()
            if title & set(words)
        }
        ranking = sorted(
            match_counts, key=lambda s: (-match_counts[s], -popularity[s], s)
        )
        assert [
            s for n, position, s in top_hits if n == search_id and position <= limit
        ] == ranking[:limit]
        unpruned_count += len(match_counts)
    assert hits_df.count() < unpruned_count / 3


def test_pagination_handles_deep_reversed_and_out_of_range_pages(spark):
    ranked_df = number_rows(
        spark.range(1000).withColumn("question", lit("q")), ["question"], ["id"]
    )
    pages = [
        (1, 250, 260, False),
        (2, 999, 2**52, False),
        (3, 1001, 1002, False),
        (4, 2, 3, True),
    ]
    requests_df = make_df(
        spark,
        "request_id int, first_position long, last_position long, back boolean",
        pages,
    )
    result_df = fan_out_pages(
        requests_df.withColumn("question", lit("q")), ranked_df, col("back")
    )
    assert collect_sorted_rows(result_df, "request_id", "position", "id") == [
        *((1, n, n - 1) for n in range(250, 261)),
        (2, 999, 998),
        (2, 1000, 999),
        (4, 2, 998),
        (4, 3, 997),
    ]


@pytest.mark.parametrize(
    ("columns", "rows", "expected"),
    [
        (
            "update_date string, date string, value string",
            [("x", "2022-01-01", "1")],
            1.0,
        ),
        (
            "Observation_Date date, n int, value int",
            [(day("2022-01-01"), 7, 100)],
            100.0,
        ),
        (
            "date string, y string, x float, z int",
            [("2022-01-01T08:00:00", "a", 5.0, 9)],
            5.0,
        ),
        (
            "date string, a string, b string",
            [("2022-01-01", "1", "3"), ("never", "2", "4")],
            3.0,
        ),
        (
            "date string, value double",
            [("2022-01-01", 2.0), ("2022-1-1", float("nan"))],
            None,
        ),
    ],
)
def test_clean_series_infers_columns_and_keeps_last_duplicate(
    spark, columns, rows, expected
):
    raw_df = make_df(
        spark,
        f"seq int, name string, {columns}",
        [(n, "S", *row) for n, row in enumerate(rows)],
    )
    assert collect_sorted_rows(
        clean_series(raw_df, "name", "seq"), "obs_date", "value"
    ) == [(day("2022-01-01"), expected)]


def test_clean_series_raises_without_date_column(spark):
    with pytest.raises(ValueError, match="no date column"):
        clean_series(
            make_df(spark, "seq int, name string, value int", []), "name", "seq"
        )


def test_running_totals_span_partitions_of_skewed_group(spark):
    rows = [(None if n % 10 else "rare", n, n % 7) for n in range(500)]
    totals_df = with_running_totals(
        make_df(spark, "key string, n int, x int", rows), ["key"], ["n"], ["x"]
    )
    for key, n, _, preceding_sum, total in totals_df.collect():
        assert preceding_sum == sum(
            x for other_key, m, x in rows if other_key == key and m < n
        )
        assert total == sum(x for other_key, _, x in rows if other_key == key)


def largest_partition_share(df) -> float:
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_requests_for_same_page_are_distributed_across_partitions(spark):
    page = {"question": lit("q"), "first_position": lit(1), "last_position": lit(10)}
    requests_df = spark.range(900).toDF("request_id").withColumns(page)
    ranked_df = spark.range(1, 11).selectExpr(
        "'q' AS question", "id AS position", "10 AS group_size"
    )
    assert largest_partition_share(fan_out_pages(requests_df, ranked_df)) < 0.4


def test_open_ended_range_join_distributes_hot_key_across_partitions(spark):
    period = {"realtime_start": lit(date(2020, 1, 1)), "realtime_end": lit(date.max)}
    periods_df = spark.range(10).selectExpr("id DIV 10 AS key").withColumns(period)
    as_of_df = spark.range(900).selectExpr(
        "id DIV 900 AS key", "id", "DATE '2021-01-01' AS day"
    )
    assert (
        largest_partition_share(
            join_periods_to_days(periods_df, as_of_df, ["key"], "day", spread_by="id")
        )
        < 0.4
    )
