"""Test bitmap selections and per-period tag counts against a set-based Python reference."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, transform

from macroloom.functions.core import step_function_at
from macroloom.functions.periods import OPEN_END, OPEN_START
from macroloom.jobs import JOBS
from macroloom.operators import bitmaps, selections, tag_periods, tiles
from macroloom.operators.selections import Matches, with_selection
from macroloom.sources import scratch
from tests.tables import make_call, make_df, write_tables, listed, collect_sorted_rows

BOUNDS = [
    None,
    OPEN_START,
    date(2020, 1, 1),
    date(2020, 1, 2),
    date(2022, 6, 1),
    OPEN_END,
]
PERIODS = list(product(BOUNDS, repeat=2))
QUERIES_SCHEMA = """question int, wanted array<string>, excluded array<string>, either array<string>,
    realtime_start date, realtime_end date"""


class SyntheticCatalog:
    """Series spanning multiple bitmap blocks, with a skewed, long-tailed tag distribution."""

    def __init__(self, spark):
        rng = random.Random(5)
        tag_names = [f"t{n}" for n in range(300)]
        weights = [1 / (n + 1) ** 1.4 for n in range(300)]
        ids = [f"S{n}" for n in range(bitmaps.BLOCK_SIZE + 2000)]
        pairs = [
            (id_, tag) for id_ in ids for tag in rng.choices(tag_names, weights, k=8)
        ]
        self.tags_of = {id_: set() for id_ in ids}
        for id_, tag in pairs:
            self.tags_of[id_].add(tag)
        self.validity = {id_: rng.choice(PERIODS) for id_ in ids[500:]}
        self.tags = make_df(spark, "series_id string, tag_name string", pairs)
        self.traits = self.tags.toDF("series_id", "trait")
        self.listed = make_df(
            spark,
            "series_id string, realtime_start date, realtime_end date",
            ((id_, *period) for id_, period in self.validity.items()),
        )

    def is_valid(self, series_id: str, start: date | None, end: date | None) -> bool:
        if series_id not in self.validity or not (start or end):
            return True
        valid_from, valid_to = self.validity[series_id]
        return max(valid_from or date.min, start or date.min) <= min(
            valid_to or date.max, end or date.max
        )

    def passing(self, queries: list[tuple]) -> list[tuple[int, str]]:
        return sorted(
            (query_id, id_)
            for query_id, (all_of, none_of, any_of, *period) in enumerate(queries)
            for id_, tags in self.tags_of.items()
            if tags.issuperset(all_of) and tags.isdisjoint(none_of)
            if (any_of is None or not tags.isdisjoint(any_of))
            and self.is_valid(id_, *period)
        )

    def tag_counts(self, queries: list[tuple]) -> list[tuple[int, str, int]]:
        counts = Counter(
            (n, tag) for n, id_ in self.passing(queries) for tag in self.tags_of[id_]
        )
        return sorted((*key, count) for key, count in counts.items())


@pytest.fixture(scope="module")
def catalogue(spark) -> SyntheticCatalog:
    return SyntheticCatalog(spark)


def make_queries_df(spark, queries: list[tuple]) -> DataFrame:
    df = make_df(
        spark,
        QUERIES_SCHEMA,
        ((query_id, *query) for query_id, query in enumerate(queries)),
    )
    return with_selection(df, all_of=df.wanted, none_of=df.excluded, any_of=df.either)


def collect_counts_by_query(counts_df: DataFrame, queries_df: DataFrame) -> list[tuple]:
    return collect_sorted_rows(
        counts_df.join(queries_df, "selection"), "question", "tag_name", "series_count"
    )


def capture_tag_joins(monkeypatch, target, func_name: str) -> list[DataFrame]:
    """Spy on a join function and return a list that accumulates its selection-tag join results."""
    results = []
    original_join = getattr(target, func_name)

    def spy_join(*args, **kwargs) -> DataFrame:
        joined_df = original_join(*args, **kwargs)
        if {"selection", "tag_name"} <= set(joined_df.columns):
            results.append(joined_df)
        return joined_df

    monkeypatch.setattr(target, func_name, spy_join)
    return results


SELECTIONS = [
    (*tag_filters, *period)
    for tag_filters in [
        (["t0"], [], None),
        (["t1", "t2", "t1"], ["t3", "unknown"], None),
        (["t0", "t250"], [], None),
        (["t0", "unknown"], [], None),
        (["t5"], ["t5"], None),
        ([], ["t0"], ["t7", "t9", "unknown"]),
        (["t4"], [], ["t4", "t20"]),
        (["t4"], [], []),
    ]
    for period in PERIODS[::9]
]


def test_bitmap_round_trip_preserves_distinct_values(spark):
    numbers = [0, 1, 63, 64, bitmaps.BLOCK_SIZE - 1, bitmaps.BLOCK_SIZE, 2**40 + 63]
    members_df = make_df(
        spark, "name string, number bigint", (("a", n) for n in numbers * 2)
    )
    bitmaps_df = bitmaps.to_bitmaps(members_df, ["name"])
    assert collect_sorted_rows(
        bitmaps_df.select("size", bitmaps.size_of("bitmap"))
    ) == [(1, 1), (1, 1), (5, 5)]
    assert collect_sorted_rows(bitmaps.explode_bitmaps(bitmaps_df)) == [
        (number,) for number in numbers
    ]


def test_step_function_evaluates_at_any_position(spark):
    cases = [
        (list(range(0, 2 * n, 2)), position)
        for n in range(18)
        for position in range(-1, 2 * n + 1)
    ]
    df = make_df(spark, "edges array<int>, place int", cases)
    step_values = transform("edges", lambda edge: edge + 100)
    for edges, position, actual in df.select(
        "*", step_function_at(df.edges, step_values, df.place)
    ).collect():
        assert actual == max(
            (edge + 100 for edge in edges if edge <= position), default=0
        )


@pytest.mark.parametrize("broadcast_bytes", [scratch.BROADCAST_TEXT_BYTES, 0])
def test_tag_counts_avoid_join_fan_out(spark, catalogue, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(scratch, "BROADCAST_TEXT_BYTES", broadcast_bytes)
    series_joins = capture_tag_joins(monkeypatch, selections, "lookup_join")
    bitmap_joins = capture_tag_joins(monkeypatch, selections._BitmapIndex, "join")
    queries_df = make_queries_df(spark, SELECTIONS)
    expected = catalogue.tag_counts(SELECTIONS)
    counts_df = Matches(queries_df, catalogue.traits, catalogue.listed).tag_counts(
        catalogue.tags
    )
    assert collect_counts_by_query(counts_df, queries_df) == expected
    series_rows, bitmap_rows = (
        joined_df.count() for joined_df in series_joins + bitmap_joins
    )
    assert (
        series_rows
        and bitmap_rows
        and series_rows + bitmap_rows < sum(row[2] for row in expected) / 5
    )


@pytest.fixture
def in_tiles(monkeypatch) -> None:
    monkeypatch.setattr(selections, "_MOST_PAIRS_JOINED", 0)
    monkeypatch.setattr(tiles, "SERIES_PER_SHARD", 4000)


def test_tiles_count_requested_tags_without_joins(
    spark, catalogue, monkeypatch, in_tiles
):
    joins = capture_tag_joins(monkeypatch, selections, "lookup_join")
    queries_df = make_queries_df(spark, SELECTIONS)
    requested_tags = ["t1", "t17", "unknown"]
    requested_df = queries_df.where("question % 2 = 1").select(
        "selection", lit(requested_tags).alias("needed")
    )
    matches = Matches(queries_df, catalogue.traits, catalogue.listed)
    expected = [
        row
        for row in catalogue.tag_counts(SELECTIONS)
        if row[0] % 2 == 0 or row[1] in requested_tags
    ]
    assert (
        collect_counts_by_query(
            matches.tag_counts(catalogue.tags, needed=requested_df), queries_df
        )
        == expected
    )
    assert joins == []


def test_selections_return_matching_series(spark, catalogue):
    matches = Matches(
        make_queries_df(spark, SELECTIONS), catalogue.traits, catalogue.listed
    )
    matched_df = matches.series(catalogue.tags.select("series_id").distinct())
    assert collect_sorted_rows(
        matched_df, "question", "series_id"
    ) == catalogue.passing(SELECTIONS)


def test_counts_tags_in_open_null_and_inverted_periods_without_series_join(
    spark, catalogue, monkeypatch
):
    joins = capture_tag_joins(monkeypatch, tag_periods, "salted_join")
    queries = [
        ([scope], [], None, *period)
        for scope in ("t1", "t280", "no")
        for period in PERIODS
    ]
    queries_df = make_queries_df(spark, queries)
    expected = catalogue.tag_counts(queries)
    tables = catalogue.traits, catalogue.tags, catalogue.listed
    counts_df = tag_periods.count_tags_in_periods(queries_df, *tables)
    assert collect_counts_by_query(counts_df, queries_df) == expected
    scope_tag_count = sum(
        queries[query_id][3:] == (None, None) for query_id, _, _ in expected
    )
    assert [joined_df.count() for joined_df in joins] == [
        len(PERIODS) * scope_tag_count
    ]


def test_paginated_selections_return_only_top_k_per_shard(spark, catalogue, in_tiles):
    pagination_cols = {
        "reach": lit(7),
        "order_by": lit("series_id"),
        "sort_order": lit("desc"),
    }
    queries_df = make_queries_df(spark, SELECTIONS).withColumns(pagination_cols)
    matches = Matches(queries_df, catalogue.traits, catalogue.listed)
    top_k_df = matches.series(catalogue.tags.select("series_id").distinct(), paged=True)
    top_k_rows = collect_sorted_rows(top_k_df, "question", "series_id")
    all_matches = catalogue.passing(SELECTIONS)
    for query_id in range(len(SELECTIONS)):
        actual, expected = (
            [id_ for n, id_ in rows if n == query_id]
            for rows in (top_k_rows, all_matches)
        )
        assert (
            actual[-7:] == expected[-7:]
            and set(actual) <= set(expected)
            and len(actual) <= 3 * 7
        )


def test_canonicalization_merges_periods_with_same_valid_series(spark, catalogue):
    days = [*BOUNDS, date(2019, 12, 31), *(date(2021, 3, n) for n in range(1, 4))]
    periods = list(product(days, repeat=2))
    schema = "request_id int, realtime_start date, realtime_end date"
    requests_df = make_df(
        spark, schema, ((n, *period) for n, period in enumerate(periods))
    )
    canonical_df = tag_periods.canonicalize_periods(requests_df, catalogue.listed)
    canonical_periods = [row[1:] for row in collect_sorted_rows(canonical_df)]
    representative_ids = {
        period: id_ for id_, period in catalogue.validity.items()
    }.values()
    for original, canonical in zip(periods, canonical_periods, strict=True):
        for id_ in representative_ids:
            assert catalogue.is_valid(id_, *original) == catalogue.is_valid(
                id_, *canonical
            )
    assert len({canonical_periods[periods.index((day, day))] for day in days[-3:]}) == 1


def test_related_tags_are_counted_once_for_dates_with_same_valid_series(
    spark, tmp_path, monkeypatch
):
    tag_fields = {"group_id": "gen", "created": "2020-01-01T00:00:00Z", "popularity": 1}
    data_dir = write_tables(
        tmp_path,
        series_catalog=[listed("A"), listed("B", realtime_end=date(2025, 6, 3))],
        series_tags=[
            {"series_id": id_, "tag_name": tag, **tag_fields}
            for id_ in "AB"
            for tag in "xy"
        ],
        request_log=[
            make_call(
                n,
                "/related_tags",
                {"tag_names": "x"},
                requested_at=datetime(2025, 6, n),
            )
            for n in range(1, 7)
        ],
    )
    matches_spy = Mock(wraps=Matches)
    monkeypatch.setattr("macroloom.plans.serving.tags.Matches", matches_spy)
    pages_df = JOBS["serve_related_tag_search"](spark, data_dir)
    expected = [(n, "y", 2 if n <= 3 else 1) for n in range(1, 7)]
    assert (
        collect_sorted_rows(pages_df, "request_id", "tag_name", "series_count")
        == expected
    )
    assert matches_spy.call_args.args[0].count() == 2
