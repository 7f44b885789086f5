"""Test periodic run detection against a brute-force search over all periods and positions."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from macroloom.llm import jobs
from macroloom.llm.periodic_runs import find_periodic_runs, tandems
from macroloom.llm.periodic_runs.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    write_documents,
    generate_prose,
    with_extra_columns,
    split_words,
)

SEQUENCES = st.lists(st.integers(1, 3), max_size=60).map(lambda symbols: [*symbols, 0])


def reference_periodic_runs(
    words: list, min_length: int = 12
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = word_ids[period:] == word_ids[:-period]
        if matches.sum() >= period:
            boundaries = np.flatnonzero(np.diff(matches, prepend=False, append=False))
            for start, end in boundaries.reshape(-1, 2).tolist():
                if end - start + period >= max(min_length, 2 * period):
                    periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def reference_run_summary(words: list[str]) -> tuple:
    runs = reference_periodic_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    texts = ("".join("{},{},{}\n".format(*run) for run in runs), collapsed(words, runs))
    return (
        len(runs),
        *longest_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def fibonacci_word(length: int) -> str:
    """Return a space-separated Fibonacci word, which has a near-maximal run count for its length."""
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array, ranks = build_suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert ranks[suffix_array].tolist() == list(range(len(symbols)))
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
        0,
        *lcp_lengths,
        0,
    ]


@settings(deadline=None)
@given(SEQUENCES)
def test_every_branching_square_is_found_once(symbols):
    squares = [
        square
        for batch in tandems.find_branching_squares(np.array(symbols))
        for square in batch.T
    ]
    assert sorted(map(tuple, squares)) == [
        (end, period)
        for end in range(len(symbols))
        for period in range(1, end // 2 + 1)
        if symbols[end - 2 * period : end - period] == symbols[end - period : end]
        and symbols[end] != symbols[end - period]
    ]


@settings(deadline=None, max_examples=300)
@given(SEQUENCES)
def test_find_runs_matches_brute_force(symbols):
    assert list(
        map(tuple, tandems.find_runs(np.array(symbols)).T)
    ) == reference_periodic_runs(symbols, 1)


def test_find_runs_handles_small_interval_batches(monkeypatch):
    monkeypatch.setattr(tandems, "_SUFFIXES_PER_STEP", 7)
    symbols = [*map(ord, fibonacci_word(400).split()), 0]
    assert list(
        map(tuple, tandems.find_runs(np.array(symbols)).T)
    ) == reference_periodic_runs(symbols, 1)


@pytest.mark.parametrize(
    ("text", "runs", "kept"),
    [
        ("go " * 11, [], "go " * 11),
        ("so " + "go\t" * 12 + "on", [(1, 12, 1)], "so go on"),
        ("a b c d e f g " * 2, [(0, 14, 7)], "a b c d e f g"),
        ("a b c d e f g a b c d e f G", [], "a b c d e f g a b c d e f G"),
        ("a b " * 6 + "c b " * 6, [(0, 12, 2), (11, 13, 2)], "a b c"),
        (("x " * 12 + "y ") * 2, [(0, 12, 1), (0, 26, 13), (13, 12, 1)], "x y"),
    ],
)
def test_detects_and_collapses_known_runs(spark, text, runs, kept):
    (row,) = find_periodic_runs(documents(spark, [text])).collect()
    assert (list(map(tuple, row.runs)), row.collapsed) == (runs, kept.strip())
    assert row.n_words - row.n_dropped == len(kept.split())


def test_repetition_report_matches_brute_force(spark, tmp_path):
    periodic_texts = [
        generate_prose(n, 40)
        + generate_prose(n + 50, n + 1) * 13
        + generate_prose(n + 99, n)
        for n in range(20)
    ]
    short_run_texts = ["go " * 8] * 2
    texts = [
        *EDGE_CASE_TEXTS,
        *short_run_texts,
        *periodic_texts,
        fibonacci_word(1500),
        generate_prose(1, 3000) * 2,
        "é 日 " * 9,
    ]
    report = collect_sorted_by_id(
        jobs.repetition_report(spark, write_documents(tmp_path, texts))
    )
    assert [row[1:8] for row in report] == [
        reference_run_summary(split_words(text)) for text in texts
    ]


def test_long_texts_are_searched_without_truncation(spark):
    distinct_words = " ".join(map(str, range(100_000)))
    docs = documents(spark, ["la " * 300_000, f"{distinct_words} {distinct_words} end"])
    assert [
        (row.runs, row.collapsed)
        for row in collect_sorted_by_id(find_periodic_runs(docs))
    ] == [
        ([(0, 300_000, 1)], "la"),
        ([(0, 200_000, 100_000)], f"{distinct_words} end"),
    ]


def test_handles_null_ids_duplicate_rows_and_column_conflicts(spark):
    docs = make_df(spark, [(None, "ha " * 20)] * 2, "doc_id bigint, text string")
    runs_df = find_periodic_runs(with_extra_columns(docs, "runs", "Collapsed", "start"))
    assert runs_df.columns[2:] == [
        "start",
        "a.`b",
        "n_words",
        "runs",
        "collapsed",
        "n_dropped",
    ]
    expected = ("extra", "extra", 20, [(0, 20, 1)], "ha", 19)
    assert [row[2:] for row in runs_df.collect()] == [expected, expected]


def test_invalid_utf8_bytes_are_treated_as_words(spark):
    docs = spark.range(1).select(unhex(lit("ff20" * 12)).cast("string").alias("text"))
    assert find_periodic_runs(docs).select("runs", "collapsed").first() == (
        [(0, 12, 1)],
        "�",
    )
