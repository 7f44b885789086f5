"""Find periodic runs of words in documents and collapse each run to a single period."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from macroloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_words,
    rebatch_texts,
)
from macroloom.llm.columns import null_to_empty, expand_struct
from macroloom.llm.periodic_runs.tandems import find_runs
from macroloom.options import parse_count

MIN_LENGTH = 12

# Texts are batched to about this many bytes so that their shared suffix array fits in the CPU cache.
_SLICE_BYTES = 2**19

_RUN_SCHEMA = "struct<start: bigint, length: bigint, period: bigint>"


def find_periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Add ``n_words``, ``runs``, ``collapsed`` text and ``n_dropped`` word count columns.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal
    and has a ``start``, a ``length`` of at least ``min_length`` words and at least two periods, and
    its smallest ``period``. Runs may overlap or nest, and are sorted by start and then period.
    The collapsed text drops every word after the first period of a run and joins the remaining
    words with single spaces.

    Null, empty and blank texts have no words or runs and collapse to an empty string. Invalid
    UTF-8 bytes are read as U+FFFD. Each text is searched in full for all periods, whatever its
    length, using memory linear in its word count. Rows are processed independently without a
    shuffle, so duplicate rows give duplicate results and empty input returns no rows. Other
    columns, including null values, pass through unchanged unless a result column of the same name
    overwrites them.
    """
    return expand_struct(docs, periodic_runs("text", min_length))


def periodic_runs(text: Column | str, min_length: int = MIN_LENGTH) -> Column:
    """Return the ``find_periodic_runs`` results for any text column as a struct."""
    parse_count(min_length, "min_length")

    @arrow_udf(
        f"n_words bigint, runs array<{_RUN_SCHEMA}>, collapsed string, n_dropped bigint"
    )
    def detect_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches, _SLICE_BYTES):
            yield _detect_runs(texts, min_length)

    return detect_runs(make_valid_utf8(null_to_empty(text)))


def _detect_runs(texts: pa.StringArray, min_length: int) -> pa.StructArray:
    words, offsets = split_words(texts)
    runs = find_runs(_encode_symbols(words, offsets))
    start, length, period = runs[:, runs[1] >= min_length]
    # Shift the offsets to account for the sentinel that follows each text in the symbol sequence.
    symbol_offsets = offsets + np.arange(len(offsets))
    text_index = np.searchsorted(symbol_offsets, start, side="right") - 1
    run_structs = pa.StructArray.from_arrays(
        [start - symbol_offsets[text_index], length, period],
        ["start", "length", "period"],
    )
    drop_starts, drop_ends = (
        np.bincount(start - text_index + boundary, minlength=len(words) + 1)
        for boundary in (period, length)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    collapsed_offsets = lengths_to_offsets(keep_mask)[offsets]
    results = {
        "n_words": np.diff(offsets),
        "runs": to_list_array(np.searchsorted(start, symbol_offsets), run_structs),
        "collapsed": pc.binary_join(
            to_list_array(collapsed_offsets, words.filter(keep_mask)), " "
        ),
        "n_dropped": np.diff(offsets - collapsed_offsets),
    }
    return pa.StructArray.from_arrays(list(results.values()), list(results))


def _encode_symbols(words: pa.StringArray, offsets: np.ndarray) -> np.ndarray:
    """Encode words as integers, with a disjoint id range and a trailing sentinel for each text."""
    base_ids = np.arange(len(offsets) - 1) * (len(words) + 1)
    word_ids = words.dictionary_encode().indices.to_numpy()
    return np.insert(
        np.repeat(base_ids, np.diff(offsets)) + 1 + word_ids, offsets[1:], base_ids
    )
