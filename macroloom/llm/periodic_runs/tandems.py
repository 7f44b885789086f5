"""Find all runs (maximal repetitions) in a sequence from its branching squares.

A square, or tandem repeat, is a substring immediately followed by a copy of itself. It is
*branching* if the next symbol breaks the period. A branching square is therefore the last square of
its run, and all the others are its left rotations (Stoye and Gusfield, 2002, "Simple and flexible
detection of contiguous repeats using a suffix tree").
"""

from collections.abc import Iterator

import numpy as np

from macroloom.llm.arrays import slice_by_weight, concat_ranges
from macroloom.llm.periodic_runs.suffix_array import (
    LcpIntervals,
    build_lcp_array,
    find_lcp_intervals,
    longest_common_extension,
    build_suffix_array,
)

_SUFFIXES_PER_STEP = 2**19


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Return all runs as an array with rows (start, length, period), sorted by start and then period.

    The last symbol must be unique. Any unique symbol also acts as a separator that runs cannot cross.
    """
    squares = np.hstack([np.empty((2, 0), np.int64), *find_branching_squares(symbols)])
    runs = np.hstack(
        [np.empty((3, 0), np.int64), *_extend_squares_to_runs(symbols, *squares)]
    )
    return runs[:, np.lexsort((runs[2], runs[0]))]


def find_branching_squares(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all branching squares in batches, as arrays with rows (end, period).

    The suffixes starting at the two halves of a branching square lie in different children of an
    LCP interval whose depth equals the period. At most one is in the largest child, so only
    suffixes in the smaller children look up the rank of the other half, each at most log n times.
    """
    suffix_array, ranks = build_suffix_array(symbols)
    intervals = find_lcp_intervals(build_lcp_array(symbols, suffix_array))
    num_candidates = (intervals.high - intervals.low) - (
        intervals.big_high - intervals.big_low
    )
    for batch in slice_by_weight(num_candidates, _SUFFIXES_PER_STEP):
        parent = LcpIntervals(
            *(np.repeat(field[batch], num_candidates[batch]) for field in intervals)
        )
        index = concat_ranges(intervals.low[batch], num_candidates[batch])
        start = suffix_array[
            np.where(
                index < parent.big_low, index, index + parent.big_high - parent.big_low
            )
        ]
        next_rank = ranks[start + parent.depth]
        prev_rank = ranks[start - parent.depth]

        is_first_half = (parent.low <= next_rank) & (next_rank < parent.high)
        period = parent.depth[is_first_half]
        end = start[is_first_half] + 2 * period
        yield np.stack([end, period])[:, symbols[end] != symbols[end - period]]

        is_second_half = (
            (parent.big_low <= prev_rank)
            & (prev_rank < parent.big_high)
            & (start >= parent.depth)
        )
        period = parent.depth[is_second_half]
        yield np.stack([start[is_second_half] + period, period])


def _extend_squares_to_runs(
    symbols: np.ndarray, end: np.ndarray, period: np.ndarray
) -> Iterator[np.ndarray]:
    """Extend the shortest square at each end into a run, then repeat for squares longer than that run.

    A longer square contained in the run only repeats its period. Extending it too would find the
    same run again, at quadratic cost on a fully periodic text.
    """
    sort_order = np.lexsort((period, end))
    end, period = end[sort_order], period[sort_order]
    while len(end):
        is_shortest = np.diff(end, prepend=-1) != 0
        run_end = end[is_shortest]
        run_period = period[is_shortest]
        scan_start = run_end - 2 * run_period - 1
        length = 2 * run_period + longest_common_extension(
            symbols, scan_start, scan_start + run_period, -1
        )
        yield np.stack([run_end - length, length, run_period])
        exceeds_run = 2 * period > length[np.cumsum(is_shortest) - 1]
        end = end[exceeds_run]
        period = period[exceeds_run]
