"""Enhanced suffix array construction: the suffix array, its inverse and the LCP intervals.

The intervals represent the internal nodes of the suffix tree, which is never built (Abouelhoda,
Kurtz and Ohlebusch, 2004, "Replacing suffix trees with enhanced suffix arrays"). All steps are
vectorized and use memory linear in the sequence length. The last symbol must be a unique sentinel.
"""

from typing import NamedTuple

import numpy as np

# Approximate upper bound on the number of symbols read per comparison step.
_MAX_BATCH_CELLS = 2**20


class LcpIntervals(NamedTuple):
    """Suffix array ranges ``low:high`` whose longest common prefix has length ``depth``.

    The next symbol splits a range into child intervals, of which ``big_low:big_high`` is the largest.
    """

    depth: np.ndarray
    low: np.ndarray
    high: np.ndarray
    big_low: np.ndarray
    big_high: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse (the rank of each suffix) by prefix doubling.

    Each pass sorts only the suffixes that are still tied. In prose, few remain after the first words.
    """
    suffix_array = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        starts = suffix_array[tied] = suffix_array[tied][sort_order]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        ranks[starts] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied, starts = tied[is_tied], starts[is_tied]
        keys = ranks[starts] * len(symbols) + ranks[starts + prefix_length]
        prefix_length *= 2
    return suffix_array, ranks


def longest_common_extension(
    symbols: np.ndarray, first: np.ndarray, second: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length for each pair of distinct positions, scanning right (1) or left (-1).

    Indices wrap around, so the unique trailing sentinel terminates every match.
    """
    lengths, active, width = np.zeros(len(first), np.int64), np.arange(len(first)), 1
    while len(active):
        offsets = step * (lengths[active] + np.arange(width)[:, None])
        lhs, rhs = (
            symbols.take(starts[active] + offsets, mode="wrap")
            for starts in (first, second)
        )
        num_matched = np.logical_and.accumulate(lhs == rhs).sum(axis=0)
        lengths[active] += num_matched
        active = active[num_matched == width]
        width = min(2 * width, 1 + _MAX_BATCH_CELLS // (1 + len(active)))
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) with its predecessor, plus a final 0.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the
    suffixes starting at that symbol. Only the remaining (irreducible) values are computed directly,
    which reads O(n log n) symbols however repetitive the
    text is (Kärkkäinen, Manzini and Puglisi, 2009, "Permuted longest-common-prefix array").
    """
    preceding_symbols = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(preceding_symbols[1:] != preceding_symbols[:-1])
    starts = suffix_array[irreducible + 1]
    ends = np.arange(len(symbols))
    ends[starts] += longest_common_extension(
        symbols, starts, suffix_array[irreducible], 1
    )
    return np.append(np.maximum.accumulate(ends)[suffix_array] - suffix_array, 0)


def find_lcp_intervals(lcp: np.ndarray) -> LcpIntervals:
    """Find all intervals of positive depth. Each nonzero ``lcp`` entry separates two child intervals."""
    splits = np.flatnonzero(lcp)
    depth, splits = np.divmod(np.sort(lcp[splits] * len(lcp) + splits), len(lcp))
    right = _find_first_at_most(lcp, splits + 1, depth)
    left = len(lcp) - 1 - _find_first_at_most(lcp[::-1], len(lcp) - splits, depth)
    is_first = lcp[left] < depth
    is_last = lcp[right] < depth
    # Pack each child's (size, start) into one sortable integer and take the larger child at each split.
    child_keys = np.maximum(
        (splits - left) * len(lcp) + left, (right - splits) * len(lcp) + splits
    )
    big_size, big_low = np.divmod(
        np.maximum.reduceat(child_keys, np.flatnonzero(is_first)), len(lcp)
    )
    return LcpIntervals(
        depth[is_first], left[is_first], right[is_last], big_low, big_low + big_size
    )


def _find_first_at_most(
    values: np.ndarray, starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start whose value is at most the corresponding limit.

    The last value must be within every limit. Searches not resolved at their start recurse on the
    pairwise minima, so they take log n steps.
    """
    result = starts.copy()
    unresolved = np.flatnonzero(values[starts] > limits)
    if len(unresolved):
        padded = np.append(values, values[-1]) if len(values) % 2 else values
        pair_minima = np.minimum(padded[0::2], padded[1::2])
        pair_start = 2 * _find_first_at_most(
            pair_minima, (starts[unresolved] + 1) // 2, limits[unresolved]
        )
        result[unresolved] = pair_start + (values[pair_start] > limits[unresolved])
    return result
