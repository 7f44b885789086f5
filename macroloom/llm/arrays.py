"""Shared Arrow and NumPy helpers that run on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Return consecutive slices with a total weight of about ``target_weight`` each.

    A slice may exceed the target, but by less than the weight of its last element.
    """
    bucket_ids = lengths_to_offsets(weights)[:-1] // target_weight
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def rebatch_texts(
    batches: Iterable[pa.StringArray], target_bytes: int
) -> Iterator[pa.StringArray]:
    """Split batches into chunks of about ``target_bytes``, keeping texts intact and in order."""
    for texts in batches:
        for batch_slice in slice_by_weight(
            pc.binary_length(texts).to_numpy(), target_bytes
        ):
            yield texts[batch_slice]


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )
