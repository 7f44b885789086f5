"""Byte-level BPE encoding by dynamic programming over the prefixes of a text.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding the pair's bytes in isolation yields the same two tokens. Every prefix
therefore has a unique last token: among the tokens ending there, the one compatible with the last
token of the preceding prefix. An Aho-Corasick automaton finds the tokens that are suffixes of each
prefix, so merges never need to be replayed.

This module runs on executors; ``macroloom.llm.tokenizer`` applies it to columns.
"""

import json
from array import array
from collections.abc import Iterable
from functools import lru_cache, partial
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from macroloom.llm.pieces import build_char_class_table, pretokenize

_NUM_BYTE_TOKENS = 256
# A task clears its piece cache once the cached pieces and their ids exceed this many bytes.
_REMEMBERED_BYTES = 2**24
_PAIR_CACHE_SIZE = 2**16
# Maximum piece length for vectorized encoding. Longer pieces are too rare to benefit from it.
_LONGEST_IN_STEP = 64
_ID_LIST_TYPE = pa.list_(pa.int32())


class Vocabulary(NamedTuple):
    """Tokenizer lookup tables. A token's *rank* is its byte value, or 256 plus its merge index."""

    suffixes: ahocorasick.Automaton  # token bytes, as Latin-1 text -> rank
    halves: list[tuple[int, int]]  # rank -> the pair of ranks it was merged from
    merges: dict[tuple[int, int], int]  # pair of ranks -> merged rank
    ids: list[int]  # rank -> token id
    lengths: list[int]  # rank -> token length in bytes
    spellings: list[bytes]  # token id -> token bytes
    special_ids: dict[str, int]
    kinds: np.ndarray  # code point -> character class


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    _check_supported(config, path)
    byte_decoder = _byte_alphabet()
    ids = {
        token.translate(byte_decoder): id_
        for token, id_ in config["model"]["vocab"].items()
    }
    ranks = {chr(byte): byte for byte in range(_NUM_BYTE_TOKENS)}
    halves = [(byte, byte) for byte in range(_NUM_BYTE_TOKENS)]
    merges = {}
    seen_tokens = set(ranks)
    for merge in config["model"]["merges"]:
        parts = merge.split(" ") if isinstance(merge, str) else merge
        left, right = (part.translate(byte_decoder) for part in parts)
        if left not in seen_tokens or right not in seen_tokens:
            raise ValueError(
                f"the merges of {path} are not in the order of their training"
            )
        seen_tokens.add(left + right)
        pair = ranks.get(left), ranks.get(right)
        # Skip merges that are always preempted by an earlier one, as their tokens are unreachable.
        if None not in pair and _is_compatible_pair(halves, merges, *pair):
            ranks[left + right] = merges[pair] = len(halves)
            halves.append(pair)
    automaton = ahocorasick.Automaton()
    for token, rank in ranks.items():
        automaton.add_word(token, rank)
    automaton.make_automaton()
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    bytes_by_id = {id_: token.encode("latin-1") for token, id_ in ids.items()}
    bytes_by_id |= {id_: token.encode() for token, id_ in special_ids.items()}
    token_bytes = [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)]
    rank_tables = [ids[token] for token in ranks], [len(token) for token in ranks]
    return Vocabulary(
        automaton,
        halves,
        merges,
        *rank_tables,
        token_bytes,
        special_ids,
        build_char_class_table(),
    )


def _check_supported(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def _byte_alphabet() -> dict[int, int]:
    """Return a translation table from placeholder code points to byte values.

    Tokenizer files represent the space and non-printable bytes as characters starting at U+0100.
    """
    escaped_bytes = [
        byte
        for byte in range(_NUM_BYTE_TOKENS)
        if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, _NUM_BYTE_TOKENS))


def _is_compatible_pair(
    halves: list[tuple[int, int]],
    merges: dict[tuple[int, int], int],
    left: int,
    right: int,
) -> bool:
    """Check that no merge across the boundary of two tokens applies before both are complete.

    The merges that built the tokens are undone in reverse order. At each step, the two subtokens
    at the boundary must not have a merge that ranks before the one just undone. Ties go to the
    leftmost merge.
    """
    rank_limit = len(halves)
    while merges.get((left, right), rank_limit) >= rank_limit:
        if max(left, right) < _NUM_BYTE_TOKENS:
            return True
        if left > right:
            rank_limit, left = left, halves[left][1]
        else:
            rank_limit, right = right + 1, halves[right][0]
    return False


class Encoder:
    """Per-task BPE encoder that caches the token ids of each distinct piece across batches."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ids = np.array(vocabulary.ids, np.int32)
        self._lengths = np.array(vocabulary.lengths)
        self._lefts, self._rights = np.array(vocabulary.halves).T.copy()
        self._merges = pd.Index((self._lefts << 32 | self._rights)[_NUM_BYTE_TOKENS:])
        is_compatible = partial(
            _is_compatible_pair, vocabulary.halves, vocabulary.merges
        )
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(is_compatible)
        self._special = {
            text: array("i", [id_]) for text, id_ in vocabulary.special_ids.items()
        }
        special_patterns = map(
            regex.escape, sorted(self._special, key=len, reverse=True)
        )
        self._around_special = regex.compile(f"({'|'.join(special_patterns)})")
        self._forget()

    def encode(self, texts: Iterable[str], with_special: Iterable[bool]) -> list[bytes]:
        """Encode each text as packed 32-bit token ids.

        ``with_special`` has one flag per text that controls whether special tokens are recognized.
        """
        split_texts = [
            (
                self._around_special.split(text)
                if allow_special and self._special
                else [text]
            )
            for text, allow_special in zip(texts, with_special, strict=False)
        ]
        ordinary_ids = iter(
            self._encode_ordinary(
                [part for parts in split_texts for part in parts[::2]]
            )
        )
        return [
            b"".join(
                self._special[part] if i % 2 else next(ordinary_ids)
                for i, part in enumerate(parts)
            )
            for parts in split_texts
        ]

    def _forget(self) -> None:
        self._pieces, self._piece_ids = pa.array([], pa.large_binary()), pa.array(
            [], _ID_LIST_TYPE
        )

    def _encode_ordinary(self, texts: list[str]) -> list[np.ndarray]:
        if self._pieces.nbytes + self._piece_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        pieces, piece_offsets = pretokenize(texts, self._vocabulary.kinds)
        # Dictionary encoding preserves first-seen order, so cached pieces keep their indices.
        num_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        self._pieces = dict_array.dictionary
        new_ids = self._encode_pieces(self._pieces[num_cached:])
        self._piece_ids = pa.concat_arrays([self._piece_ids, new_ids])
        id_lists = self._piece_ids.take(dict_array.indices[num_cached:])
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        return [ids[start:end] for start, end in pairwise(offsets[piece_offsets])]

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(pieces).to_numpy() > _LONGEST_IN_STEP
        short_ids = self._encode_in_step(pieces.filter(~is_long).to_pylist())
        long_ids = pa.array(
            map(self._encode_alone, pieces.filter(is_long).to_pylist()), _ID_LIST_TYPE
        )
        return pa.concat_arrays([short_ids, long_ids]).take(
            is_long.argsort(kind="stable").argsort()
        )

    def _encode_alone(self, piece: bytes) -> list[int]:
        """Encode one piece by finding the last token of each prefix, then backtracking."""
        lengths = self._vocabulary.lengths
        last_ranks = array("i")
        for end, rank in self._vocabulary.suffixes.iter(piece.decode("latin-1")):
            if end == len(last_ranks):
                prev_end = end - lengths[rank]
                if prev_end < 0 or self._is_compatible(last_ranks[prev_end], rank):
                    last_ranks.append(rank)
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(self._vocabulary.ids[last_ranks[end]])
            end -= lengths[last_ranks[end]]
        return ids[::-1]

    def _encode_in_step(self, pieces: list[bytes]) -> pa.ListArray:
        """Encode many pieces at once with a vectorized version of ``_encode_alone``.

        The pieces are concatenated, and each iteration resolves all prefixes of one length.
        """
        piece_lengths = np.fromiter(map(len, pieces), int, len(pieces))
        offsets = np.append(0, piece_lengths.cumsum())
        matches = self._vocabulary.suffixes.iter(b"".join(pieces).decode("latin-1"))
        match_ranks = np.fromiter(map(itemgetter(1), matches), int)
        # Matches ending at the same byte come longest first, so a single-byte token ends each group.
        match_offsets = np.append(0, np.flatnonzero(match_ranks < _NUM_BYTE_TOKENS) + 1)
        last_ranks = np.zeros(offsets[-1], int)
        for prefix_length in range(1, piece_lengths.max(initial=0) + 1):
            ends = offsets[:-1][piece_lengths >= prefix_length] + prefix_length - 1
            candidate_indices = match_offsets[ends]
            while len(ends):
                last_ranks[ends] = ranks = match_ranks[candidate_indices]
                lengths = self._lengths[ranks]
                is_valid = lengths == prefix_length
                has_prev = lengths < prefix_length
                prev_ranks = last_ranks[ends[has_prev] - lengths[has_prev]]
                is_valid[has_prev] = self._are_compatible(prev_ranks, ranks[has_prev])
                ends = ends[~is_valid]
                candidate_indices = candidate_indices[~is_valid] + 1

        is_token_end = np.zeros(len(last_ranks), bool)
        starts, ends = offsets[:-1], offsets[1:] - 1
        while len(ends):
            is_token_end[ends] = True
            ends = ends - self._lengths[last_ranks[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        token_ends = np.flatnonzero(is_token_end)
        token_offsets = np.searchsorted(token_ends, offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            token_offsets, self._ids[last_ranks[token_ends]]
        )

    def _are_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Run a vectorized ``_is_compatible_pair``, checking each distinct pair only once."""
        codes, unique_pairs = pd.factorize(left << 32 | right)
        left, right = np.divmod(unique_pairs, 1 << 32)
        is_compatible = np.ones(len(unique_pairs), bool)
        pending = np.arange(len(unique_pairs))
        rank_limit = np.inf
        while len(pending):
            merge_index = self._merges.get_indexer(left << 32 | right)
            has_conflict = (merge_index >= 0) & (
                merge_index + _NUM_BYTE_TOKENS < rank_limit
            )
            is_compatible[pending[has_conflict]] = False
            is_pending = ~has_conflict & (np.maximum(left, right) >= _NUM_BYTE_TOKENS)
            pending = pending[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            undo_left = left, self._rights[left], right
            undo_right = right + 1, left, self._lefts[right]
            rank_limit, left, right = np.where(left > right, undo_left, undo_right)
        return is_compatible[codes]
