"""BPE encoding and decoding of columns, producing the same ids as the tokenizers library."""

import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct, transform

from macroloom.llm.bpe import Encoder, Vocabulary, read_vocabulary
from macroloom.llm.columns import null_to_empty
from macroloom.options import OptionError

DEFAULT_FILE = "byte_bpe_50k.json"

# Batches are processed in slices of roughly this size to limit the ids a task holds in memory.
_SLICE_BYTES = 2**21

Batches = Iterator[pa.Array]


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise OptionError("name a tokenizer file, or its folder in TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """A byte-level BPE tokenizer whose lookup tables (a few megabytes) are broadcast once.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. Each row is
    processed independently, without a shuffle, in time linear in its length. Text is never
    truncated and rows are not deduplicated. Null text is treated as empty and has no tokens.
    Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        vocabulary = read_vocabulary(path or get_tokenizer_path(DEFAULT_FILE))
        self._tables = spark.sparkContext.broadcast(tuple(vocabulary))

    def encode(self, text: Column | str, with_special: bool = True) -> Column:
        """Encode text to token ids. Without ``with_special``, special tokens are plain text."""
        tables = self._tables

        @arrow_udf("array<int>")
        def encode_texts(batches: Batches) -> Batches:
            encode = Encoder(Vocabulary(*tables.value)).encode
            for texts in _slice_batches(batches):
                yield _to_id_lists(encode(texts.to_pylist(), repeat(with_special)))

        return encode_texts(_sanitize_text(text))

    def count(self, text: Column | str) -> Column:
        """Count the tokens ``encode`` would produce, without sending the ids back to the JVM."""
        tables = self._tables

        @arrow_udf("bigint")
        def count_tokens(batches: Batches) -> Batches:
            encode = Encoder(Vocabulary(*tables.value)).encode
            for texts in _slice_batches(batches):
                ids = _to_id_lists(encode(texts.to_pylist(), repeat(True)))
                yield ids.value_lengths().cast(pa.int64())

        return count_tokens(_sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, including special tokens.

        Null and unknown ids are skipped, a null array is treated as empty, and incomplete UTF-8
        sequences are replaced with U+FFFD.
        """
        tables = self._tables

        @arrow_udf("string")
        def decode_ids(batches: Batches) -> Batches:
            token_bytes = pa.array(Vocabulary(*tables.value).spellings)
            for id_lists in _slice_batches(batches):
                yield _decode_ids(id_lists, token_bytes)

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded``."""
        tables = self._tables

        @arrow_udf("struct<token_ids: array<int>, decoded: string>")
        def encode_and_decode(batches: Batches) -> Batches:
            vocabulary = Vocabulary(*tables.value)
            encode = Encoder(vocabulary).encode
            token_bytes = pa.array(vocabulary.spellings)
            for texts in _slice_batches(batches):
                ids = _to_id_lists(encode(texts.to_pylist(), repeat(True)))
                fields = [ids, _decode_ids(ids, token_bytes)]
                yield pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

        return encode_and_decode(_sanitize_text(text))

    def encode_segments(self, segments: Column) -> Column:
        """Encode each ``(text, with_special)`` struct in an array to its own array of token ids.

        A null input array produces an empty result.
        """
        tables = self._tables

        @arrow_udf("array<array<int>>")
        def encode_segment_lists(batches: Batches) -> Batches:
            encode = Encoder(Vocabulary(*tables.value)).encode
            for segment_lists in _slice_batches(batches):
                texts, flags = (
                    field.to_pylist() for field in segment_lists.flatten().flatten()
                )
                offsets = pc.subtract(segment_lists.offsets, segment_lists.offsets[0])
                yield pa.ListArray.from_arrays(
                    offsets, _to_id_lists(encode(texts, flags))
                )

        return encode_segment_lists(
            transform(
                segments, lambda seg: struct(_sanitize_text(seg.text), seg.with_special)
            )
        )


def _sanitize_text(text: Column | str) -> Column:
    return make_valid_utf8(null_to_empty(text))


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        rows_per_slice = 1 + len(batch) * _SLICE_BYTES // max(
            batch.nbytes, _SLICE_BYTES
        )
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _to_id_lists(packed: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed), np.int32)
    offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _decode_ids(id_lists: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.StringArray:
    ids = id_lists.flatten()
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(is_known, ids, None)).fill_null(b"")
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
    return pa.array(
        [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
    )
