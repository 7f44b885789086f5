"""Writing and reading token files.

A token file is a directory holding one sequence of token ids in document order, split into numbered
*parts* and then into *blocks* of whole documents. A block is one row of uncompressed Parquet:

- ``packed``: the token ids, bit-packed at the minimum width that fits the vocabulary;
- ``part``, ``first_token`` and ``end_token``: the block's token range within its part;
- ``doc_ids``, from ``first_doc`` to ``last_doc``, and their ``offsets`` within the block.

``_tokens.json`` is written last and stores the bit width and the offset of each part. Any token can
be located from three offsets and a multiplication, so Parquet can skip all other blocks.
"""

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from macroloom.llm.arrays import to_list_array, lengths_to_offsets
from macroloom.llm.columns import null_to_empty
from macroloom.llm.token_files.encoding import load_tokenizer, get_shared_text_encoder
from macroloom.llm.token_files.packing import required_bits, pack, unpack
from macroloom.options import OptionError, parse_count
from macroloom.sources.files import HadoopFolder

BLOCK_TOKENS = 2**17

_METADATA_FILE = "_tokens.json"
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        **dict.fromkeys(
            ("first_token", "end_token", "first_doc", "last_doc"), pa.int64()
        ),
        **dict.fromkeys(("doc_ids", "offsets"), pa.list_(pa.int64())),
        "packed": pa.binary(),
    }
)
# A row group is the smallest unit a reader fetches, so limit each one to a few blocks.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#packed": False,
    "parquet.block.size": 2**21,
    "parquet.page.size.row.check.min": 1,
}

Batches = Iterator[pa.RecordBatch]


class TokenFile:
    """Reader for the completed token file at ``path``; exposes ``bits``, ``end_id``, ``n_tokens``."""

    def __init__(self, spark: SparkSession, path: str):
        folder = HadoopFolder(spark, path)
        if not folder.has(_METADATA_FILE):
            raise FileNotFoundError(f"no token file has been completed in {path}")
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        self.bits = metadata["bits"]
        self.end_id = metadata["end_id"]
        self._part_offsets = np.array(metadata["part_offsets"])
        self.n_tokens = int(self._part_offsets[-1])
        self._stored = _read_blocks(spark, path)

    def documents(
        self, between: tuple[int, int] | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for each document.

        ``between`` filters to an inclusive ``doc_id`` range. ``start`` is the document's global
        token offset. ``token_ids`` includes the end id and is an array or, with ``as_bytes``,
        little-endian 32-bit integers as binary. Requires no shuffle.
        """
        bits = self.bits

        def unpack_blocks(batches: Batches) -> Batches:
            for batch in batches:
                for doc_ids, doc_offsets, packed, start in zip(
                    *batch.columns, strict=True
                ):
                    offsets = doc_offsets.values.to_numpy()
                    ids = unpack(packed.as_py(), bits, 0, int(offsets[-1]))
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.values,
                            "start": start.as_py() + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "token_ids": _split_by_document(ids, offsets, as_bytes),
                        }
                    )

        blocks = self._stored
        if between is not None:
            low, high = between
            blocks = blocks.where((col("first_doc") <= high) & (col("last_doc") >= low))
        dtype = "binary" if as_bytes else "array<int>"
        docs = (
            self._placed(blocks)
            .select("doc_ids", "offsets", "packed", "start")
            .mapInArrow(
                unpack_blocks,
                f"doc_id long, start long, n_tokens long, token_ids {dtype}",
            )
        )
        return docs if between is None else docs.where(col("doc_id").between(*between))

    def read(self, start: int, count: int) -> np.ndarray:
        """Read up to ``count`` token ids from offset ``start``, across document boundaries.

        Only the blocks that overlap the range are fetched.
        """
        end = min(
            parse_count(start, "start", least=0) + parse_count(count, "count"),
            self.n_tokens,
        )
        chunks = [np.empty(0, "<u4")]
        if start < end:
            for block in sorted(self.blocks_holding(start, end).collect()):
                first = max(start, block.start)
                last = min(end, block.start + block.n_tokens)
                chunks.append(
                    unpack(block.packed, self.bits, first - block.start, last - first)
                )
        return np.concatenate(chunks)

    def blocks_holding(self, start: int, end: int) -> DataFrame:
        """Return ``start``, ``n_tokens`` and ``packed`` for blocks overlapping ``start:end``."""
        part, first_token, end_token = map(col, ("part", "first_token", "end_token"))
        offsets = self._part_offsets
        first, last = (
            np.searchsorted(offsets, [start, end - 1], side="right") - 1
        ).tolist()
        blocks = self._stored.where(
            part.between(first, last)
            & ((part > first) | (end_token > start - int(offsets[first])))
            & ((part < last) | (first_token < end - int(offsets[last])))
        )
        n_tokens = (end_token - first_token).alias("n_tokens")
        return self._placed(blocks).select("start", n_tokens, "packed")

    def _placed(self, blocks: DataFrame) -> DataFrame:
        """Add each block's global ``start`` offset. The broadcast has one row per writer task."""
        offsets = self._part_offsets
        parts = pa.table(
            {"part": np.arange(len(offsets), dtype=np.int32), "start": offsets}
        )
        joined = blocks.join(
            broadcast(blocks.sparkSession.createDataFrame(parts)), "part"
        )
        return joined.withColumn("start", col("start") + col("first_token"))


def write_token_file(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> TokenFile:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    ``tokenizer_path`` can be any file from the tokenizers library; the tokenizer adds no special
    tokens of its own. ``path`` must not exist yet. Documents are shuffled once, range-partitioned
    by id, and each task holds one block in memory at a time. A block is flushed once it reaches
    ``block_tokens`` tokens, so a very long text produces an oversized block instead of being split.

    Null or empty text encodes to just the end id, and invalid UTF-8 is replaced with U+FFFD. Null
    doc ids sort first. Rows are not deduplicated, and rows sharing a ``doc_id`` are ordered
    deterministically by their text. Other columns are ignored regardless of name. Empty input
    produces a file with no tokens.
    """
    spark = docs.sparkSession
    parse_count(block_tokens, "block_tokens")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    max_id = max(load_tokenizer(tokenizer_json).get_vocab().values())
    if parse_count(end_id, "end_id", least=0) > max_id:
        raise OptionError(f"end_id must be an id of the vocabulary, up to {max_id}")
    bits = required_bits(max_id)
    end_bytes = end_id.to_bytes(4, "little")
    encode = get_shared_text_encoder(spark, tokenizer_json)

    def pack_blocks(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        encoded = (
            (doc_id.as_py(), encode(text.as_py()) + end_bytes) for doc_id, text in rows
        )
        return _build_blocks(
            encoded, TaskContext.get().partitionId(), bits, block_tokens
        )

    text = make_valid_utf8(null_to_empty("text")).cast("binary").alias("text")
    # The hash spreads a skewed doc_id across partitions without having to sample the full text.
    sort_keys = ["doc_id", xxhash64("text")]
    (
        docs.select(col("doc_id").cast("bigint"), text)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
        .mapInArrow(pack_blocks, from_arrow_schema(_BLOCK_SCHEMA))
        .write.options(**_PARQUET_OPTIONS)
        .parquet(path)
    )
    sizes = dict(_read_blocks(spark, path).groupBy("part").max("end_token").collect())
    offsets = lengths_to_offsets(
        [sizes.get(part, 0) for part in range(max(sizes, default=-1) + 1)]
    )
    metadata = {"bits": bits, "end_id": end_id, "part_offsets": offsets.tolist()}
    HadoopFolder(spark, path).publish_text(_METADATA_FILE, json.dumps(metadata))
    return TokenFile(spark, path)


def _build_blocks(
    encoded: Iterable[tuple[int | None, bytes]], part: int, bits: int, block_tokens: int
) -> Batches:
    documents, first_token = iter(encoded), 0
    while True:
        doc_ids, offsets, buffer = [], [0], bytearray()
        for doc_id, token_bytes in documents:
            buffer += token_bytes
            doc_ids.append(doc_id)
            offsets.append(len(buffer) // 4)
            if offsets[-1] >= block_tokens:
                break
        if not doc_ids:
            return
        first_doc = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
        header = (part, first_token, first_token + offsets[-1], first_doc, doc_ids[-1])
        block = (*header, doc_ids, offsets, pack(np.frombuffer(buffer, "<u4"), bits))
        yield pa.record_batch([[value] for value in block], schema=_BLOCK_SCHEMA)
        first_token += offsets[-1]


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(path)


def _split_by_document(
    ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return to_list_array(offsets, ids.astype(np.int32))
    buffers = [
        None,
        pa.py_buffer((offsets * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
