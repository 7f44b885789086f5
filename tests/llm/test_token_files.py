"""Test token files against full-text `tokenizers` output, and bit packing against big integers."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import jobs
from macroloom.llm.token_files import TokenFile, encoding, write_token_file
from macroloom.llm.token_files.packing import required_bits, pack, unpack
from macroloom.llm.tokenizer import get_tokenizer_path
from macroloom.options import OptionError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_df,
    write_documents,
    generate_prose,
    with_extra_columns,
)

FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 '.,!?<|>-_09aAzZsStÀàÉßÿíİΣǅJ̸̌́가",
    *(
        "'ll",
        "'RE",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</w>",
        "Straße",
        "The",
    ),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|>over.",
    *(generate_prose(n, 30 * n) for n in range(40)),
]


@pytest.fixture(scope="module")
def word_file() -> str:
    return get_tokenizer_path(jobs.PACKED_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(word_file):
    tokenizer = tokenizers.Tokenizer.from_file(word_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(word_file) -> encoding.EncodeFn:
    return encoding.build_text_encoder(Path(word_file).read_text("utf-8"))


@pytest.fixture(scope="module")
def folder(cluster_like_spark, word_file, tmp_path_factory) -> str:
    """Write a token file with multiple parts and blocks, and return its path."""
    path = f"{tmp_path_factory.mktemp('tokens')}/file"
    write_token_file(
        documents(cluster_like_spark, TEXTS), path, word_file, 2, block_tokens=2000
    )
    return path


@given(st.data(), st.integers(1, 32))
def test_bit_packing_is_contiguous_and_round_trips(data, bits):
    ids = data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=40))
    packed = pack(np.array(ids, np.uint32), bits)
    expected = sum(token_id << (i * bits) for i, token_id in enumerate(ids))
    assert packed == expected.to_bytes(-(-len(ids) * bits // 8), "little")
    start = data.draw(st.integers(0, len(ids)))
    count = data.draw(st.integers(0, len(ids) - start))
    assert unpack(packed, bits, start, count).tolist() == ids[start : start + count]


def test_bit_widths_are_minimal_and_enforced():
    assert [required_bits(max_id) for max_id in (0, 1, 2, 255, 256, 49_407)] == [
        1,
        1,
        2,
        8,
        9,
        16,
    ]
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)
    with pytest.raises(ValueError, match="do not hold"):
        unpack(b"\0\0", 9, 1, 1)


@settings(deadline=None, max_examples=1500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, text):
    assert np.frombuffer(encoder(text.encode()), "<u4").tolist() == ids_of(text)


def test_encodes_all_latin1_pairs_when_word_cache_is_full(
    word_file, ids_of, monkeypatch
):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 10)
    text = " ".join(
        chr(first) + chr(second) for first in range(256) for second in range(256)
    )
    encode = encoding.build_text_encoder(Path(word_file).read_text("utf-8"))
    assert np.frombuffer(encode(text.encode()), "<u4").tolist() == ids_of(text)


def test_packing_report_matches_reference_tokenizer(spark, tmp_path, ids_of):
    texts = [*TEXTS, generate_prose(99, 120_000)]
    ids_by_doc = [np.array([*ids_of(text), 2], "<u4") for text in texts]
    offsets = [0, *accumulate(map(len, ids_by_doc))]
    report = collect_sorted_by_id(
        jobs.pack_token_ids(spark, write_documents(tmp_path, texts))
    )
    assert report == [
        (n, offsets[n], len(ids), zlib.crc32(ids)) for n, ids in enumerate(ids_by_doc)
    ]


def test_part_files_store_two_bytes_per_id_in_document_order(folder, ids_of):
    part_files = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    blocks = [
        block
        for name in part_files
        for block in pq.read_table(f"{folder}/{name}")["packed"]
    ]
    assert len(blocks) > len(part_files) > 1
    stored_ids = np.frombuffer(b"".join(block.as_py() for block in blocks), "<u2")
    assert stored_ids.tolist() == [
        token_id for text in TEXTS for token_id in (*ids_of(text), 2)
    ]


def test_range_reads_use_only_overlapping_blocks(spark, folder, ids_of, capsys):
    token_file = TokenFile(spark, folder)
    ids = [token_id for text in TEXTS for token_id in (*ids_of(text), 2)]
    assert token_file.n_tokens == len(ids)
    for start, count in [
        (0, 1),
        (1990, 5000),
        (7, len(ids)),
        (len(ids) - 1, 9),
        (len(ids), 1),
    ]:
        assert token_file.read(start, count).tolist() == ids[start : start + count]
    assert token_file.blocks_holding(30_000, 30_001).count() == 1
    token_file.blocks_holding(30_000, 30_001).explain("formatted")
    assert "LessThan(first_token," in capsys.readouterr().out
    docs_in_range = [
        (row.doc_id, row.token_ids)
        for row in collect_sorted_by_id(token_file.documents(between=(9, 30)))
    ]
    assert docs_in_range == [(n, [*ids_of(TEXTS[n]), 2]) for n in range(9, 31)]


def test_custom_tokenizer_encodes_full_texts_and_sets_bit_width(spark, tmp_path):
    vocabulary = {"?": 0, "a b": 1, "c": 2, "d": 3, "end": 4}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "?"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.CharDelimiterSplit(",")
    tokenizer.enable_truncation(2)
    tokenizer.save(tokenizer_path := f"{tmp_path}/tiny.json")
    docs = documents(spark, ["a b,d,x,c"])
    token_file = write_token_file(docs, f"{tmp_path}/file", tokenizer_path, 4)
    assert (token_file.bits, token_file.read(0, 9).tolist()) == (3, [1, 3, 0, 2, 4])
    with pytest.raises(OptionError, match="end_id"):
        write_token_file(docs, f"{tmp_path}/other", tokenizer_path, 5)


def test_handles_null_ids_duplicate_ids_and_column_conflicts(
    spark, tmp_path, word_file
):
    def write_and_read(name: str, rows: list[tuple]) -> list:
        docs = with_extra_columns(
            make_df(spark, rows, "doc_id int, text string"), "part", "start"
        )
        token_file = write_token_file(docs, f"{tmp_path}/{name}", word_file, 2)
        return sorted(token_file.documents().collect(), key=lambda row: row.start)

    rows = [(5, "b"), (None, "c"), (5, "a a"), (-1, None), (5, "b")]
    stored_rows = write_and_read("one", rows)
    assert [row.doc_id for row in stored_rows] == [None, -1, 5, 5, 5]
    assert stored_rows == write_and_read("other", rows[::-1])


def test_rejects_incomplete_token_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenFile(spark, str(tmp_path))
