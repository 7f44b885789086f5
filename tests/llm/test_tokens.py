"""Test BPE against the `tokenizers` library, and token statistics against a Python reference."""

import hashlib
import itertools
import json
import math
import os
import random
import struct
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.llm import bpe, jobs, token_counts
from macroloom.llm.bpe import Encoder, read_vocabulary
from macroloom.llm.pieces import build_char_class_table, pretokenize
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

TOKENIZER_EDGE_CASES = [
    "it's they'RE we'll 'tis ''s x'd",
    "a<|endoftext|> b  <|endoftext|><|endoftext|><|endoftext",
    "x" * 30_000,
    "=-" * 500 + " " * 700 + "\n" * 301 + "1234567890" * 40,
    "\U000323b0's \U00011de0's \U0001e5d0's",
    generate_prose(0, 20_000),
]


def encode_to_ids(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        list(memoryview(ids).cast("i"))
        for ids in encoder.encode(texts, [True] * len(texts))
    ]


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> Encoder:
    return Encoder(read_vocabulary(tokenizer_file))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \n\t\0'stdrevlm.1é")))
def test_batch_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encode_to_ids(encoder, texts) == [library.encode(text).ids for text in texts]


def test_pretokenize_matches_reference_on_short_texts(library):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product(" \n'sl1\0", repeat=length)
    ]
    pieces, offsets = pretokenize(texts, build_char_class_table())
    for text, (start, end) in zip(texts, itertools.pairwise(offsets), strict=True):
        spans = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert pieces[start:end].to_pylist() == [text[a:b].encode() for a, b in spans]


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 0)
    for texts in (TOKENIZER_EDGE_CASES, [], TOKENIZER_EDGE_CASES[::-1]):
        assert encode_to_ids(encoder, texts) == [
            library.encode(text).ids for text in texts
        ]


@pytest.mark.parametrize("longest_in_step", [0, 5, 64])
@pytest.mark.parametrize("seed", range(5))
def test_overlapping_and_unreachable_merges(
    tokenizer_file, tmp_path, monkeypatch, seed, longest_in_step
):
    monkeypatch.setattr(bpe, "_LONGEST_IN_STEP", longest_in_step)
    # Generate random merge rules over a two-letter alphabet so that most of them overlap.
    with open(tokenizer_file, encoding="utf-8") as file:
        config = json.load(file)
    vocab = {token: id_ for token, id_ in config["model"]["vocab"].items() if id_ < 256}
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if len(merged := "".join(pair)) <= 6 and merged not in vocab:
            vocab[merged] = len(vocab)
            tokens.append(merged)
            merges.append(pair)
    config["model"] |= {"vocab": vocab, "merges": merges}
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    bpe_encoder = Encoder(read_vocabulary(path))
    reference = tokenizers.Tokenizer.from_file(str(path))
    for length in range(1, 11):
        texts = list(map("".join, itertools.product("ab", repeat=length)))
        assert encode_to_ids(bpe_encoder, texts) == [
            reference.encode(text).ids for text in texts
        ]


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(
            os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
        )


def test_column_functions_encode_count_and_decode(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, *["again"] * 900]
    docs = with_extra_columns(documents(spark, texts), "ids")
    encoded_df = docs.withColumns(
        {"ids": tokenizer.encode("text"), "n": tokenizer.count("text")}
    )
    rows = collect_sorted_by_id(encoded_df.withColumn("back", tokenizer.decode("ids")))
    assert [row.ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row.n for row in rows] == [len(row.ids) for row in rows]
    assert [row.back for row in rows] == [text or "" for text in texts]


def test_special_tokens_can_be_encoded_as_plain_text(spark, tokenizer):
    columns = [tokenizer.encode("text"), tokenizer.encode("text", with_special=False)]
    special_ids, plain_ids = documents(spark, ["<|endoftext|>"]).select(columns).first()
    assert special_ids == [50256]
    assert plain_ids == [27, 91, 437, 1659, 5239, 91, 29]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, tokenizer, library
):
    partial_emoji_ids = library.encode("😀").ids[:1]
    id_lists = [None, [], [64, None, -1, 99_999, 65], [*partial_emoji_ids, 64, 50256]]
    ids_df = make_df(spark, enumerate(id_lists), "doc_id bigint, ids array<int>")
    decoded = [
        row.text
        for row in collect_sorted_by_id(
            ids_df.withColumn("text", tokenizer.decode("ids"))
        )
    ]
    assert decoded == [
        "",
        "",
        "ab",
        library.decode(id_lists[3], skip_special_tokens=False),
    ]


def test_sample_corpus_digests_match_reference(spark, sample_dir, library):
    expected = []
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = library.encode(doc["text"] or "").ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [hashlib.sha256(data).hexdigest() for data in (packed, decoded)]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_by_id(jobs.token_digests(spark, sample_dir)) == expected


def test_truncated_totals_and_quantiles_match_reference(
    spark, tokenizer, library, as_on_a_cluster
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed % 40, seed % 40) for seed in range(190)),
        generate_prose(1, 5000),
    ]
    sources = ("web", None)
    docs = with_extra_columns(
        documents(spark, texts, sources), "n_tokens", "n_docs", "tokens"
    )
    histogram = token_counts.length_histogram(docs, tokenizer, ["source"])
    profile = token_counts.length_profile(histogram, ["source"])
    doc_lengths = [len(library.encode(text or "").ids) for text in texts]
    lengths_by_source = {
        source: sorted(doc_lengths[offset::2]) for offset, source in enumerate(sources)
    }

    rows = profile.collect()
    assert len(rows) == sum(len(set(lengths)) for lengths in lengths_by_source.values())
    for row in rows:
        lengths = lengths_by_source[row.source]
        assert (row.n_docs, row.total_docs) == (lengths.count(row.n_tokens), 100)
        assert row.total_tokens == sum(lengths)
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)
        assert row.quantile == sum(n <= row.n_tokens for n in lengths) / 100

    limits = [*range(130), 10**10]
    assert set(
        token_counts.truncated_totals(profile, limits, ["source"]).collect()
    ) == {
        (
            source,
            limit,
            sum(n > limit for n in lengths),
            retained_tokens,
            sum(lengths) - retained_tokens,
        )
        for source, lengths in lengths_by_source.items()
        for limit in limits
        for retained_tokens in [sum(min(n, limit) for n in lengths)]
    }

    quantiles = [0, 0.07, 0.5, 0.999, 1]
    assert set(
        token_counts.length_quantiles(profile, quantiles, ["source"]).collect()
    ) == {
        (
            source,
            quantile,
            lengths[max(0, math.ceil(Fraction(str(quantile)) * 100) - 1)],
        )
        for source, lengths in lengths_by_source.items()
        for quantile in quantiles
    }
    with pytest.raises(OptionError):
        token_counts.length_quantiles(profile, [50])


def test_profile_distinguishes_corpus_totals_from_null_source(spark, tmp_path):
    data_dir = write_documents(tmp_path, ["a", "a", "a b c", None], ("web", None))
    columns = ["all_sources", "source", "n_tokens", "n_docs", "truncated_tokens"]
    assert set(
        jobs.token_length_profile(spark, data_dir).select(columns).collect()
    ) == {
        (False, "web", 1, 1, 2),
        (False, "web", 3, 1, 4),
        (False, None, 0, 1, 0),
        (False, None, 1, 1, 1),
        (True, None, 0, 1, 0),
        (True, None, 1, 2, 3),
        (True, None, 3, 1, 5),
    }
