"""Test source mixing against an iterative reference allocation and the input text."""

import statistics
from collections import Counter, defaultdict
from itertools import groupby, product

import pytest
from pyspark.sql.functions import desc

from macroloom.llm import jobs
from macroloom.llm.mixing import mix_sources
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

WEIGHTS_SCHEMA = "source string, weight double"


def reference_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in targets
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_default_mix_meets_targets_to_nearest_word(spark, tmp_path):
    sources = ["Z", "a", "b", "c", "￮", "😀", None]
    lengths = dict(zip(sources, [2, 900, 0, 150, 700, 400, 300]))
    texts = [
        generate_prose(doc_id, lengths[sources[doc_id % 7]]) for doc_id in range(70)
    ]
    texts += [EDGE_CASE_TEXTS[5], generate_prose(0, 9000), None, *EDGE_CASE_TEXTS[6:]]
    rows = collect_sorted_by_id(
        jobs.source_mix_report(spark, write_documents(tmp_path, texts, sources))
    )
    assert [row.size for row in rows] == [len(split_words(text)) for text in texts]
    sizes = {
        source: sum(row.size for row in rows[n::7]) for n, source in enumerate(sources)
    }
    weights = dict(zip(sources, [3, 1, 2, 3, 1, 2, 3]))
    targets = reference_allocation(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source_index, source in enumerate(sources):
        source_rows = rows[source_index::7]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
        epochs = targets[source] // (sizes[source] or 1)
        assert all(
            epochs * row.size <= row.taken <= min(2, epochs + 1) * row.size
            for row in source_rows
        )


def test_blocks_are_intact_shuffled_and_deterministic(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr("macroloom.sources.scratch.BROADCAST_TEXT_BYTES", 0)
    sources = ("hot", "hot", "hot", "rare")
    texts = [
        " ".join(f"{doc_id}.{n}" for n in range(doc_id % 23)) for doc_id in range(400)
    ]
    docs = documents(spark, texts, sources)
    weights = make_df(spark, [("hot", 2), ("rare", 1)], WEIGHTS_SCHEMA)

    def collect_blocks(df):
        mix = mix_sources(df, weights, 1, 2, block_words=5, blocks_per_shard=20)
        return sorted(mix.blocks(" ").collect())

    blocks = collect_blocks(docs)
    words_by_source = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words_by_source[sources[doc_id % 4]] += text.split()
    block_indices = defaultdict(list)
    shards = defaultdict(list)
    for block in blocks:
        words = block.text.split()
        source_words = words_by_source[block.source]
        index, offset = divmod(source_words.index(words[0]), 5)
        assert offset == 0 and words == source_words[5 * index :][: block.n_words]
        block_indices[block.source, block.epoch].append(index)
        shards[block.shard].append(block)
    assert sum(block.n_words < 5 for block in blocks) <= 3
    assert set(block_indices) == {("hot", 0), ("rare", 0), ("rare", 1)}
    for indices in block_indices.values():
        assert len(set(indices)) == len(indices)
        assert abs(statistics.correlation(range(len(indices)), indices)) < 0.3

    assert sorted(shards) == list(range(45))
    assert all(
        [b.slot for b in shard] == list(range(len(shard))) for shard in shards.values()
    )
    assert {len(shard) for shard in shards.values()} == {19, 20}
    rare_counts = [
        sum(block.source == "rare" for block in shard) for shard in shards.values()
    ]
    # A binomial distribution with n=20 and p=1/3 has a standard deviation of 2.1.
    assert 1.4 < statistics.stdev(rare_counts) < 2.8
    assert (
        collect_blocks(docs.repartition(5).sortWithinPartitions(desc("doc_id")))
        == blocks
    )


def test_full_epochs_reproduce_input_documents(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 30_000)]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [
        rows[3],
        (4, "shorter", None),
        (None, "no id", None),
        (50, "left out", "unweighted"),
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string, source string")
    docs = with_extra_columns(
        docs, "size", "key", "doc", "block", "origin", "Slot", "epoch"
    )
    mix = mix_sources(
        docs, make_df(spark, [(None, 1)], WEIGHTS_SCHEMA), 9, 2, block_words=3
    )
    actual = mix.documents().collect()
    expected = [row[:2] for row in rows[:10] if split_words(row[1])] + [(None, "no id")]
    assert Counter((row.doc_id, row.text) for row in actual) == dict.fromkeys(
        expected, 2
    )
    assert {
        row[n] for row in actual for n in ("size", "key", "doc", "block", "origin")
    } == {"extra"}


def test_documents_are_contiguous_spans_of_sampled_blocks(spark):
    texts = [
        " ".join(f"{doc_id}:{position}" for position in range(900))
        for doc_id in range(10)
    ]
    weights = make_df(spark, [("web", 1)], WEIGHTS_SCHEMA)
    docs = with_extra_columns(documents(spark, texts), "n_words", "shard", "drawn")
    mix = mix_sources(docs, weights, 1.5, 2, block_words=200)
    sampled_positions = {
        (row.epoch, word): (row.shard, row.slot, offset)
        for row in mix.blocks().collect()
        for offset, word in enumerate(row.text.split())
    }
    expected = []
    for epoch, text in product(range(2), texts):
        for is_sampled, run in groupby(
            text.split(), lambda word: (epoch, word) in sampled_positions
        ):
            if is_sampled:
                first, *rest = run
                span = (
                    *sampled_positions[epoch, first],
                    epoch,
                    int(first[2:]),
                    1 + len(rest),
                )
                expected.append((span, [first, *rest], "extra", "extra"))
    actual = mix.documents().orderBy("drawn").collect()
    assert [(r.drawn, r.text.split(), r.n_words, r.shard) for r in actual] == sorted(
        expected
    )
    assert len(sampled_positions) == 13_500 and len(actual) > 2 * len(texts)
