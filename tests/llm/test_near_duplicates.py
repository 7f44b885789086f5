"""Test SimHash, BK-tree search and connected components against brute-force references."""

import random

import pytest
import xxhash

from macroloom.llm import jobs
from macroloom.llm.near_duplicates import bk_trees, components, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_df,
    write_documents,
    generate_prose,
    with_extra_columns,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in pending_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_close_pairs(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    indexed = list(enumerate(fingerprints))
    return [
        (i, j) for i, a in indexed for j, b in indexed if (a ^ b).bit_count() <= radius
    ]


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = dict.fromkeys(
        [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    )
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints[rng.choice(list(fingerprints)) ^ flip_mask] = None
    return list(fingerprints)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(radius, 300)
    pairs = bk_trees.search_tree(
        fingerprints, bk_trees.build_tree(fingerprints), fingerprints, radius
    )
    assert sorted(pairs) == reference_close_pairs(fingerprints, radius)


@pytest.mark.parametrize(("radius", "corpus_size"), [(2, 300), (3, 10**11)])
def test_shard_splitting_preserves_connectivity(
    spark, monkeypatch, as_on_a_cluster, radius, corpus_size
):
    monkeypatch.setattr(bk_trees, "TREE_SIZE", 4)
    monkeypatch.setattr("macroloom.sources.scratch.BROADCAST_TEXT_BYTES", 0)
    fingerprints = generate_clustered_fingerprints(1, 300)
    signed_rows = [
        (node, bits - (bits >> 63 << 64)) for node, bits in enumerate(fingerprints)
    ]
    fingerprints_df = make_df(spark, signed_rows, "node bigint, fingerprint bigint")
    edges = bk_trees.find_near_duplicate_edges(
        fingerprints_df, corpus_size, radius
    ).collect()
    assert reference_connected_components(
        range(300), edges
    ) == reference_connected_components(
        range(300), reference_close_pairs(fingerprints, radius)
    )


def test_contraction_handles_chains_and_stars(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    nodes = random.Random(0).sample(range(-500, 500), 260)
    chain = list(zip(nodes[:99], nodes[1:100]))
    star = [(nodes[100], n) for n in nodes[101:220]]
    edges = chain + star + star + list(zip(nodes[220:240], nodes[240:]))
    components_df = components.connected_components(
        make_df(spark, edges, "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        reference_connected_components(nodes, edges).items()
    )


def test_near_duplicate_job_matches_brute_force(spark, tmp_path):
    original = generate_prose(0, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "école İstanbul straße ǅ K",
        generate_prose(1, 20_000),
        *[generate_prose(2, 30)] * 40,
        *(original + generate_prose(seed, seed) for seed in range(40)),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    component_ids = reference_connected_components(
        range(len(texts)), reference_close_pairs(fingerprints, 2)
    )
    assert 12 < len(set(component_ids.values())) < len(set(fingerprints))
    actual = collect_sorted_by_id(
        jobs.near_duplicate_documents(spark, write_documents(tmp_path, texts))
    )
    assert actual == [
        (i, f"{bits:016x}", component_ids[i]) for i, bits in enumerate(fingerprints)
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    duplicate_text = generate_prose(0, 50)
    rows = [
        (5, duplicate_text),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, "unnamed"),
        (8, None),
        (9, ""),
        (4, "alone"),
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string")
    docs = with_extra_columns(docs, "fingerprint", "component_id", "doc", "repeat_no")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_by_id(deduplicated_df) == [
        (*row, *["extra"] * 5) for row in [(3, duplicate_text), (4, "alone"), (8, None)]
    ]
