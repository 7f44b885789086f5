"""Find fingerprints within a Hamming radius of each other using sharded BK-trees.

A BK-tree indexes each child by its distance to the parent. If a probe is at distance ``d`` from a
node, the triangle inequality limits the search to edges ``d - radius`` through ``d + radius``.

The bits are split into more blocks than the radius, so two near-duplicate fingerprints match
exactly on some blocks. Fingerprints that match on the same blocks form a shard and only probe the
trees of their own shards. An oversized shard is split into several trees and probes all of them,
so no edge is missed regardless of the number of near-duplicates.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from macroloom.llm.near_duplicates.components import local_connected_components
from macroloom.operators.joins import lookup_join
from macroloom.sources.scratch import materialize_and_check_broadcast

# Shards with more fingerprints than this are split into multiple trees.
TREE_SIZE = 2048

_FINGERPRINT_BITS = 64
# The shard key uses more blocks once unrelated fingerprints alone would exceed this shard size.
_TARGET_SHARD_SIZE = 256


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, count: int, radius: int
) -> DataFrame:
    """Return edges ``a``-``b`` that connect all nodes whose fingerprints are within ``radius``.

    The input has about ``count`` rows, each a ``node`` with a unique ``fingerprint``. Matches in
    a tree are reduced to one edge per node, which gives the same connected components as all
    pairs would. Trees are built on the executors. They are broadcast if their measured size is
    small enough, and otherwise shuffled to the tasks that hold their probes.
    """
    members = col("members")
    trees_df, can_broadcast = materialize_and_check_broadcast(
        _group_tree_members(fingerprints_df, _shard_masks(count, radius)).withColumn(
            "edges", arrow_udf(_build_trees, "array<int>")(members["fingerprint"])
        )
    )
    probes_df = trees_df.select(
        "shard",
        explode(sequence(lit(0), "tree")).alias("tree"),
        members.alias("probes"),
    )
    joined_df = probes_df.join(
        broadcast(trees_df) if can_broadcast else trees_df, ["shard", "tree"]
    )

    @arrow_udf("array<struct<a: bigint, b: bigint>>")
    def search_trees(
        probe_lists: pa.Array, member_lists: pa.Array, edges: pa.Array
    ) -> pa.Array:
        results = [
            _find_spanning_edges(*row, radius)
            for row in zip(probe_lists, member_lists, edges, strict=True)
        ]
        return pa.array(
            results, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))
        )

    return joined_df.select(inline(search_trees("probes", "members", "edges")))


def _shard_masks(count: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one."""
    viable_counts = (
        n
        for n in (1, 2)
        if count <= _TARGET_SHARD_SIZE << (_FINGERPRINT_BITS * n // (radius + n))
    )
    num_key_blocks = next(viable_counts, 3)
    num_blocks = radius + num_key_blocks
    blocks = [
        sum(1 << bit for bit in range(offset, _FINGERPRINT_BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, num_key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _group_tree_members(fingerprints_df: DataFrame, masks: list[int]) -> DataFrame:
    """Collect the ``members`` of each ``tree`` in every ``shard`` with at least two fingerprints."""
    fingerprint = col("fingerprint")
    mask = col("mask")
    sharded_df = fingerprints_df.withColumn("mask", explode(lit(masks))).select(
        "node", fingerprint, xxhash64(mask, fingerprint.bitwiseAND(mask)).alias("shard")
    )
    oversized_shards_df = (
        sharded_df.groupBy("shard")
        .agg(ceil(F.count("*") / TREE_SIZE).alias("trees"))
        .where(col("trees") > 1)
    )
    tree_id = pmod(xxhash64(fingerprint), coalesce("trees", lit(1))).cast("int")
    return (
        lookup_join(sharded_df, oversized_shards_df, ["shard"], "node", "left")
        .groupBy("shard", "trees", tree_id.alias("tree"))
        .agg(collect_list(struct("fingerprint", "node")).alias("members"))
        .where((size("members") > 1) | (col("trees") > 1))
        .drop("trees")
    )


def _encode_edge(parent: int, distance: int) -> int:
    return parent * (_FINGERPRINT_BITS + 1) + distance


def build_tree(members: list[int]) -> list[int]:
    """Build a BK-tree rooted at the first member and return each other member's encoded parent edge."""
    children: dict[int, int] = {}
    for index, member in enumerate(members):
        node = 0
        while node != index:
            node = children.setdefault(
                _encode_edge(node, (members[node] ^ member).bit_count()), index
            )
    return list(children)


def search_tree(
    members: list[int], edges: list[int], probes: list[int], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield the (probe index, member index) of every pair within the radius."""
    children: list[dict[int, int]] = [{} for _ in members]
    for child, edge in enumerate(edges, 1):
        parent, distance = divmod(edge, _FINGERPRINT_BITS + 1)
        children[parent][distance] = child
    for probe_index, probe in enumerate(probes):
        stack = [0]
        while stack:
            node = stack.pop()
            distance = (members[node] ^ probe).bit_count()
            if distance <= radius:
                yield probe_index, node
            if node_children := children[node]:
                search_range = range(distance - radius, distance + radius + 1)
                stack += [
                    node_children[edge]
                    for edge in search_range
                    if edge in node_children
                ]


def _to_unsigned(fingerprints: pa.Array) -> list[int]:
    return fingerprints.to_numpy().view(np.uint64).tolist()


def _build_trees(member_lists: pa.Array) -> pa.Array:
    trees = [build_tree(_to_unsigned(members.values)) for members in member_lists]
    return pa.array(trees, pa.list_(pa.int32()))


def _find_spanning_edges(
    probes: pa.ListScalar, members: pa.ListScalar, edges: pa.ListScalar, radius: int
) -> list[tuple[int, int]]:
    (probe_hashes, probe_ids), (member_hashes, member_ids) = (
        probes.values.flatten(),
        members.values.flatten(),
    )
    probe_ids, member_ids = probe_ids.to_pylist(), member_ids.to_pylist()
    matches = search_tree(
        _to_unsigned(member_hashes), edges.as_py(), _to_unsigned(probe_hashes), radius
    )
    roots = local_connected_components(
        (probe_ids[probe], member_ids[member]) for probe, member in matches
    )
    return [(root, node) for node, root in roots.items() if node != root]
