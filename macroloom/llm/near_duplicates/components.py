"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from macroloom.operators.joins import salted_join
from macroloom.sources.scratch import materialize, materialize_with_metric

# Graphs with at most this many edges are resolved in a single task to avoid many tiny rounds.
LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that an edge ``a``-``b`` connects to another node.

    A component is labelled with its minimum node id. Each round contracts every node into the
    node with the smallest hash among itself and its neighbours. This removes a constant fraction
    of the nodes in any graph, so both long chains and large stars take a logarithmic number of
    progressively smaller rounds. Each round is materialized, and joins on high-degree nodes are
    salted.
    """
    leaders_by_round = []
    links, num_edges = _deduplicate_edges(links)
    while num_edges > LINKS_PER_TASK:
        leaders_df = materialize(_select_leaders(links, len(leaders_by_round)))
        leaders_by_round.append(leaders_df)
        for join_key, other_col in (("a", "b"), ("b", "a")):
            joined_df = salted_join(
                links,
                leaders_df.withColumnRenamed("node", join_key),
                [join_key],
                other_col,
            )
            links = joined_df.select(col("leader").alias(join_key), other_col)
        links, num_edges = _deduplicate_edges(links)
    labels_df = links.groupBy(lit(True)).applyInArrow(
        _resolve_components_locally, "node bigint, component bigint"
    )
    if not leaders_by_round:
        return labels_df
    for leaders_df in reversed(leaders_by_round):
        leader_labels_df = labels_df.withColumnRenamed("node", "leader")
        propagated_df = salted_join(
            leaders_df, leader_labels_df, ["leader"], "node", "left"
        )
        labels_df = materialize(
            propagated_df.select(
                "node", coalesce("component", "leader").alias("component")
            )
        )
    min_nodes_df = labels_df.groupBy("component").agg(F.min("node").alias("least"))
    relabelled_df = salted_join(labels_df, min_nodes_df, ["component"], "node")
    return relabelled_df.select("node", col("least").alias("component"))


def local_connected_components(links: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the minimum node of its component, using union-find within a single task."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for edge in links:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def _deduplicate_edges(links: DataFrame) -> tuple[DataFrame, int]:
    non_loop_df = links.where(col("a") != col("b"))
    normalized_df = non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    distinct_df, num_edges = materialize_with_metric(
        normalized_df.distinct(), count("*")
    )
    return distinct_df, num_edges or 0


def _select_leaders(links: DataFrame, round_index: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(round_index)).alias("hash"),
            col(node_col).alias("node"),
        )

    endpoints_df = links.select(
        explode(array("a", "b")).alias("node"),
        least(priority("a"), priority("b")).alias("first"),
    )
    return endpoints_df.groupBy("node").agg(
        min_by("first.node", "first.hash").alias("leader")
    )


def _resolve_components_locally(links: pa.Table) -> pa.Table:
    roots = local_connected_components(
        zip(links["a"].to_pylist(), links["b"].to_pylist(), strict=True)
    )
    columns = [
        pa.array(list(values), pa.int64()) for values in (roots.keys(), roots.values())
    ]
    return pa.table(columns, ["node", "component"])
