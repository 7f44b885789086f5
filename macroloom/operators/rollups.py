"""Subtree rollups over a labelled forest, without joining nodes to their ancestors.

A subtree is a range of positions, and any range decomposes into a few aligned power-of-two blocks,
as in a segment tree. The cost per node is thus logarithmic in tree size and independent of depth.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    explode_outer,
    flatten,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from macroloom.functions.core import integer_divide
from macroloom.operators.joins import lookup_join
from macroloom.operators.ranking import number_rows
from macroloom.sources.scratch import materialize, materialize_with_metric

# Maps column names to aggregate functions that can merge their own partial results, e.g. sum or min.
Aggregators = Mapping[str, Callable[[str], Column]]


def aggregate_ranges(
    ranges: DataFrame,
    numbered_rows: DataFrame,
    scope: Sequence[str],
    folds: Aggregators,
) -> DataFrame:
    """Apply the ``folds`` aggregates to the rows in each distinct position range, ``low`` to ``high``.

    Positions must be non-negative. A range joins at most two blocks of each size, and a range with
    no rows gets nulls. Blocks are partially aggregated map-side, so the largest is not a hot key.
    """
    low, end = col("low"), col("high") + 1
    ranges, max_length = materialize_with_metric(ranges, F.max(end - low))
    block_sizes = lit(
        [2**bits for bits in range((max_length or 1).bit_length())]
    ).cast("array<bigint>")

    def get_block_id(index: Column, size: Column) -> Column:
        """Return twice the block's midpoint, which is unique across block sizes."""
        return (2 * index + 1) * size

    def get_boundary_blocks(size: Column) -> Column:
        """Return the blocks of this size that are contained in the range but whose sibling is not."""
        start = integer_divide(low + size - 1, size)
        stop = integer_divide(end, size)
        return array(
            when((start < stop) & (start % 2 == 1), get_block_id(start, size)),
            when((start < stop) & (stop % 2 == 1), get_block_id(stop - 1, size)),
        )

    row_blocks = transform(
        block_sizes,
        lambda size: get_block_id(integer_divide(col("position"), size), size),
    )
    block_key = [*scope, "_block"]
    block_aggs = (
        numbered_rows.withColumn("_block", explode(row_blocks))
        .groupBy(block_key)
        .agg(*_build_agg_columns(folds))
    )
    range_blocks = explode_outer(
        array_compact(flatten(transform(block_sizes, get_boundary_blocks)))
    )
    exploded_ranges = ranges.withColumns(
        {"_spread": xxhash64("low", "high"), "_block": range_blocks}
    )
    joined = lookup_join(exploded_ranges, block_aggs, block_key, "_spread", "left")
    return joined.groupBy(ranges.columns).agg(*_build_agg_columns(folds))


def compute_subtree_totals(
    forest: DataFrame,
    members: DataFrame,
    node_col: str,
    parent_col: str,
    scope: Sequence[str] = (),
    folds: Aggregators | None = None,
) -> DataFrame:
    """Compute subtree totals for every node from ``label_forest``, including the node itself.

    ``members`` assigns a ``series_id`` to a node in the scope and may contain duplicates; unknown
    nodes and null ids are ignored. The totals are ``node_count``, ``direct_series``,
    ``subtree_series`` and the ``folds`` aggregates of additional member columns. The subtree of a
    node on a cycle is the entire tree.

    To count distinct series, each series adds one at each of its nodes and subtracts one at the
    lowest common ancestor of each consecutive pair. It then sums to one in any subtree containing it.
    """
    folds = dict(folds or {})
    node_key = [*scope, node_col]
    node_series = materialize(
        lookup_join(
            members.dropna(subset="series_id"),
            forest.select(*node_key, col("position").alias("place")),
            node_key,
            spread_by="series_id",
        )
        .groupBy(*node_key, "place", "series_id")
        .agg(lit(1).cast("bigint").alias("direct_series"), *_build_agg_columns(folds))
    )
    sum_aggs = {"direct_series": F.sum, "subtree_series": F.sum}
    node_totals = (
        node_series.withColumn("subtree_series", col("direct_series"))
        .unionByName(
            _compute_duplicate_corrections(
                forest, node_series, node_col, parent_col, scope
            ),
            allowMissingColumns=True,
        )
        .groupBy(node_key)
        .agg(*_build_agg_columns(sum_aggs | folds))
    )
    nodes = materialize(
        _compute_subtree_ranges(forest, node_col, scope)
        .join(node_totals, node_key, "left")
        .fillna(0, [*sum_aggs])
    )
    ranges = nodes.select(*node_key, "low", "high", "direct_series")
    subtree_totals = aggregate_ranges(
        ranges, nodes, scope, {"subtree_series": F.sum, **folds}
    )
    node_count = (col("high") - col("low") + 1).alias("node_count")
    return subtree_totals.select(*node_key, node_count, *sum_aggs, *folds)


def _build_agg_columns(folds: Aggregators) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in folds.items()]


def _compute_subtree_ranges(
    forest: DataFrame, node_col: str, scope: Sequence[str]
) -> DataFrame:
    """Return each node's ``position`` and its subtree's position range, ``low`` to ``high``."""
    bounds = col("position").alias("low"), col("last_position").alias("high")
    tree_key = [*scope, "top_id"]
    base_cols = [*scope, node_col, "position"]
    cycle_ranges = forest.where("on_cycle AND depth = 1").select(*tree_key, *bounds)
    cyclic_nodes = lookup_join(
        forest.where("on_cycle"), cycle_ranges, tree_key, spread_by=node_col
    )
    acyclic_nodes = forest.where("NOT on_cycle").select(*base_cols, *bounds)
    return acyclic_nodes.union(cyclic_nodes.select(acyclic_nodes.columns))


def _compute_duplicate_corrections(
    forest: DataFrame,
    node_series: DataFrame,
    node_col: str,
    parent_col: str,
    scope: Sequence[str],
) -> DataFrame:
    """Return negative ``subtree_series`` at the lowest common ancestor of a series' consecutive nodes.

    That ancestor is the parent of the shallowest node after the first position, up to and including
    the second. If that node is a root, the positions are in different trees and share no ancestor.
    """
    series_key = [*scope, "series_id"]
    occurrence = col("position")
    gaps = (
        number_rows(node_series.select(*series_key, "place"), series_key, ["place"])
        .withColumn("_pair", explode(array(occurrence, occurrence + 1)))
        .groupBy(*series_key, "_pair")
        .agg((F.min("place") + 1).alias("low"), F.max("place").alias("high"))
        .where("low <= high")
        .groupBy(*scope, "low", "high")
        .agg((-count("*")).alias("subtree_series"))
    )
    depths = forest.select(
        *scope, "position", struct("depth", parent_col).alias("shallowest")
    )
    corrections = aggregate_ranges(gaps, depths, scope, {"shallowest": F.min}).where(
        "shallowest.depth > 1"
    )
    return corrections.select(
        *scope, col("shallowest")[parent_col].alias(node_col), "subtree_series"
    )
