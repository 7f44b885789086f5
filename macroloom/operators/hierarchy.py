"""Cycle-safe traversal of parent hierarchies and cursor chains of any depth.

Both traversals use pointer jumping: each node reuses the progress of the node it points to, so the
number of Spark jobs is logarithmic in the depth. Every iteration is materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, expr, struct, when

from macroloom.sources.scratch import materialize_with_metric

# Terminal states of a traversal towards the root.
ROOT = "root"
MISSING_PARENT = "missing_parent"
CYCLE = "cycle"

# Pointer jumps between materializations. Three jumps quadruple the length of the known paths.
_JUMPS_PER_STEP = 3


def resolve_ancestry(
    nodes: DataFrame,
    node_col: str,
    parent: Column,
    label: str | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Resolve each node's ancestors within its ``scope``. A null ``parent`` marks a root.

    ``nodes`` must have one row per node. The following columns are added:

    - ``path``: the distinct nodes visited, from the topmost ancestor down to the node itself, as
      structs of ``id`` and, if requested, ``label``;
    - ``walk_end``: ``ROOT``, ``MISSING_PARENT`` or ``CYCLE``;
    - ``missing_id``: for ``MISSING_PARENT``, the parent ID that was not found.
    """
    path_entry = struct(
        col(node_col).alias("id"), *([col(label).alias("label")] if label else [])
    )
    initial_state = nodes.withColumns(
        {
            "path": array(path_entry),
            "_next": parent,
            "walk_end": when(parent.isNull(), ROOT),
        }
    )
    is_active = col("walk_end").isNull()
    paths, active_count = materialize_with_metric(initial_state, count_if(is_active))
    while active_count:
        path_lookup = paths.select(
            *scope,
            col(node_col).alias("_target"),
            struct("path", "_next", "walk_end").alias("_up"),
        )
        extended = paths.where(is_active)
        for _ in range(_JUMPS_PER_STEP):
            extended = _extend_paths(extended, path_lookup, node_col, scope)
        paths, active_count = materialize_with_metric(
            paths.where(~is_active).unionByName(extended).hint("rebalance"),
            count_if(is_active),
        )
    missing_id = when(col("walk_end") == MISSING_PARENT, col("_next"))
    return paths.withColumn("missing_id", missing_id).drop("_next")


def _extend_paths(
    paths: DataFrame, path_lookup: DataFrame, node_col: str, scope: Sequence[str]
) -> DataFrame:
    """Extend each unfinished path with the known path of its next ancestor."""
    # Finished paths join to themselves and ignore the match, to avoid skew on a null join key.
    join_key = expr(f"IF(walk_end IS NULL, _next, `{node_col}`)")
    can_extend = "walk_end IS NULL AND _up IS NOT NULL"
    has_cycle = "arrays_overlap(path.id, _up.path.id)"
    unvisited = f"IF({has_cycle}, array_except(_up.path, path), _up.path)"
    updates = {
        "path": expr(f"IF({can_extend}, concat({unvisited}, path), path)"),
        "_next": expr(f"IF({can_extend}, _up._next, _next)"),
        "walk_end": expr(f"""
            CASE WHEN walk_end IS NOT NULL THEN walk_end
                 WHEN _up IS NULL THEN '{MISSING_PARENT}'
                 WHEN {has_cycle} THEN '{CYCLE}'
                 ELSE _up.walk_end END"""),
    }
    joined = paths.withColumn("_target", join_key).join(
        path_lookup, [*scope, "_target"], "left"
    )
    return joined.withColumns(updates).select(paths.columns)


def traverse_chains(
    links: DataFrame, chain_col: str, node_col: str, successor_col: str
) -> DataFrame:
    """Traverse each chain from its head, where ``node_col`` is null, until it ends or cycles.

    ``links`` must have one row per chain and node. Adds ``step``, the distance from the head, which
    is null for unreachable links. Paths are not stored, so chains can be of any length.
    """
    initial_step = when(col(node_col).isNull(), 0).cast("bigint")
    initial_state = links.withColumns(
        {"_ahead": col(successor_col), "step": initial_step}
    )
    state, max_step = materialize_with_metric(initial_state, F.max("step"))
    # Invariant: `_ahead` points `stride` links ahead, and every step below `stride` is resolved.
    stride = 1
    while max_step == stride - 1:
        state, max_step = materialize_with_metric(
            _advance_and_double_stride(state, chain_col, node_col, stride),
            F.max("step"),
        )
        stride *= 2
    return state.drop("_ahead")


def _advance_and_double_stride(
    state: DataFrame, chain_col: str, node_col: str, stride: int
) -> DataFrame:
    """Resolve the links one stride past those already resolved, and double every link's stride."""
    pointer = col("_ahead")
    reached = (
        state.where(col("step").isNotNull())
        .groupBy(chain_col, pointer.alias(node_col))
        .agg((F.min("step") + stride).alias("_reached"))
    )
    pointer_lookup = state.select(
        chain_col, col(node_col).alias("_target"), pointer.alias("_further")
    )
    updates = {
        "_ahead": when(pointer.isNotNull(), col("_further")),
        "step": coalesce("step", "_reached"),
    }
    return (
        state.join(reached, [chain_col, node_col], "left")
        # Links with a null pointer join to themselves to avoid skew on a null join key.
        .withColumn("_target", coalesce(pointer, node_col))
        .join(pointer_lookup, [chain_col, "_target"], "left")
        .withColumns(updates)
        .select(state.columns)
    )
