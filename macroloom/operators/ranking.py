"""Row numbering and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from macroloom.operators.joins import lookup_join
from macroloom.sources.scratch import materialize_with_metric, materialize_for_join

SortTerms = Sequence[str | Column]

SORT_ORDERS = ("asc", "desc")

# Up to this rank, Spark applies a window group limit map-side, before the shuffle.
MAP_SIDE_RANK_LIMIT = 1000
# Maximum group size, in rows, to sort in a single task.
LARGEST_WINDOW = 50_000


def number_rows(
    rows: DataFrame, group_cols: Sequence[str], order: SortTerms
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, sorted by ``order``, and ``group_size``.

    A window would sort an entire group in one task. Instead, rows are range-partitioned on both
    the group and sort columns, which splits a large group into evenly sized slices. Only the slice
    sizes are aggregated per group, to compute each slice's offset. ``order`` must be a total order
    within a group. The sorted rows are materialized to keep the sampled range bounds stable.
    """
    sliced, last_slice = _slice(rows, group_cols, order)
    if not last_slice:
        # Spark put all rows in a single slice, so no offsets are needed.
        group_window = Window.partitionBy("_slice", *group_cols)
        return sliced.select(
            *rows.columns,
            F.row_number()
            .over(group_window.orderBy("_row"))
            .cast("bigint")
            .alias("position"),
            F.count("*").over(group_window).alias("group_size"),
        )
    # A struct makes the join key null-safe; without group columns, use a constant key.
    sliced = sliced.withColumn("_group", struct(*group_cols) if group_cols else lit(0))
    group_window = Window.partitionBy("_group")
    rows_before = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets = (
        sliced.groupBy("_group", "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            "_group",
            "_slice",
            (rows_before + 1 - col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return sliced.join(materialize_for_join(offsets), ["_group", "_slice"]).select(
        *rows.columns, (col("_row") + col("_shift")).alias("position"), "group_size"
    )


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: SortTerms,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add each value column's sum over the group's preceding rows and over the entire group.

    The new columns are ``<column>_before`` and ``<column>_total``. Groups may be of any size: they
    are sliced as in ``number_rows``, and only per-slice sums are combined. A group within a single
    slice needs no offset, so at most two rows per slice are joined, regardless of the group count.
    """

    def build_sum_columns(
        keys: Sequence[str], order_col: str, suffix: str
    ) -> dict[str, Column]:
        full_window = Window.partitionBy(*keys)
        preceding_window = full_window.orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, -1
        )
        totals = {f"{name}_total": F.sum(name).over(full_window) for name in value_cols}
        return totals | {
            f"{name}_{suffix}": coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in value_cols
        }

    sliced, last_slice = _slice(rows, group_cols, order)
    sliced = sliced.withColumn("_group", struct(*group_cols) if group_cols else lit(0))
    slice_key = ["_group", "_slice"]
    with_totals = sliced.withColumns(build_sum_columns(slice_key, "_row", "before"))
    if last_slice:
        offsets = (
            sliced.groupBy(slice_key)
            .agg(*(F.sum(name).alias(name) for name in value_cols))
            .withColumns(build_sum_columns(["_group"], "_slice", "shift"))
            .withColumn("_slices", F.count("*").over(Window.partitionBy("_group")))
            .where(col("_slices") > 1)
            .drop(*value_cols, "_slices")
            .withColumnsRenamed({f"{n}_total": f"{n}_whole" for n in value_cols})
        )
        prefix_sums = {
            f"{n}_before": col(f"{n}_before") + zeroifnull(f"{n}_shift")
            for n in value_cols
        }
        group_sums = {
            f"{n}_total": coalesce(f"{n}_whole", f"{n}_total") for n in value_cols
        }
        with_totals = with_totals.join(
            materialize_for_join(offsets), slice_key, "left"
        ).withColumns(prefix_sums | group_sums)
    return with_totals.select(
        *rows.columns,
        *(f"{name}_{suffix}" for name in value_cols for suffix in ("before", "total")),
    )


def _slice(
    rows: DataFrame, group_cols: Sequence[str], order: SortTerms
) -> tuple[DataFrame, int | None]:
    """Return the sorted rows with partition id ``_slice`` and increasing ``_row``, and the max ``_slice``."""
    return materialize_with_metric(
        rows.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        ),
        F.max("_slice"),
    )


def rank_rows(
    rows: DataFrame, group_cols: Sequence[str], score: Column, tie_break: str
) -> DataFrame:
    """Add ``rank`` (1 plus the count of group rows with a lower non-null score) and ``group_size``.

    Group sizes are counted first, so ``rows`` should be cheap to read twice. If every group fits
    in one task, a window function ranks them. Otherwise groups are range-partitioned, which needs
    ``tie_break`` to be unique within a group so that long runs of ties can be split too.
    """
    if rows.groupBy(*group_cols).count().where(col("count") > LARGEST_WINDOW).isEmpty():
        group_window = Window.partitionBy(*group_cols)
        rank = F.rank().over(group_window.orderBy(score)).cast("bigint")
        return rows.withColumns(
            {"rank": rank, "group_size": F.count("*").over(group_window)}
        )
    numbered = number_rows(
        rows.withColumn("_score", score), group_cols, ["_score", tie_break]
    )
    ranks = numbered.groupBy(*group_cols, "_score").agg(F.min("position").alias("rank"))
    ranked = lookup_join(numbered, ranks, [*group_cols, "_score"], spread_by=tie_break)
    return ranked.select(*rows.columns, "rank", "group_size")


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: SortTerms, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group (overall if ungrouped) with an integer ``position``."""
    if count > MAP_SIDE_RANK_LIMIT:
        top_rows = number_rows(rows, group_cols, order).where(col("position") <= count)
        return top_rows.select(*rows.columns, col("position").cast("int"))
    if not group_cols:
        rows = rows.orderBy(*order).limit(count)
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).where(col("position") <= count)


def prune_to_top_rows(
    rows: DataFrame, group_cols: Sequence[str], order: SortTerms, reach: Column
) -> DataFrame:
    """Prune large groups, keeping at least the top ``reach`` rows; ``reach`` may vary by group.

    Spark applies a map-side window group limit only for a constant rank, so each group is
    truncated at the smallest of a few fixed limits that covers its ``reach``. When ``reach``
    exceeds a limit, each row gets its own window partition, so all rows are retained.
    """
    for rank_limit in (MAP_SIDE_RANK_LIMIT // 10, MAP_SIDE_RANK_LIMIT):
        bypass_key = when(reach > rank_limit, struct(*rows.columns))
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, bypass_key).orderBy(*order)
        )
        rows = (
            rows.withColumn("_place", row_number)
            .where(col("_place") <= rank_limit)
            .drop("_place")
        )
    return rows


def page_number(position: Column, page_size: int | Column) -> Column:
    """Return the 1-based page number for a position."""
    return floor((position - 1) / page_size) + 1


def directional_order(key: Column, is_descending: Column) -> list[Column]:
    """Return sort expressions for a key whose direction varies by group, with nulls last."""
    return [
        when(~is_descending, key).asc_nulls_last(),
        when(is_descending, key).desc_nulls_last(),
    ]
