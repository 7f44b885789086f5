"""Exact correlation matrices within groups of series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from macroloom.operators.ranking import number_rows
from macroloom.sources.scratch import materialize

# Number of series per tile side; a tile covers at most 64 x 64 cells of one matrix.
TILE_SIDE = 64


def correlations(
    members: DataFrame,
    observations: DataFrame,
    group_cols: Sequence[str],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of series in a group over their common dates.

    ``members`` has one row per group and ``series_id``; ``observations`` has non-null values. The
    result has ``series_a`` < ``series_b``, ``date_count`` and ``correlation``.

    Each group's matrix is split into square tiles that serve as the join key, so a large group is
    distributed over evenly sized tasks. Each series is packed into a single row, with at most one
    map entry per calendar day. A pair's dates are therefore aggregated in the task that joins it,
    and only the aggregated results are shuffled.
    """
    history = map_from_entries(collect_list(struct("obs_date", "value"))).alias(
        "history"
    )
    histories = (
        observations.join(members, "series_id", "semi")
        .groupBy("series_id")
        .agg(history)
    )
    banded = materialize(
        number_rows(members, group_cols, ["series_id"])
        .join(histories, "series_id")
        .withColumn("band", floor((col("position") - 1) / tile_side))
    )
    band = col("band")
    last_band = floor((col("group_size") - 1) / tile_side)

    def build_join_side(
        suffix: str, other_suffix: str, other_bands: Column
    ) -> DataFrame:
        return banded.select(
            *group_cols,
            band.alias(f"band_{suffix}"),
            explode(other_bands).alias(f"band_{other_suffix}"),
            col("series_id").alias(f"series_{suffix}"),
            col("history").alias(f"history_{suffix}"),
        )

    left_df = build_join_side("a", "b", sequence(band, last_band))
    right_df = build_join_side("b", "a", sequence(lit(0), band))
    aligned = map_zip_with(
        "history_a", "history_b", lambda _, a, b: struct(a.alias("a"), b.alias("b"))
    )
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        # Force a sort-merge join; a broadcast join would leave a large group's tiles in one task.
        left_df.hint("merge")
        .join(right_df, [*group_cols, "band_a", "band_b"])
        .where(col("series_a") < col("series_b"))
        .select(*group_cols, "series_a", "series_b", inline(map_values(aligned)))
        .dropna(subset=["a", "b"])
        .groupBy(*group_cols, "series_a", "series_b")
        .agg(
            count("*").alias("date_count"),
            when(both_have_variance, pearson).alias("correlation"),
        )
    )
