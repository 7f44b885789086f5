"""Select one row or value per key using aggregation.

Partial aggregation runs before the shuffle, so each task sends at most one row per key to the
reducer, regardless of key skew or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, max_by, min_by, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_row = max_by(struct(*value_cols), struct(*order_cols)).alias("_winner")
    return (
        df.groupBy(*key_cols)
        .agg(latest_row)
        .select(*key_cols, "_winner.*")
        .select(df.columns)
    )


def mode_per_key(
    df: DataFrame, key_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Return each key's non-null value with the most distinct IDs, or the smallest on a tie."""
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*key_cols, value_col)
        .agg(count_distinct(id_col).alias("_votes"))
    )
    return value_counts.groupBy(*key_cols).agg(
        min_by(value_col, struct(-col("_votes"), value_col)).alias(value_col)
    )
