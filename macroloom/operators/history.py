"""Build a vintage history (SCD Type 2) from unversioned snapshots.

A *snapshot* row records the value of an observation on the day it was fetched.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    VERSION_KEY,
    vintage_window,
    day_before_next_version,
    of_series,
    merge_unchanged_versions,
)


def deduplicate_daily_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the last fetched snapshot for each observation and day (``realtime_start``)."""
    dated_snapshots = snapshots.where(col("realtime_start").isNotNull())
    latest_value = max_by("value", struct("response_id", "position"))
    return dated_snapshots.groupBy(VERSION_KEY).agg(latest_value.alias("value"))


def merge_snapshots_into_periods(snapshots: DataFrame) -> DataFrame:
    """Merge consecutive equal values into periods, with ``last_seen`` and ``sighting_count``."""
    value_changed = ~col("value").eqNullSafe(lag("value").over(vintage_window()))
    return (
        snapshots.withColumn("_run", count_if(value_changed).over(vintage_window()))
        .groupBy(*OBSERVATION_KEY, "_run")
        .agg(
            F.min("realtime_start").alias("realtime_start"),
            min_by("value", "realtime_start").alias("value"),
            F.max("realtime_start").alias("last_seen"),
            count("*").alias("sighting_count"),
        )
        .select(
            *VERSION_KEY,
            day_before_next_version().alias("realtime_end"),
            "value",
            "last_seen",
            "sighting_count",
        )
    )


def compute_history_changes(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the versions to insert or close in the stored history, with their ``merge_action``.

    Only snapshots newer than an observation's latest stored version are considered. Those that
    match that version are no-ops, so the merge is idempotent: reapplying snapshots yields no rows.
    """
    latest_versions = (
        of_series(history, snapshots)
        .groupBy(OBSERVATION_KEY)
        .agg(
            F.max("realtime_start").alias("stored_start"),
            max_by("realtime_end", "realtime_start").alias("stored_end"),
            max_by("value", "realtime_start").alias("stored_value"),
        )
    )
    snapshot_date = col("realtime_start")
    in_stored_period = coalesce(snapshot_date <= col("stored_end"), lit(False))
    is_unchanged = in_stored_period & col("value").eqNullSafe(col("stored_value"))
    first_change_date = F.min(when(~is_unchanged, snapshot_date)).over(
        Window.partitionBy(OBSERVATION_KEY)
    )
    new_versions = merge_unchanged_versions(
        snapshots.join(latest_versions, OBSERVATION_KEY, "left")
        .where(col("stored_start").isNull() | (snapshot_date > col("stored_start")))
        .withColumn("first_news", first_change_date)
        .where(snapshot_date >= col("first_news"))
    )
    inserted = struct(
        "realtime_start", "realtime_end", "value", lit("inserted").alias("merge_action")
    )
    closed = struct(
        col("stored_start").alias("realtime_start"),
        date_sub(snapshot_date, 1).alias("realtime_end"),
        col("stored_value").alias("value"),
        lit("closed").alias("merge_action"),
    )
    changes = array(
        inserted, when(in_stored_period & (snapshot_date == col("first_news")), closed)
    )
    return new_versions.select(*OBSERVATION_KEY, inline(array_compact(changes)))
