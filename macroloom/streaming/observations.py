"""Streaming jobs over observation versions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    when,
)

from macroloom.functions.core import integer_divide
from macroloom.functions.parsing import to_number
from macroloom.functions.periods import OPEN_END, period_label
from macroloom.operators.catalog import get_series_ids_by_frequency
from macroloom.operators.timeseries import period_summary
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    VERSION_KEY,
    merge_unchanged_versions,
)
from macroloom.options import parse_count
from macroloom.sources.merging import KeepLastWrite
from macroloom.sources.output import BUCKETS, Output
from macroloom.sources.scratch import materialize_and_check_broadcast
from macroloom.sources.tables import LandedTables
from macroloom.streaming.runner import FILES_PER_BATCH, StreamFlow, run_flow_into_table
from macroloom.streaming.state import track_fact_histories
from macroloom.streaming.windows import SECONDS_PER_DAY, WindowLedger, EventTimeWindows

_WEEK_KEY = ["series_id", "week_end"]
_VERSION_ORDER = ["realtime_start", "row_id"]
# A catalog too large to broadcast is replicated once per salt, to spread the rows of a hot series.
_CATALOG_SALT_BUCKETS = 16

WEEKLY_WINDOWS = EventTimeWindows(
    ["series_id"],
    length=7 * SECONDS_PER_DAY,
    step=7 * SECONDS_PER_DAY,
    identity=["obs_date"],
    order=_VERSION_ORDER,
    aggregates=period_summary,
    # Align windows to Mondays; the first Monday after the Unix epoch was 1970-01-05.
    offset=4 * SECONDS_PER_DAY,
)


def stream_vintage_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain ``vintage_history``, with one real-time period per run of equal values.

    Only version start dates are used, and each observation's last period is open-ended. A late
    version or correction may split or merge earlier runs, so all versions are kept in keyed state
    and all periods of an affected observation are replaced together.
    """
    history_table = Output(spark, output_dir).table(
        "vintage_history",
        KeepLastWrite(OBSERVATION_KEY),
        bucket_by=["series_id"],
        buckets=buckets,
    )

    def upsert_periods(versions: DataFrame, _: int) -> None:
        history_table.upsert(
            merge_unchanged_versions(versions).select(
                *VERSION_KEY, "realtime_end", "value"
            )
        )

    observations = LandedTables(spark, data_dir).stream("observations", files_per_batch)
    changes = observations.select(
        *VERSION_KEY, "row_id", to_number(col("value")).alias("value")
    )
    updated_histories = track_fact_histories(
        changes, "obs_date", VERSION_KEY, ["row_id"]
    )
    return run_flow_into_table(
        history_table,
        StreamFlow(updated_histories, upsert_periods, "_state", "update"),
        poll_seconds,
    )


def stream_period_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Maintain the weekly (Monday to Sunday) means, sums and closing values of daily series.

    A revision replaces a day's value in keyed state and a withdrawal removes it; the affected weeks
    are then re-aggregated. A week with no remaining values stays in ``weekly_aggregates`` with a
    count of 0 and is not returned. The catalog is read when the job starts.
    """
    weekly_table = Output(spark, output_dir).table(
        "weekly_aggregates",
        KeepLastWrite(_WEEK_KEY),
        bucket_by=["series_id"],
        buckets=buckets,
    )

    def upsert_weeks(batch: DataFrame, _: int) -> None:
        weekly_table.upsert(batch.groupBy(_WEEK_KEY).agg(*period_summary()))

    daily_values = _read_daily_values(LandedTables(spark, data_dir), files_per_batch)
    with_week_end = daily_values.withColumn(
        "week_end", period_label(col("obs_date"), lit("w"))
    )
    updated_histories = track_fact_histories(
        with_week_end, "week_end", OBSERVATION_KEY, _VERSION_ORDER
    )
    aggregates = run_flow_into_table(
        weekly_table,
        StreamFlow(updated_histories, upsert_weeks, "_state", "update"),
        poll_seconds,
    )
    return aggregates.where(col("value_count") > 0)


def stream_closed_weeks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delay_days: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Publish each closed week of the daily series to ``weekly_ledger``, then any corrections.

    A week closes when any daily series has a date ``delay_days`` after the following Monday. After
    that, a late value, revision or withdrawal appends a correction, so the ledger also records what
    was published when. Returns the current aggregates of the closed weeks that have values.
    """
    delay = timedelta(days=parse_count(delay_days, "delay_days", least=0))
    output = Output(spark, output_dir)
    ledger = WindowLedger(
        output, "weekly_ledger", WEEKLY_WINDOWS, delay, days_per_folder=364
    )
    event_time = timestamp_seconds(
        unix_date("obs_date").cast("bigint") * SECONDS_PER_DAY
    )
    daily_values = _read_daily_values(LandedTables(spark, data_dir), files_per_batch)
    closed_weeks = ledger.follow(
        daily_values.withColumn("event_time", event_time), poll_seconds
    )
    week_end = date_from_unix_date(integer_divide(col("start"), SECONDS_PER_DAY) + 6)
    with_week_end = closed_weeks.withColumn("start", week_end).withColumnRenamed(
        "start", "week_end"
    )
    return with_week_end.where(col("value_count") > 0)


def _read_daily_values(tables: LandedTables, files_per_batch: int) -> DataFrame:
    """Stream the versions of daily series, with a null ``value`` for versions no longer current."""
    observations = tables.stream("observations", files_per_batch)
    daily_ids, can_broadcast = materialize_and_check_broadcast(
        get_series_ids_by_frequency(tables["series_catalog"], ["d"])
    )
    if can_broadcast:
        observations = observations.join(broadcast(daily_ids), "series_id", "semi")
    else:
        replicated_ids = daily_ids.withColumn(
            "salt", explode(lit(list(range(_CATALOG_SALT_BUCKETS))))
        )
        salted = observations.withColumn(
            "salt", pmod(F.hash("row_id"), lit(_CATALOG_SALT_BUCKETS))
        )
        observations = salted.join(replicated_ids, replicated_ids.columns, "semi")
    current_value = when(col("realtime_end") == OPEN_END, to_number(col("value")))
    return observations.select(*VERSION_KEY, "row_id", current_value.alias("value"))
