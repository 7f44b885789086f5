"""Quota alerts from the stream of API calls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, timestamp_micros

from macroloom.functions.clock import epoch_micros, from_epoch_seconds
from macroloom.operators.quota import (
    ACCOUNT_KEY,
    QUOTA_WINDOW_SECONDS,
    WINDOW_STEP_SECONDS,
    get_metered_calls,
    find_windows_at_quota,
    pool_quota,
)
from macroloom.options import parse_count
from macroloom.sources.merging import KeepLatest
from macroloom.sources.output import Output
from macroloom.sources.scratch import cached
from macroloom.sources.tables import LandedTables
from macroloom.streaming.runner import FILES_PER_BATCH, StreamFlow, run_flow_into_table
from macroloom.streaming.windows import EventArchive, WindowLedger, EventTimeWindows

OVER_QUOTA_WINDOWS = EventTimeWindows(
    ACCOUNT_KEY,
    QUOTA_WINDOW_SECONDS,
    WINDOW_STEP_SECONDS,
    identity=["request_id"],
    order=["requested_at"],
    aggregates=lambda: [count("*").alias("calls")],
    condition=lambda: col("calls") >= pool_quota(),
)


def stream_quota_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Write the one-minute windows in which a client reached its quota to ``quota_alerts``.

    Windows slide every ten seconds. Each micro-batch is added to ``calls_by_day`` and the affected
    windows are recounted from the days they cover, so late or duplicate calls count exactly once.
    Counts never decrease, so the alert table can keep the maximum.
    """
    output = Output(spark, output_dir)
    archive = EventArchive(output, "calls_by_day", OVER_QUOTA_WINDOWS)
    alerts_table = output.table(
        "quota_alerts", KeepLatest([*ACCOUNT_KEY, "window_start"], ["calls"])
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch) as calls:
            archive.add(calls)
            alerts_table.upsert(
                _to_alerts(archive.recount(calls, OVER_QUOTA_WINDOWS.placed(calls)))
            )

    calls = _read_call_events(LandedTables(spark, data_dir), files_per_batch)
    return run_flow_into_table(
        alerts_table, StreamFlow(calls, process_batch, "_calls_progress"), poll_seconds
    )


def stream_closed_quota_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    delay_seconds: int = 600,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Publish each closed window that reached the quota to ``quota_ledger``, then any corrections.

    Use this for billing or on-call alerting, which must not act on partial counts. A one-minute
    window closes when a call occurs ``delay_seconds`` after its end. Any late call for that window
    appends a correction. Returns the current counts of the closed windows.
    """
    delay = timedelta(seconds=parse_count(delay_seconds, "delay_seconds", least=0))
    ledger = WindowLedger(
        Output(spark, output_dir), "quota_ledger", OVER_QUOTA_WINDOWS, delay
    )
    calls = _read_call_events(LandedTables(spark, data_dir), files_per_batch)
    return _to_alerts(ledger.follow(calls, poll_seconds))


def _read_call_events(tables: LandedTables, files_per_batch: int) -> DataFrame:
    calls = get_metered_calls(tables.stream("request_log", files_per_batch))
    return calls.withColumn(
        "event_time", timestamp_micros(epoch_micros(col("requested_at")))
    )


def _to_alerts(window_counts: DataFrame) -> DataFrame:
    window_start = from_epoch_seconds(col("start")).alias("window_start")
    return window_counts.select(
        *ACCOUNT_KEY,
        window_start,
        "calls",
        (col("calls") - pool_quota()).alias("excess"),
    )


def live_quota_alerts(request_log: DataFrame, watermark_delay: str) -> DataFrame:
    """Return quota alerts as an update-mode streaming DataFrame, for low latency and any sink.

    Counts are kept in Spark's state store and evicted by the watermark, so calls that arrive more
    than ``watermark_delay`` late are missed. The session time zone must be UTC.
    """
    calls = get_metered_calls(request_log).withColumn(
        "requested_at", col("requested_at").cast("timestamp")
    )
    watermarked_calls = calls.withWatermark("requested_at", watermark_delay)
    alerts = find_windows_at_quota(
        watermarked_calls.dropDuplicatesWithinWatermark(["request_id"])
    )
    return alerts.withColumn("window_start", col("window_start").cast("timestamp_ntz"))
