"""Per-minute call quotas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, least, lit, pmod, when

from macroloom.functions.clock import MICROS_PER_SECOND, epoch_micros
from macroloom.functions.core import lookup

# Maximum calls per client per minute. The maps service counts against the main pool.
QUOTAS = {"main": 120, "archive": 30}
QUOTA_WINDOW_SECONDS = 60
WINDOW_STEP_SECONDS = 10

ACCOUNT_KEY = ["client_id", "pool"]


def pool_quota() -> Column:
    """Return the quota for the row's ``pool``."""
    return lookup(QUOTAS, col("pool"))


def get_metered_calls(request_log: DataFrame) -> DataFrame:
    """Return the calls with a non-null ``client_id`` and the quota pool they count against."""
    pool = when(col("service") == "archive", "archive").otherwise("main")
    client_calls = request_log.where(col("client_id").isNotNull())
    return client_calls.select(
        "request_id", "client_id", pool.alias("pool"), "requested_at"
    )


def count_trailing_minute_calls(calls: DataFrame) -> DataFrame:
    """Compute the trailing 60-second ``calls`` and ``oldest_age`` per account and ``requested_at``.

    Each call arrives in one clock minute and expires in the next. At any instant, the trailing
    count is the current minute's arrivals so far plus its pending expirations. This allows
    partitioning by clock minute, which avoids skew when one client makes most calls. Two running
    sums replace a sliding window frame, whose cost would be quadratic in the size of a burst.
    """
    window_micros = QUOTA_WINDOW_SECONDS * MICROS_PER_SECOND
    call_micros = col("made")
    is_arrival = col("arrives")
    events = (
        calls.groupBy(*ACCOUNT_KEY, "requested_at")
        .count()
        .withColumn("made", epoch_micros(col("requested_at")))
        .withColumn("arrives", explode(lit([True, False])))
        .withColumn(
            "at", when(is_arrival, call_micros).otherwise(call_micros + window_micros)
        )
        .withColumn("minute", col("at") - pmod("at", lit(window_micros)))
    )
    minute_window = Window.partitionBy(*ACCOUNT_KEY, "minute")
    asc_window = minute_window.orderBy("at")
    desc_window = minute_window.orderBy(desc("at"))
    arrival_count = F.sum(when(is_arrival, col("count")).otherwise(0)).over(asc_window)
    unexpired_count = F.sum(when(~is_arrival, col("count")).otherwise(0)).over(
        desc_window
    )
    oldest = least(
        F.min(when(is_arrival, call_micros)).over(asc_window),
        F.min(call_micros).over(desc_window),
    )
    call_counts = events.withColumns(
        {
            "calls": arrival_count + unexpired_count,
            "oldest_age": (call_micros - oldest) / MICROS_PER_SECOND,
        }
    )
    return call_counts.where(is_arrival).select(
        *ACCOUNT_KEY, "requested_at", "calls", "oldest_age"
    )


def find_windows_at_quota(calls: DataFrame) -> DataFrame:
    """Find the sliding windows in which an account reached its quota. Supports batch and streaming."""
    window = F.window(
        "requested_at",
        f"{QUOTA_WINDOW_SECONDS} seconds",
        f"{WINDOW_STEP_SECONDS} seconds",
    )
    call_counts = calls.groupBy(*ACCOUNT_KEY, window).agg(count("*").alias("calls"))
    return call_counts.where(col("calls") >= pool_quota()).select(
        *ACCOUNT_KEY,
        col("window.start").alias("window_start"),
        "calls",
        (col("calls") - pool_quota()).alias("excess"),
    )
