"""Service usage metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    map_entries,
    sort_array,
    when,
    xxhash64,
)

from macroloom.functions.parameters import TEXT
from macroloom.operators.quota import (
    ACCOUNT_KEY,
    QUOTA_WINDOW_SECONDS,
    get_metered_calls,
    pool_quota,
    count_trailing_minute_calls,
)
from macroloom.operators.validation import parse_logged_requests
from macroloom.sources.tables import LandedTables

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def quota_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's quota usage and the required wait time for each call.

    Usage includes the call itself and calls with the same timestamp. A throttled call must wait
    until the oldest call in the window is one minute old.
    """
    calls = get_metered_calls(LandedTables(spark, data_dir)["request_log"]).distinct()
    is_throttled = col("calls") >= pool_quota()
    return calls.join(
        count_trailing_minute_calls(calls), [*ACCOUNT_KEY, "requested_at"]
    ).select(
        "request_id",
        *ACCOUNT_KEY,
        "calls",
        is_throttled.alias("throttled"),
        when(is_throttled, QUOTA_WINDOW_SECONDS - col("oldest_age"))
        .otherwise(0.0)
        .alias("wait_seconds"),
    )


def repeated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate calls that caching would have avoided, per day and service.

    Calls are duplicates if their endpoint and non-null parameters match, ignoring key order and
    JSON whitespace. ``saved_per_client`` assumes a daily cache per client, and ``saved_shared`` a
    single shared one. Calls with no client id or with unparseable params are excluded.
    """
    log = LandedTables(spark, data_dir)["request_log"].where(
        col("client_id").isNotNull()
    )
    log_with_day = log.withColumn("request_day", col("requested_at").cast("date"))
    group_cols = ["request_day", "service"]
    sorted_params = sort_array(map_entries("parameters")).alias("asked")
    request_counts = (
        parse_logged_requests(log_with_day, *group_cols, "endpoint", "client_id")
        .groupBy(*group_cols, "endpoint", sorted_params)
        .agg(
            count("parameters").alias("calls"),
            count_distinct("client_id").alias("clients"),
        )
        .where(col("calls") > 0)
    )
    return request_counts.groupBy(group_cols).agg(
        F.sum("calls").alias("call_count"),
        F.sum(col("calls") - col("clients")).alias("saved_per_client"),
        F.sum(col("calls") - 1).alias("saved_shared"),
    )


def series_demand_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day and service, with approximate distinct series and client counts."""
    log = LandedTables(spark, data_dir)["request_log"]
    log_with_day = log.withColumn("request_day", col("requested_at").cast("date"))
    return (
        parse_logged_requests(log_with_day, "request_day", "service", "client_id")
        .withColumn("series_id", TEXT.value(col("parameters")["series_id"]))
        .groupBy("request_day", "service")
        .agg(
            count("*").alias("request_count"),
            _estimate_distinct_count(col("series_id")).alias("series_estimate"),
            _estimate_distinct_count(col("client_id")).alias("client_estimate"),
        )
    )


def _estimate_distinct_count(value: Column) -> Column:
    # Hash first so that empty strings are counted; the HLL sketch would otherwise skip them.
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, HLL_LG_CONFIG_K))
