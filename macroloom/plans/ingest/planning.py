"""Refresh planning and coverage audits that identify data the collector still needs to fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    lower,
    struct,
    to_json,
    transform,
    when,
)

from macroloom.functions.periods import OPEN_END, OPEN_START
from macroloom.operators.catalog import popularity_order
from macroloom.operators.coverage import explode_gaps, with_gaps
from macroloom.operators.ranking import number_rows, page_number
from macroloom.operators.vintages import get_latest_versions
from macroloom.options import parse_count
from macroloom.plans.ingest.catalog import upsert_series_catalog
from macroloom.sources.output import Output
from macroloom.sources.payloads.observations import parse_observations
from macroloom.sources.scratch import cached
from macroloom.sources.tables import LandedTables


def plan_series_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    calls_per_minute: int = 120,
) -> DataFrame:
    """Plan an API call for each series that was never fetched or may be stale.

    The catalogue is first updated with ``upsert_series_catalog``. ``reason`` is ``never_fetched``,
    ``unknown_update`` or ``stale``; failed responses do not count as fetches. Series are
    prioritized by popularity, and each call requests vintages starting at the latest stored one.
    Calls are written to ``planned_calls`` in per-minute batches that respect the rate limit.
    """
    parse_count(calls_per_minute, "calls_per_minute")
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    valid_fetched_at = when(col("reason").isNull(), col("fetched_at")).alias(
        "fetched_at"
    )
    fetches = (
        parse_observations(landed["api_responses"])
        .select("series_id", valid_fetched_at)
        .unionByName(landed["observations"], allowMissingColumns=True)
        .groupBy("series_id")
        .agg(
            F.max("fetched_at").alias("last_fetched"),
            F.max("realtime_start").alias("newest"),
        )
    )
    last_updated = col("last_updated")
    last_fetched = col("last_fetched")
    reason = (
        when(last_fetched.isNull(), "never_fetched")
        .when(last_updated.isNull(), "unknown_update")
        .when(last_updated > last_fetched, "stale")
    )
    fetch_from = coalesce("newest", lit(OPEN_START)).alias("fetch_from")
    series_to_refresh = (
        upsert_series_catalog(spark, data_dir, output.path)
        .join(fetches, "series_id", "left")
        .select(
            "series_id",
            reason.alias("reason"),
            last_updated,
            last_fetched,
            fetch_from,
            "popularity",
        )
        .dropna(subset="reason")
    )
    plan = (
        number_rows(series_to_refresh, [], popularity_order())
        .withColumn("minute_no", page_number(col("position"), calls_per_minute))
        .drop("popularity", "group_size")
    )
    period = [
        col("fetch_from").alias("realtime_start"),
        lit(OPEN_END).alias("realtime_end"),
    ]
    calls = plan.select(
        "minute_no",
        "position",
        lit("/series/observations").alias("endpoint"),
        to_json(struct("series_id", *period)).alias("params"),
    )
    output.table("planned_calls").replace(calls)
    return plan


def audit_series_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile collected observations with the catalogue and report missing periods.

    Returns one row per catalogued or observed series. The expected date range comes from the
    catalogue; null bounds default to the first or last current observation date. Daily series are
    expected on weekdays only. Writes the report to ``series_coverage`` and each run of consecutive
    missing periods to ``coverage_gaps``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    is_current = col("realtime_end") == OPEN_END
    dates = col("dates")
    # collect_list is safe here: each series has at most one element per calendar date.
    observation_stats = (
        get_latest_versions(landed["observations"])
        .groupBy("series_id")
        .agg(
            count_if(is_current).alias("row_count"),
            count_if(is_current & col("value").isNull()).alias("missing_count"),
            count_if(~is_current).alias("withdrawn_count"),
            collect_list(when(is_current, col("obs_date"))).alias("dates"),
        )
        .withColumns({"first_date": array_min(dates), "last_date": array_max(dates)})
    )
    series = (
        landed["series_catalog"]
        .withColumn("is_listed", lit(True))
        .join(observation_stats, "series_id", "full")
        .fillna(
            {
                "is_listed": False,
                "row_count": 0,
                "missing_count": 0,
                "withdrawn_count": 0,
            }
        )
        .select(
            "series_id",
            "is_listed",
            *observation_stats.columns[1:],
            lower("frequency_short").alias("frequency"),
            coalesce("observation_start", "first_date").alias("span_start"),
            coalesce("observation_end", "last_date").alias("span_end"),
        )
    )
    gap_lengths = transform("gaps", lambda gap: gap.last - gap.first + 1)
    zero = lit(0).cast("bigint")
    absent_periods = aggregate(gap_lengths, zero, lambda total, length: total + length)
    longest_gap = array_max(array_append(gap_lengths, zero))
    with cached(with_gaps(series).drop("dates", "span_start", "span_end")) as coverage:
        output.table("coverage_gaps").replace(explode_gaps(coverage))
        report = coverage.withColumns(
            {"absent_periods": absent_periods, "longest_gap": longest_gap}
        )
        return (
            output.table("series_coverage")
            .replace(report.drop("frequency", "gaps"))
            .read()
        )
