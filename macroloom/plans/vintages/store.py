"""Jobs that build and maintain tables of observation versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from macroloom.operators.history import (
    compute_history_changes,
    merge_snapshots_into_periods,
    deduplicate_daily_snapshots,
)
from macroloom.operators.vintages import (
    VERSION_KEY,
    compute_effective_periods,
    deduplicate_versions,
)
from macroloom.sources.loading import screened
from macroloom.sources.merging import KeepLastWrite
from macroloom.sources.output import Output
from macroloom.sources.payloads.observations import observation_rows, parse_observations
from macroloom.sources.scratch import cached, materialize
from macroloom.sources.tables import LandedTables


def build_observation_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the landed rows into ``observation_store``, with one typed row per version.

    If its closing row is missing, a version is truncated to the day before the next one, so periods
    never overlap. Gaps and withdrawals are preserved. Versions that end before they start are
    quarantined.
    """
    output = Output(spark, output_dir)
    landing_count = count_distinct("row_id").alias("landings")
    ends_before_start = col("realtime_end") < col("realtime_start")
    with cached(
        deduplicate_versions(
            LandedTables(spark, data_dir)["observations"], landing_count
        )
    ) as versions:
        rejected = versions.where(ends_before_start).withColumn(
            "reason", lit("ends_before_start")
        )
        output.quarantine("observation_store").replace(rejected)
        valid = versions.where(~ends_before_start).withColumn(
            "landed_end", col("realtime_end")
        )
        store = compute_effective_periods(valid).select(
            *VERSION_KEY,
            "realtime_end",
            "value",
            (col("realtime_end") < col("landed_end")).alias("was_cut"),
            "landings",
        )
        return output.table("observation_store").replace(store).read()


def merge_snapshots_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge snapshots into ``history`` (SCD Type 2): close revised versions and insert new ones.

    The table is initialized from the landed versions. A merge writes only the versions it closes
    or inserts, and ``merge_action`` records the latest action on each. Dates missing from a
    snapshot are not closed, because a response may cover only part of a series.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    history = output.table("history", KeepLastWrite(VERSION_KEY))
    if not history.exists():
        history.replace(
            deduplicate_versions(landed["observations"]).withColumn(
                "merge_action", lit("kept")
            )
        )
    with screened(
        parse_observations(landed["api_responses"]), output, "history"
    ) as parsed:
        snapshots = materialize(deduplicate_daily_snapshots(observation_rows(parsed)))
    history.upsert(compute_history_changes(history.read(), snapshots))
    return history.read()


def history_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive real-time periods from successive snapshots alone.

    A value is valid from the day it first appears until the day before a different value appears.
    """
    parsed = parse_observations(LandedTables(spark, data_dir)["api_responses"])
    return merge_snapshots_into_periods(
        deduplicate_daily_snapshots(observation_rows(parsed))
    )
