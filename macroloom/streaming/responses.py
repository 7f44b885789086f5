"""Streaming jobs over fetched API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macroloom.operators.vintages import OBSERVATION_KEY
from macroloom.sources.loading import screened
from macroloom.sources.merging import KeepLastWrite, KeepLatest
from macroloom.sources.output import BUCKETS, Output
from macroloom.sources.payloads.catalog import parse_series, series_rows
from macroloom.sources.payloads.envelope import FETCH_ORDER, rejected
from macroloom.sources.payloads.observations import observation_rows, parse_observations
from macroloom.sources.tables import LandedTables
from macroloom.streaming.runner import FILES_PER_BATCH, StreamFlow, run_flow_into_table
from macroloom.streaming.state import track_latest_facts


def stream_collect_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the most recently fetched value of each observation into ``collected_observations``.

    ``first_fetched_at`` records when the observation was first fetched. Invalid responses are
    quarantined with their failure reason.
    """
    output = Output(spark, output_dir)
    merge_rule = KeepLatest(OBSERVATION_KEY, FETCH_ORDER, least=["first_fetched_at"])
    table = output.table("collected_observations", merge_rule)

    def upsert_observations(batch: DataFrame, _: int) -> None:
        with screened(
            parse_observations(batch), output, "collected_observations"
        ) as parsed:
            entries = observation_rows(parsed, "fetched_at")
            observations = entries.select(
                *OBSERVATION_KEY, "value", *FETCH_ORDER, "fetched_at"
            )
            table.upsert(observations.withColumn("first_fetched_at", col("fetched_at")))

    responses = LandedTables(spark, data_dir).stream("api_responses", files_per_batch)
    observation_responses = responses.where(col("kind") == "observations")
    return run_flow_into_table(
        table, StreamFlow(observation_responses, upsert_observations), poll_seconds
    ).drop("position")


def stream_series_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Upsert each series' latest update from the polled update feed into ``latest_updates``.

    Keyed state holds all update timestamps, to deduplicate updates seen in multiple polls. Invalid
    responses are quarantined with their failure reason.
    """
    output = Output(spark, output_dir)
    key = ["series_id"]
    quarantine = output.quarantine("series_updates")
    updates_table = output.table(
        "latest_updates", KeepLastWrite(key), bucket_by=key, buckets=buckets
    )
    responses = LandedTables(spark, data_dir).stream("api_responses", files_per_batch)
    parsed = parse_series(responses.where(col("endpoint") == "/series/updates"))
    entries = series_rows(parsed).dropna(subset="last_updated")
    updates = entries.select(
        "series_id", "title", "observation_end", "last_updated", *FETCH_ORDER
    )
    latest_updates = track_latest_facts(
        updates, "last_updated", FETCH_ORDER, "update_count"
    ).drop(*FETCH_ORDER)
    updates_flow = StreamFlow(
        latest_updates, lambda batch, _: updates_table.upsert(batch), "_state", "update"
    )
    quarantine_flow = StreamFlow(
        rejected(parsed), lambda batch, _: quarantine.upsert(batch), "_refusals"
    )
    return run_flow_into_table(
        updates_table, updates_flow, poll_seconds, quarantine_flow
    )
