"""Loaders for single-series responses."""

from pyspark.sql import DataFrame, SparkSession

from macroloom.sources.loading import load_new_entries, merge_new_entries
from macroloom.sources.merging import KeepLatest
from macroloom.sources.output import Output
from macroloom.sources.payloads.observations import (
    observation_rows,
    parse_observations,
    parse_vintage_dates,
    vintage_date_rows,
)
from macroloom.sources.tables import LandedTables


def load_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Type the entries of all observation responses into the table ``fetched_observations``.

    Every entry keeps its row and place, also with a repeated date or a missing value. A response
    without a series, or with an entry that has no real date, is quarantined whole.
    """
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    return load_new_entries(
        responses, parse_observations, observation_rows, output, "fetched_observations"
    )


def load_vintage_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the dates on which each series changed into ``vintage_dates``.

    Dates accumulate and are never deleted. Each row records the first response to list the date.
    """
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    merge_strategy = KeepLatest(
        ["series_id", "vintage_date"], least=["first_response_id"]
    )

    def extract_vintage_dates(parsed: DataFrame) -> DataFrame:
        return vintage_date_rows(parsed).withColumnRenamed(
            "response_id", "first_response_id"
        )

    return merge_new_entries(
        responses,
        parse_vintage_dates,
        extract_vintage_dates,
        output,
        "vintage_dates",
        merge_strategy,
    )
