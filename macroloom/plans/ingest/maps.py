"""Loaders for maps service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from macroloom.operators.maps import join_values_to_shapes, with_geometry
from macroloom.operators.winners import latest_per_key
from macroloom.sources.loading import load_new_entries, deduplicate_responses, screened
from macroloom.sources.output import Output
from macroloom.sources.payloads import maps as payloads
from macroloom.sources.payloads.envelope import explode_accepted_entries
from macroloom.sources.tables import LandedTables


def load_series_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the map groups of the requested series into ``series_groups``."""
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    return load_new_entries(
        responses,
        payloads.parse_series_groups,
        payloads.series_group_rows,
        output,
        "series_groups",
    )


def load_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load GeoJSON features into ``shapes``, partitioned by region type, with raw geometry."""
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    return load_new_entries(
        responses,
        payloads.parse_shapes,
        payloads.shape_rows,
        output,
        "shapes",
        ["region_type"],
    )


def load_regional_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all dates and regions from regional responses into ``regional_values``.

    The table is partitioned by region type. The entire response is quarantined if it contains
    invalid or duplicate dates.
    """
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    return load_new_entries(
        responses,
        payloads.parse_dated_regional,
        payloads.regional_rows,
        output,
        "regional_values",
        ["region_type"],
    )


def build_regional_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one map per regional response and write the maps to ``regional_maps``.

    Each map includes every shape of the response's region type and uses only the first date in
    the payload. Duplicate regions are resolved by keeping the last value.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    shapes = landed["region_shapes"]
    first_dates = payloads.parse_regional(
        deduplicate_responses(landed["api_responses"])
    ).withColumn("entries", F.slice("entries", 1, 1))
    with screened(first_dates, output, "regional_maps") as parsed:
        maps = explode_accepted_entries(parsed, "region_type").select(
            "response_id", "region_type", col("entry.key").alias("date_key")
        )
        entries = payloads.regional_rows(parsed).select(
            "response_id", "region_name", "position", "value", "series_id"
        )
        values = latest_per_key(entries, ["response_id", "region_name"], ["position"])
        joined = join_values_to_shapes(maps, values, shapes, ["response_id"]).select(
            "response_id",
            "shape_id",
            "region_type",
            "name",
            "date_key",
            "value",
            "series_id",
        )
        stored = (
            output.table("regional_maps").replace(with_geometry(joined, shapes)).read()
        )
    return stored.drop("properties_json")
