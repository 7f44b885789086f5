"""Serve requests to the maps service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from macroloom.functions.parameters import DATE, TEXT, one_of, one_of_ignore_case
from macroloom.functions.periods import AGGREGATION_METHODS, MONTH_PERIODS, OPEN_END
from macroloom.functions.units import UNIT_CODES
from macroloom.operators import maps, serving
from macroloom.operators.endpoints import Endpoint
from macroloom.operators.joins import lookup_join, salted_join
from macroloom.operators.maps import CROSS_SECTION_KEY, GROUP_KEY
from macroloom.operators.timeseries import (
    can_affect_range,
    convert,
    converted_date,
    in_range,
)
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize, materialize_for_join
from macroloom.sources.tables import LandedTables

# Join key between regional requests and regional values.
_MEASURE_KEY = [*GROUP_KEY, "season", "units"]

MAP_SERIES_REQUEST = Endpoint(
    "/series/data", required={"series_id": TEXT}, optional={"date": DATE}
)
SERIES_GROUP_REQUEST = Endpoint("/series/group", required={"series_id": TEXT})
SHAPES_REQUEST = Endpoint("/shapes/file", required={"shape": one_of(maps.REGION_TYPES)})
REGIONAL_REQUEST = Endpoint(
    "/regional/data",
    required={
        **dict.fromkeys(_MEASURE_KEY, TEXT),
        "date": DATE,
        "frequency": one_of_ignore_case(MONTH_PERIODS),
    },
    optional={
        "start_date": DATE,
        "aggregation_method": one_of(AGGREGATION_METHODS),
        "transformation": one_of(UNIT_CODES),
    },
    defaults={"aggregation_method": "avg", "transformation": "lin"},
)


def serve_map_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the map of a series' group on the requested date, defaulting to the group's latest."""
    landed = LandedTables(spark, data_dir)
    regional_values = landed["regional_values"]
    accepted = MAP_SERIES_REQUEST.read(landed["request_log"]).accepted
    latest_dates = regional_values.groupBy(GROUP_KEY).agg(
        F.max("obs_date").alias("newest")
    )
    requests = lookup_join(
        _with_series_group(accepted, regional_values),
        latest_dates,
        GROUP_KEY,
        spread_by="request_id",
    )
    requests = requests.select(
        "request_id", *GROUP_KEY, coalesce("date", "newest").alias("obs_date")
    )
    requested_keys = requests.select(CROSS_SECTION_KEY).distinct()
    requested_values = lookup_join(
        regional_values, requested_keys, CROSS_SECTION_KEY, spread_by="row_id"
    )
    entries = materialize(
        maps.get_latest_regional_entries(requested_values, "series_id")
    )
    cross_sections = entries.select(CROSS_SECTION_KEY).distinct()
    shape_values = maps.join_values_to_shapes(
        cross_sections, entries, landed["region_shapes"], CROSS_SECTION_KEY
    )
    return salted_join(
        requests, shape_values, CROSS_SECTION_KEY, spread_by="request_id"
    ).select(
        "request_id",
        "shape_id",
        "series_group",
        "obs_date",
        "value",
        col("series_id").alias("region_series_id"),
    )


def _with_series_group(requests: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add the series group to each request, keeping only requests for known regional series."""
    series_groups = maps.get_latest_series_groups(memberships).join(
        requests, "series_id", "semi"
    )
    return lookup_join(requests, series_groups, ["series_id"], spread_by="request_id")


def serve_regional_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve a group's maps, with per-request date range, frequency and transformation.

    Each region is converted before the date range filter, so the first period also has a base
    value for its transformation. Results are written with their geometry to ``regional_answers``,
    and rejected requests to ``quarantine/regional_answers``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    shapes = landed["region_shapes"]
    accepted, rejected = REGIONAL_REQUEST.read(landed["request_log"])
    output.quarantine("regional_answers").replace(rejected)

    requests, queries = serving.deduplicate_requests(
        accepted, *accepted.drop("request_id").columns
    )
    values = materialize(
        _compute_regional_values(materialize(queries), landed["regional_values"])
    )
    periods = values.select("question", "region_type", "obs_date").distinct()
    shape_values = maps.join_values_to_shapes(periods, values, shapes, periods.columns)
    request_keys = requests.select("request_id", "question")
    results = salted_join(
        request_keys, shape_values, ["question"], spread_by="request_id"
    ).select("request_id", col("obs_date").alias("period_date"), "shape_id", "value")
    stored = (
        output.table("regional_answers")
        .replace(maps.with_geometry(results, shapes))
        .read()
    )
    return stored.select(results.columns)


def _compute_regional_values(
    queries: DataFrame, regional_values: DataFrame
) -> DataFrame:
    """Compute the converted ``value`` per region and period in each query's date range."""
    groups = materialize_for_join(queries.select(GROUP_KEY).distinct())
    requested_values = regional_values.join(groups, GROUP_KEY, "semi")
    entries = maps.get_latest_regional_entries(
        requested_values, key=[*_MEASURE_KEY, "obs_date", "region_name"]
    )
    # `date` filters period labels rather than input rows, so the last period is aggregated in full.
    queries_with_range = queries.withColumns(
        {
            "observation_start": coalesce("start_date", "date"),
            "observation_end": lit(OPEN_END),
            "own_frequency": col("frequency"),
        }
    )
    inputs = (
        salted_join(queries_with_range, entries, _MEASURE_KEY, spread_by="question")
        .withColumn("units", col("transformation"))
        .where((converted_date() <= col("date")) & can_affect_range())
    )
    converted = convert(inputs, ["question", "region_name"])
    return (
        lookup_join(
            converted, queries_with_range, ["question"], spread_by="region_name"
        )
        .where(in_range())
        .select("question", "region_type", "obs_date", "region_name", "value")
    )


def serve_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the map group of a series, with the group's metadata and date range."""
    landed = LandedTables(spark, data_dir)
    accepted = SERIES_GROUP_REQUEST.read(landed["request_log"]).accepted
    memberships = materialize(maps.aggregate_memberships(landed["regional_values"]))
    group_summaries = maps.summarize_groups(memberships)
    requests = _with_series_group(accepted, memberships)
    results = lookup_join(requests, group_summaries, GROUP_KEY, spread_by="request_id")
    return results.select("request_id", "series_id", *group_summaries.columns)


def serve_shape_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all shapes of a region type as GeoJSON geometry and properties."""
    landed = LandedTables(spark, data_dir)
    accepted = SHAPES_REQUEST.read(landed["request_log"]).accepted
    requests = accepted.withColumnRenamed("shape", "region_type")
    shapes = landed["region_shapes"]
    results = salted_join(requests, shapes, ["region_type"], spread_by="request_id")
    return results.select("request_id", *shapes.columns)
