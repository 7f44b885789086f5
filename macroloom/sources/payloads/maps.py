"""Parsers for maps API responses: series groups, shapes and regional cross-sections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    exists,
    from_json,
    get_json_object,
    json_tuple,
    lit,
    map_entries,
    posexplode,
    regexp_count,
    size,
    transform,
)

from macroloom.functions.parsing import to_day, to_number
from macroloom.sources.payloads.envelope import (
    explode_accepted_entries,
    parse_responses,
    reject_responses,
    require_entry_fields,
)

# The fields that describe a series group; all are required.
_GROUP_FIELDS = (
    "series_group",
    "title",
    "region_type",
    "season",
    "units",
    "frequency",
    "min_date",
    "max_date",
)
_GROUPS_SCHEMA = (
    f"array<struct<{', '.join(f'{name} string' for name in _GROUP_FIELDS)}>>"
)

# Declaring a field as a string preserves nested JSON as text. This leaves geometry unchanged and
# allows regional values to be either numbers or strings.
SERIES_GROUP_SCHEMA = "series_group string"
SHAPES_SCHEMA = "features array<struct<id string, properties string, geometry string>>"
REGIONAL_SCHEMA = """meta struct<
    region string, units string, frequency string,
    data map<string, array<struct<region string, code string, value string, series_id string>>>>"""

# A GeoJSON position is an array that starts with a number.
_COORDINATE_PATTERN = r"\[\s*-?\d"


def parse_series_groups(responses: DataFrame) -> DataFrame:
    """Parse series-group responses (a single object or an array), requiring every entry field."""
    # With an array schema, Spark parses a single object as a one-element array.
    entries = from_json("body.series_group", _GROUPS_SCHEMA)
    return require_entry_fields(
        parse_responses(responses, "series_group", SERIES_GROUP_SCHEMA, entries),
        *_GROUP_FIELDS,
    )


def series_group_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per series-group entry, with the requested ``series_id``."""
    entries = explode_accepted_entries(parsed, "series_id")
    flattened = entries.select("response_id", "position", "series_id", "entry.*")
    return flattened.withColumns(
        {name: to_day(col(name)) for name in ("min_date", "max_date")}
    )


def parse_shapes(responses: DataFrame) -> DataFrame:
    """Parse GeoJSON feature collections."""
    return parse_responses(responses, "shapes", SHAPES_SCHEMA, col("body.features"))


def shape_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per feature, with its geometry and properties as JSON strings."""
    features = explode_accepted_entries(parsed, "shape").select(
        "*",
        json_tuple("entry.geometry", "type", "coordinates").alias(
            "type", "coordinates"
        ),
    )
    return features.select(
        "response_id",
        "position",
        col("shape").alias("region_type"),
        col("entry.id").alias("feature_id"),
        get_json_object("entry.properties", "$.name").alias("name"),
        col("type").alias("geometry_type"),
        coalesce(regexp_count("coordinates", lit(_COORDINATE_PATTERN)), lit(0)).alias(
            "point_count"
        ),
        col("entry.geometry").alias("geometry_json"),
        col("entry.properties").alias("properties_json"),
    )


def parse_regional(responses: DataFrame) -> DataFrame:
    """Parse regional responses into entries with a date as ``key`` and its regions as ``value``."""
    parsed = parse_responses(
        responses,
        "regional",
        REGIONAL_SCHEMA,
        map_entries("body.meta.data"),
        region_type=col("body.meta.region"),
        units=col("body.meta.units"),
        frequency=col("body.meta.frequency"),
    )
    return reject_responses(parsed, no_region=coalesce("region_type", lit("")) == "")


def parse_dated_regional(responses: DataFrame) -> DataFrame:
    """Parse regional responses, rejecting those with invalid or duplicate date keys."""
    dates = transform("entries.key", to_day)
    return reject_responses(
        parse_regional(responses),
        bad_date=exists(dates, lambda date: date.isNull()),
        repeated_date=size(array_distinct(dates)) < size("entries"),
    )


def regional_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per date and region; ``position`` is the 1-based index within the date."""
    dates = explode_accepted_entries(parsed, "region_type", "units", "frequency")
    regions = dates.select("*", posexplode("entry.value").alias("place", "item"))
    return regions.select(
        "response_id",
        to_day(col("entry.key")).alias("obs_date"),
        (col("place") + 1).alias("position"),
        "region_type",
        "units",
        "frequency",
        col("item.region").alias("region_name"),
        col("item.code").alias("region_code"),
        "item.series_id",
        to_number(col("item.value")).alias("value"),
    )
