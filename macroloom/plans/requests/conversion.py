"""Conversion of request parameters to the wire format that the service expects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    forall,
    from_json,
    lower,
    transform,
    when,
)

from macroloom.functions.clock import clock_text, day_text
from macroloom.functions.core import first_match
from macroloom.functions.json_text import STRING, STRING_LIST
from macroloom.functions.parameters import TEXT
from macroloom.functions.parsing import parse_timestamp_ntz
from macroloom.functions.periods import calendar_alias
from macroloom.functions.text import join_dates, join_terms
from macroloom.operators.validation import parse_logged_requests
from macroloom.sources.tables import LandedTables

# Parameters that callers may pass as lists or timestamps.
TAG_LIST_PARAMS = ("tag_names", "exclude_tag_names")
TIME_PARAMS = ("start_time", "end_time")
DATE_PARAMS = (
    "realtime_start",
    "realtime_end",
    "observation_start",
    "observation_end",
    "observation_date",
    "date",
    "start_date",
    "vintage_dates",
)


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each list, date and time parameter in the request log to its wire format.

    Lists are joined and timestamps are formatted as a date or time of day (``converted``). Other
    strings pass through unvalidated (``unchanged``). All other values are ``unconvertible``.
    """
    params = parse_logged_requests(LandedTables(spark, data_dir)["request_log"]).select(
        "request_id", explode_outer("parameters").alias("parameter", "given")
    )
    raw_text = TEXT.value(col("given"))
    converted = col("converted")
    outcome = (
        when(converted.isNotNull(), "converted")
        .when(raw_text.isNotNull(), "unchanged")
        .otherwise("unconvertible")
    )
    return (
        params.where(
            col("parameter").isin(*TAG_LIST_PARAMS, *TIME_PARAMS, *DATE_PARAMS)
        )
        .withColumn("converted", _convert_param(col("parameter"), col("given")))
        .select(
            "request_id",
            "parameter",
            coalesce(converted, raw_text).alias("wire_text"),
            outcome.alias("outcome"),
        )
    )


def _convert_param(name: Column, raw_value: Column) -> Column:
    """Serialize a list or timestamp; return null if parameter ``name`` does not accept it."""
    is_list = raw_value["type"] == STRING_LIST
    entries = from_json(raw_value["text"], "array<string>")
    timestamp = when(
        raw_value["type"] == STRING, parse_timestamp_ntz(raw_value["text"])
    )
    all_strings = forall(entries, lambda entry: entry.isNotNull())
    dates = transform(
        entries, lambda entry: coalesce(day_text(parse_timestamp_ntz(entry)), entry)
    )
    return first_match(
        [
            (
                name.isin(*TAG_LIST_PARAMS),
                when(is_list & all_strings, join_terms(entries)),
            ),
            (name.isin(*TIME_PARAMS), clock_text(timestamp)),
            (is_list & (name == "vintage_dates"), join_dates(dates)),
            (name.isin(*DATE_PARAMS), day_text(timestamp)),
        ]
    )


def frequency_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per frequency code and add the code's pandas alias (null if unmapped)."""
    requests = parse_logged_requests(LandedTables(spark, data_dir)["request_log"])
    code = lower(TEXT.value(col("parameters")["frequency"]))
    code_counts = (
        requests.select(code.alias("code"))
        .groupBy("code")
        .agg(count("code").alias("asked"))
    )
    return code_counts.where(col("asked") > 0).select(
        "code",
        calendar_alias(col("code")).alias("calendar_alias"),
        col("asked").alias("request_count"),
    )
