"""Extract clean time series from raw tables with arbitrary schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count_distinct, max_by
from pyspark.sql.types import NumericType, StringType, StructField

from macroloom.functions.core import finite_or_null
from macroloom.functions.parsing import parse_timestamp_ntz, to_day, to_number


def find_date_column(fields: Sequence[StructField]) -> StructField:
    """Return the field named ``date``, falling back to the first whose name contains it."""
    exact_matches = [field for field in fields if field.name == "date"]
    partial_matches = [field for field in fields if "date" in field.name.lower()]
    if not partial_matches:
        raise ValueError(f"no date column among {[field.name for field in fields]}")
    return (exact_matches or partial_matches)[0]


def find_value_column(fields: Sequence[StructField]) -> StructField:
    """Return the field named ``value``, falling back to the first numeric field, then the last."""
    if not fields:
        raise ValueError("no column is left to hold the values")
    exact_matches = [field for field in fields if field.name == "value"]
    numeric_fields = [
        field for field in fields if isinstance(field.dataType, NumericType)
    ]
    return (exact_matches or numeric_fields or fields[-1:])[0]


def clean_series(raw_df: DataFrame, series: str, received: str) -> DataFrame:
    """Deduplicate by series and date, keeping the last value received even if it is null.

    DataFrames are unordered, so the ``received`` column must define the arrival order. Rows with
    no series or parseable date are dropped. ``replaced_count`` counts the superseded records.
    """
    fields = [field for field in raw_df.schema if field.name not in (series, received)]
    date_field = find_date_column(fields)
    value_field = find_value_column([field for field in fields if field != date_field])
    date_col = raw_df[date_field.name]
    value_col = raw_df[value_field.name]
    if isinstance(date_field.dataType, StringType):
        date_col = coalesce(
            to_day(date_col), parse_timestamp_ntz(date_col).cast("date")
        )
    if isinstance(value_field.dataType, NumericType):
        number = finite_or_null(value_col.cast("double"))
    else:
        number = to_number(value_col.cast("string"))
    return (
        raw_df.select(
            series,
            received,
            date_col.cast("date").alias("obs_date"),
            number.alias("value"),
        )
        .dropna(subset=[series, "obs_date"])
        .groupBy(series, "obs_date")
        .agg(
            max_by("value", received).alias("value"),
            (count_distinct(received) - 1).alias("replaced_count"),
        )
    )
