"""Panels, correlations and spreads of series aligned by date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from macroloom.operators.catalog import popularity_order, popularity_key
from macroloom.operators.correlation import correlations
from macroloom.operators.ranking import top_n_per_group
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    get_current_numeric_rows,
    get_current_rows,
)
from macroloom.options import parse_count
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import LandedTables


def aligned_panel(spark: SparkSession, data_dir: str, *, width: int = 3) -> DataFrame:
    """Pivot each category's most popular non-empty series into columns aligned by date.

    Values are not resampled or filled: a series with no observation on a date is null.
    """
    ranks = range(1, parse_count(width, "width") + 1)
    tables = LandedTables(spark, data_dir)
    observations = materialize(
        get_current_rows(tables["observations"]).drop("realtime_start")
    )
    series_with_data = tables["series_catalog"].join(
        observations.select("series_id").distinct(), "series_id"
    )
    candidates = (
        tables["series_categories"].distinct().join(series_with_data, "series_id")
    )

    def pivot_by_rank(column: str, prefix: str) -> list[Column]:
        return [
            F.max(when(col("position") == rank, col(column))).alias(f"{prefix}_{rank}")
            for rank in ranks
        ]

    top_series = top_n_per_group(candidates, ["category_id"], popularity_order(), width)
    top_series = materialize(top_series.select("category_id", "position", "series_id"))
    pivoted_ids = top_series.groupBy("category_id").agg(
        *pivot_by_rank("series_id", "series")
    )
    grouped = observations.join(top_series, "series_id").groupBy(
        "category_id", "obs_date"
    )
    pivoted_values = grouped.agg(*pivot_by_rank("value", "value"))
    return pivoted_values.join(pivoted_ids, "category_id").select(
        "category_id", "obs_date", *pivoted_ids.columns[1:], *pivoted_values.columns[2:]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the series in each section of a release table.

    The coefficient is null if two series overlap on only one date or either is constant.
    """
    tables = LandedTables(spark, data_dir)
    section_key = ["release_id", "parent_id"]
    section_series = (
        tables["release_elements"].select(*section_key, "series_id").dropna().distinct()
    )
    return correlations(
        section_series, get_current_numeric_rows(tables["observations"]), section_key
    )


def rate_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate's spread over its benchmark and flag inversions.

    The benchmark is the most popular rate with the same frequency.
    """
    tables = LandedTables(spark, data_dir)
    rate_series = tables["series_catalog"].where(col("units") == "Percent")
    rate_observations = get_current_numeric_rows(tables["observations"]).join(
        rate_series, "series_id", "semi"
    )
    enriched_rates = materialize(
        rate_observations.join(
            rate_series.select("series_id", "frequency", "popularity"), "series_id"
        )
    )
    benchmarks = enriched_rates.groupBy("frequency").agg(
        F.min(popularity_key())["series_id"].alias("series_id")
    )
    benchmark_rates = enriched_rates.join(benchmarks, "series_id", "semi").select(
        "frequency",
        "obs_date",
        col("series_id").alias("benchmark_id"),
        col("value").alias("benchmark_value"),
    )
    spread = col("value") - col("benchmark_value")
    return (
        enriched_rates.join(benchmark_rates, ["frequency", "obs_date"])
        .where(col("series_id") != col("benchmark_id"))
        .select(
            *OBSERVATION_KEY,
            "benchmark_id",
            spread.alias("spread"),
            (spread < 0).alias("inverted"),
        )
    )
