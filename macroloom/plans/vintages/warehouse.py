"""Publish and query the vintage archive as catalog tables bucketed by series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, lead

from macroloom.functions.periods import OPEN_END, periods_per_year
from macroloom.functions.units import period_units, year_ago_units
from macroloom.operators.catalog import with_native_frequency
from macroloom.operators.sizing import override_parallelism, estimate_tasks_for_files
from macroloom.operators.timeseries import by_date, with_date_number, year_ago
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    VERSION_KEY,
    vintage_window,
    deduplicate_versions,
)
from macroloom.sources.output import BUCKETS, Output
from macroloom.sources.tables import LandedTables
from macroloom.sources.warehouse import BucketedTable

VERSIONS_TABLE = "observation_versions"
SERIES_TABLE = "listed_series"


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = BUCKETS
) -> DataFrame:
    """Publish ``observation_versions`` and ``listed_series`` in the catalog, bucketed by series.

    Data is shuffled once on write, so later aggregations, windows and joins on ``series_id`` need
    no shuffle, including in SQL. Current versions are stored in their own ``is_current`` partition,
    where even a heavily revised series has one row per date. Returns the versions table.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    bucket_key = ["series_id"]
    BucketedTable(output, SERIES_TABLE).replace(
        landed["series_catalog"], bucket_key, bucket_key, buckets
    )
    is_latest = lead("realtime_start").over(vintage_window()).isNull()
    is_current = is_latest & (col("realtime_end") == OPEN_END)
    versions = deduplicate_versions(landed["observations"]).withColumn(
        "is_current", is_current
    )
    table = BucketedTable(output, VERSIONS_TABLE)
    with override_parallelism(spark, estimate_tasks_for_files(versions)):
        return table.replace(
            versions, bucket_key, VERSION_KEY, buckets, folder_by=["is_current"]
        ).read()


def warehouse_latest_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each observation's current value in all nine units, without a shuffle.

    Reads the tables written by ``publish_warehouse``, publishing them first if they are missing
    from the output directory. The units match ``units_period_changes`` and ``units_year_ago``.
    """
    output = Output(spark, output_dir)
    versions_table, series_table = (
        BucketedTable(output, name) for name in (VERSIONS_TABLE, SERIES_TABLE)
    )
    if not versions_table.exists():
        publish_warehouse(spark, data_dir, output.path)
    current_rows = with_native_frequency(
        versions_table.read().where("is_current"), series_table.read().hint("merge")
    )
    value = col("value")
    frequency = col("own_frequency")
    series_window = by_date(["series_id"])
    base_columns = {
        "previous": lag(value).over(series_window),
        "year_ago": year_ago("value", frequency, series_window),
    }
    units = period_units(value, col("previous"), periods_per_year(frequency))
    units |= year_ago_units(value, col("year_ago"))
    with_bases = with_date_number(current_rows).withColumns(base_columns)
    return with_bases.withColumns(units).select(
        *OBSERVATION_KEY, "realtime_start", *units
    )
