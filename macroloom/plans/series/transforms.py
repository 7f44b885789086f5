"""Unit conversion, resampling and normalization of series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, lit

from macroloom.functions.periods import MONTH_PERIODS, WEEK_CODES, periods_per_year
from macroloom.functions.units import period_units, year_ago_units
from macroloom.operators.catalog import filter_by_frequency, with_native_frequency
from macroloom.operators.cleaning import clean_series
from macroloom.operators.sizing import spread
from macroloom.operators.timeseries import by_date, resample, with_date_number, year_ago
from macroloom.operators.vintages import OBSERVATION_KEY, get_current_rows
from macroloom.sources.tables import LandedTables


def _load_current_series(tables: LandedTables) -> DataFrame:
    observations = get_current_rows(tables["observations"])
    return with_date_number(
        with_native_frequency(observations, tables["series_catalog"])
    )


def units_period_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' level, change, percent change, annualized rate and their log forms.

    Changes are relative to the previous row, regardless of date gaps. Annualized rates require
    the frequency from the catalog. Undefined or non-finite results are null.
    """
    observations = _load_current_series(LandedTables(spark, data_dir))
    lagged_df = observations.withColumn(
        "previous", lag("value").over(by_date(["series_id"]))
    )
    unit_cols = period_units(
        col("value"), col("previous"), periods_per_year(col("own_frequency"))
    )
    return lagged_df.withColumns(unit_cols).select(*OBSERVATION_KEY, *unit_cols)


def units_year_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' year-over-year change and percent change."""
    observations = _load_current_series(LandedTables(spark, data_dir))
    year_ago_value = year_ago("value", col("own_frequency"), by_date(["series_id"]))
    lagged_df = observations.select(
        *OBSERVATION_KEY, "value", year_ago_value.alias("year_ago_value")
    )
    return lagged_df.withColumns(year_ago_units(col("value"), col("year_ago_value")))


def resample_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean, sum and closing value by month, quarter, half-year and year."""
    observations = get_current_rows(LandedTables(spark, data_dir)["observations"])
    return resample(observations, ["series_id"], list(MONTH_PERIODS))


def resample_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily and weekly series to every weekly and biweekly frequency.

    Returns the mean, sum and closing value of each period.
    """
    tables = LandedTables(spark, data_dir)
    observations = spread(get_current_rows(tables["observations"]), "series_id")
    daily_weekly_df = filter_by_frequency(
        observations, tables["series_catalog"], ["d", "w"]
    )
    return resample(daily_weekly_df, ["series_id"], WEEK_CODES)


def normalize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw national and regional tables to one numeric value per series and date.

    The date and value columns are inferred by name and type. Deduplication keeps the most
    recently received row.
    """
    tables = LandedTables(spark, data_dir)

    def clean_table(table_name: str) -> DataFrame:
        cleaned_df = clean_series(
            tables[table_name], series="series_id", received="row_id"
        )
        return cleaned_df.select(lit(table_name).alias("source_table"), "*")

    return clean_table("observations").unionByName(clean_table("regional_values"))
