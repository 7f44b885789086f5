"""Point-in-time forecast backtest without look-ahead bias."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    max_by,
    regr_count,
    regr_intercept,
    regr_slope,
    regr_sxx,
    sqrt,
    try_divide,
)

from macroloom.operators.comovement import FLAT
from macroloom.operators.forecasting import forecast_errors, monthly_points, months_back
from macroloom.operators.joins import lookup_join
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    first_releases,
    get_observations_as_of,
)
from macroloom.options import DateLike, parse_dates
from macroloom.sources.output import Output
from macroloom.sources.tables import LandedTables

MIN_TRAINING_PAIRS = 24

_FIT_KEY = ["series_id", "origin"]
_QUARTER_ENDS = "2022-12-31,2023-03-31,2023-06-30,2023-09-30,2023-12-31,2024-03-31,2024-06-30,2024-09-30"


def realtime_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    origins: str | Iterable[DateLike] = _QUARTER_ENDS,
) -> DataFrame:
    """Forecast each monthly series one month ahead, using the data available as of each origin.

    The model, ``change = a + b * previous change``, is refitted at every origin and compared with
    a naive no-change forecast; ``actual`` is the target month's first release. Writes
    ``backtest_fits``, ``backtest_forecasts`` and the per-series ``backtest_errors``.
    """
    origin_dates = parse_dates(origins, "origins")
    tables = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    observations = tables["observations"]
    catalog = tables["series_catalog"]
    snapshots = (
        get_observations_as_of(observations, origin_dates)
        .dropna(subset="value")
        .withColumnRenamed("as_of", "origin")
    )
    fits = _fit_changes(monthly_points(snapshots, catalog))
    fits = output.table("backtest_fits").replace(fits).read()
    target_keys = fits.select(
        "series_id", col("target_date").alias("obs_date")
    ).distinct()
    actuals = first_releases(
        lookup_join(observations, target_keys, OBSERVATION_KEY, "row_id")
    ).select(
        "series_id", col("obs_date").alias("target_date"), col("value").alias("actual")
    )
    last_value = col("last_value")
    forecasts = fits.join(actuals, ["series_id", "target_date"], "left").select(
        *_FIT_KEY,
        "target_date",
        "train_count",
        (last_value + col("intercept") + col("slope") * col("last_change")).alias(
            "forecast"
        ),
        last_value.alias("naive_forecast"),
        "actual",
    )
    forecasts = output.table("backtest_forecasts").replace(forecasts).read()
    error_metrics = forecast_errors(col("forecast"), col("naive_forecast"))
    output.table("backtest_errors").replace(
        forecasts.groupBy("series_id").agg(*error_metrics)
    )
    return forecasts


def _fit_changes(snapshots: DataFrame) -> DataFrame:
    """Fit a least-squares AR(1) model to the monthly changes for each series and origin.

    Returns the coefficients along with the latest value and change, which the forecast starts from.
    """
    regression_cols = ("change", "previous_change")
    pair_count = regr_count(*regression_cols)
    fits = (
        snapshots.withColumn("change", col("value") - months_back("value", 1, _FIT_KEY))
        .withColumn("previous_change", months_back("change", 1, _FIT_KEY))
        .groupBy(_FIT_KEY)
        .agg(
            add_months(F.max("obs_date"), 1).alias("target_date"),
            pair_count.alias("train_count"),
            regr_intercept(*regression_cols).alias("intercept"),
            regr_slope(*regression_cols).alias("slope"),
            sqrt(try_divide(regr_sxx(*regression_cols), pair_count - 1)).alias(
                "predictor_sd"
            ),
            max_by("value", "obs_date").alias("last_value"),
            max_by("change", "obs_date").alias("last_change"),
        )
    )
    is_valid_fit = (col("train_count") >= MIN_TRAINING_PAIRS) & (
        col("predictor_sd") > FLAT
    )
    return fits.where(is_valid_fit & col("last_change").isNotNull())
