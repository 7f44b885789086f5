"""Pooled models trained across all monthly series and evaluated on later releases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    greatest,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from macroloom.functions.core import clip
from macroloom.functions.units import log_change
from macroloom.operators.catalog import filter_by_frequency
from macroloom.operators.forecasting import (
    fit_pooled_model,
    forecast_errors,
    monthly_points,
    months_back,
    with_track_record,
)
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    first_releases,
    deduplicate_versions,
)
from macroloom.options import DateLike, parse_period
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import LandedTables

# Growth and revisions are percentages, clipped to these bounds to limit the effect of outliers.
MAX_ABS_GROWTH = 10.0
MAX_ABS_REVISION = 5.0

GROWTH_LAGS = (1, 2, 3)
REVISION_HORIZON_DAYS = 90
# A first release with a longer publication lag is treated as a backfill, not a preliminary value.
PRELIMINARY_WITHIN_DAYS = 120


def pooled_growth_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: DateLike = "2024-01-01",
    end: DateLike = "2024-12-31",
) -> DataFrame:
    """Predict each series' first-release growth for the months from ``start`` to ``end``.

    The features are the series' last three growth rates and its long-run mean growth, limited to
    data published before the release. Training uses only releases from before ``start``. Saves
    the model as ``growth_model`` and writes its errors, along with those of a zero-growth
    baseline, to ``growth_model_errors``.
    """
    test_start, test_end = parse_period(start, end, "test period")
    tables = LandedTables(spark, data_dir)
    growth = clip(log_change(col("value"), months_back("value", 1)), MAX_ABS_GROWTH)
    known_on = col("known_on")
    released_on = col("released_on")
    monthly_df = monthly_points(
        first_releases(tables["observations"]), tables["series_catalog"]
    )
    monthly_df = monthly_df.withColumns(
        {
            "actual": growth,
            "known_on": greatest(released_on, months_back(released_on, 1)),
        }
    ).dropna(subset="actual")
    lag_features = {
        f"growth_{lag}_before": when(
            months_back(known_on, lag) >= released_on, 0.0
        ).otherwise(months_back("actual", lag))
        for lag in GROWTH_LAGS
    }
    features_df = with_track_record(
        monthly_df.withColumns(lag_features),
        date_sub(released_on, 1),
        known_on,
        mean_growth=col("actual"),
    ).dropna(subset=list(lag_features))
    predictions = _train_and_test(
        features_df,
        [*lag_features, "mean_growth"],
        trains=greatest(known_on, "obs_date") < test_start,
        tests=col("obs_date").between(test_start, test_end),
        output=Output(spark, output_dir),
        name="growth_model",
    )
    return predictions.select(*OBSERVATION_KEY, "actual", "predicted")


def revision_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: DateLike = "2024-01-01",
    end: DateLike = "2024-09-30",
) -> DataFrame:
    """Predict the 90-day percent revision of values released from ``start`` to ``end``.

    Preliminary values tend to be systematically biased, so the features are the series' mean past
    percent revision and its mean past revision in native units, scaled by the new value. Both use
    only revisions whose 90-day horizon had ended by the release date. Training uses only those
    whose horizon ended before ``start``. Saves ``revision_model`` and ``revision_model_errors``.
    """
    test_start, test_end = parse_period(start, end, "test period")
    released_on = col("released_on")
    horizon_end = date_add(released_on, REVISION_HORIZON_DAYS)
    features_df = with_track_record(
        _compute_early_revisions(LandedTables(spark, data_dir)),
        released_on,
        horizon_end,
        mean_revision=col("actual"),
        mean_shift=col("actual") / 100 * F.abs("preliminary"),
    ).withColumn("relative_shift", _percent_of_preliminary(col("mean_shift")))
    predictions = _train_and_test(
        features_df,
        ["mean_revision", "relative_shift"],
        trains=horizon_end < test_start,
        tests=released_on.between(test_start, test_end),
        output=Output(spark, output_dir),
        name="revision_model",
    )
    return predictions.select(*OBSERVATION_KEY, "released_on", "actual", "predicted")


def _percent_of_preliminary(amount: Column) -> Column:
    return clip(try_divide(100 * amount, F.abs("preliminary")), MAX_ABS_REVISION)


def _compute_early_revisions(tables: LandedTables) -> DataFrame:
    """Return preliminary monthly values with their revision within the horizon as ``actual``."""
    monthly_df = filter_by_frequency(
        deduplicate_versions(tables["observations"]), tables["series_catalog"], ["m"]
    )
    return (
        monthly_df.withColumn(
            "released_on",
            F.min("realtime_start").over(Window.partitionBy(OBSERVATION_KEY)),
        )
        .where(datediff("realtime_start", "released_on") <= REVISION_HORIZON_DAYS)
        .where(datediff("released_on", "obs_date") <= PRELIMINARY_WITHIN_DAYS)
        .groupBy(*OBSERVATION_KEY, "released_on")
        .agg(
            min_by("value", "realtime_start").alias("preliminary"),
            max_by("value", "realtime_start").alias("revised"),
        )
        .withColumn(
            "actual", _percent_of_preliminary(col("revised") - col("preliminary"))
        )
        .dropna(subset="actual")
    )


def _train_and_test(
    features_df: DataFrame,
    feature_cols: Sequence[str],
    trains: Column,
    tests: Column,
    output: Output,
    name: str,
) -> DataFrame:
    """Fit and save a model, write its test errors and return the test rows with ``predicted``.

    ``trains`` and ``tests`` are the filter conditions for the training and test sets.
    """
    features_df = materialize(features_df)
    model = fit_pooled_model(features_df.where(trains), feature_cols)
    model.save(output.new_version(name))
    predictions = model.transform(features_df.where(tests))
    error_metrics = predictions.agg(*forecast_errors(col("predicted"), lit(0.0)))
    output.table(f"{name}_errors").replace(error_metrics)
    return predictions
