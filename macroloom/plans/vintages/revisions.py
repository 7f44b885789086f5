"""Metrics on the timing, frequency and magnitude of revisions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    when,
)

from macroloom.operators.joins import lookup_join
from macroloom.operators.sizing import spread
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    vintage_window,
    detect_value_changes,
    deduplicate_versions,
)
from macroloom.sources.tables import LandedTables

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def vintage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vintage's new and revised observations; replaying them yields all versions."""
    changes = detect_value_changes(
        deduplicate_versions(LandedTables(spark, data_dir)["observations"])
    )
    return changes.select(
        *OBSERVATION_KEY,
        col("realtime_start").alias("vintage_date"),
        "value",
        "previous_value",
        when(col("is_new"), "new").otherwise("revised").alias("change_kind"),
    )


def series_vintage_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' vintage dates, with the number of observations published on each."""
    vintage_stats = (
        spread(
            LandedTables(spark, data_dir)["observations"], "series_id", "realtime_start"
        )
        .groupBy("series_id", col("realtime_start").alias("vintage_date"))
        .agg(
            count_distinct("obs_date").alias("observation_count"),
            F.max("obs_date").alias("newest_obs_date"),
        )
    )
    series_window = Window.partitionBy("series_id").orderBy("vintage_date")
    previous_date = lag("vintage_date").over(series_window)
    return spread(vintage_stats, "series_id").select(
        "series_id",
        "vintage_date",
        row_number().over(series_window).alias("vintage_no"),
        datediff("vintage_date", previous_date).alias("days_since_previous"),
        "observation_count",
        "newest_obs_date",
    )


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each observation's preliminary and final values and summarize its revision sizes.

    Versions with a null value are included in ``version_count`` but otherwise ignored.
    """
    previous_value = lag("value", 1).over(
        vintage_window([*OBSERVATION_KEY, "is_number"])
    )
    start_if_numeric = when(col("is_number"), col("realtime_start"))
    preliminary = min_by("value", start_if_numeric)
    final = max_by("value", start_if_numeric)
    return (
        deduplicate_versions(LandedTables(spark, data_dir)["observations"])
        .withColumn("is_number", col("value").isNotNull())
        .repartition(*OBSERVATION_KEY)
        .withColumn("revision", F.abs(col("value") - previous_value))
        .groupBy(OBSERVATION_KEY)
        .agg(
            count("*").alias("version_count"),
            preliminary.alias("preliminary_value"),
            final.alias("final_value"),
            (final - preliminary).alias("total_revision"),
            avg("revision").alias("mean_abs_revision"),
            F.max("revision").alias("max_abs_revision"),
        )
    )


def revision_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of absolute percent revisions per release.

    A mergeable sketch avoids sorting the revisions, which are heavily skewed toward a few releases.
    """
    landed = LandedTables(spark, data_dir)
    value = col("value")
    previous_value = col("previous_value")
    revision_sizes = (
        detect_value_changes(deduplicate_versions(landed["observations"]))
        .where(value.isNotNull() & (previous_value != 0))
        .select(
            *OBSERVATION_KEY,
            (100 * F.abs(value - previous_value) / F.abs(previous_value)).alias("size"),
        )
    )
    series_releases = (
        landed["series_catalog"].select("series_id", "release_id").dropna()
    )
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lookup_join(revision_sizes, series_releases, ["series_id"], "obs_date")
        .groupBy("release_id")
        .agg(
            count("*").alias("revision_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
