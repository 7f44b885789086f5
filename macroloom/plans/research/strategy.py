"""Point-in-time backtest of a trading strategy based on the surprise index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    signum,
    unix_date,
    when,
)

from macroloom.operators.catalog import filter_by_frequency
from macroloom.operators.joins import lookup_join
from macroloom.operators.vintages import OBSERVATION_KEY, first_releases
from macroloom.plans.research.indices import surprise_index
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize_with_metric
from macroloom.sources.tables import LandedTables

# Index values within this tolerance of 0 produce no signal.
NEUTRAL_INDEX_THRESHOLD = 1e-6


def surprise_strategy_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, days: int = 90
) -> DataFrame:
    """Backtest going long or short each daily series based on the sign of the surprise index.

    Prices are first releases. The exposure between two observations is set by the latest index
    value published before the earlier observation date. Gains are in the series' native units and
    exclude transaction costs. Writes daily results to ``strategy_days``, and each series' final
    cumulative gain and maximum drawdown to ``strategy_totals``.
    """
    tables = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    index_df, last_release_day = materialize_with_metric(
        surprise_index(spark, data_dir, days=days), F.max(unix_date("release_day"))
    )
    series_window = Window.partitionBy("series_id").orderBy("obs_date")
    cumulative_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    observations = first_releases(tables["observations"]).dropna(subset="value")
    price_changes = (
        filter_by_frequency(observations, tables["series_catalog"], ["d"])
        .select(
            *OBSERVATION_KEY,
            unix_date(lag("obs_date").over(series_window)).alias("opened"),
            (col("value") - lag("value").over(series_window)).alias("move"),
        )
        .dropna(subset="opened")
        # The last signal never expires, so cap the join key at the day after its release.
        .withColumn("opened", least("opened", lit((last_release_day or 0) + 1)))
    )
    total_gain = col("total_gain")
    results = (
        lookup_join(
            price_changes,
            _compute_signals(index_df),
            ["opened"],
            spread_by="series_id",
            how="left",
        )
        .fillna(0, "exposure")
        .withColumn("gain", expr("IF(exposure = 0, 0D, exposure * move)"))
        .withColumn("total_gain", F.sum("gain").over(cumulative_window))
        .withColumn(
            "drawdown",
            greatest(F.max(total_gain).over(cumulative_window), lit(0.0)) - total_gain,
        )
        .select(
            *OBSERVATION_KEY, "signal_day", "exposure", "gain", total_gain, "drawdown"
        )
    )
    saved_results = output.table("strategy_days").replace(results).read()
    totals = saved_results.groupBy("series_id").agg(
        max_by(total_gain, "obs_date").alias("final_gain"),
        F.max("drawdown").alias("worst_drawdown"),
    )
    output.table("strategy_totals").replace(totals)
    return saved_results


def _compute_signals(index_df: DataFrame) -> DataFrame:
    """Forward-fill the signal to each day on which a position may be ``opened``.

    There is at most one row per calendar day, so the single-partition window stays small.
    """
    release_day = unix_date("release_day")
    index_value = col("index_value")
    valid_until = coalesce(
        lead(release_day).over(Window.partitionBy(lit(0)).orderBy(release_day)),
        release_day + 1,
    )
    exposure = when(
        F.abs(index_value) > NEUTRAL_INDEX_THRESHOLD, signum(index_value).cast("int")
    )
    return index_df.withColumn("until", valid_until).select(
        explode(sequence(release_day + 1, "until")).alias("opened"),
        col("release_day").alias("signal_day"),
        exposure.alias("exposure"),
    )
