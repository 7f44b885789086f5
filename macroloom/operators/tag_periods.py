"""Count series per scope and tag for many real-time periods at once.

The series valid in a period are those that started by its end, minus those that ended before its
start. Each scope and tag is therefore pre-aggregated into step functions: cumulative daily counts
of starts and ends. A period then costs two binary searches per tag, with no join to the series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from macroloom.functions.core import step_function_at
from macroloom.operators.joins import lookup_join, salted_join
from macroloom.operators.tags import get_distinct_tag_pairs
from macroloom.operators.vintages import PERIOD_COLUMNS, validity
from macroloom.sources.scratch import materialize

# Sentinel day numbers for open bounds, earlier and later than any date.
_NEVER_BEFORE, _NEVER_AFTER = -(2**40), 2**40


def count_tags_in_periods(
    queries: DataFrame, scopes: DataFrame, series_tags: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count the valid series per ``selection`` and ``tag_name`` as ``series_count``.

    A query's scope is the single trait in its ``all_of``, and ``scopes`` maps series to traits.
    Validity follows ``is_valid_in_period``: uncatalogued series always count, a null bound is
    open, and if both bounds are null even a series that ends before it starts is counted.
    """
    selections = queries.select(
        "selection", col("all_of")[0].alias("trait"), *PERIOD_COLUMNS
    ).distinct()
    members = lookup_join(
        scopes, selections.select("trait").distinct(), ["trait"], "series_id"
    )
    cumulative_counts = materialize(
        build_cumulative_tag_counts(members, series_tags, catalog)
    )
    first_day, last_day = period_to_day_numbers(struct(*PERIOD_COLUMNS))
    days = col("days")
    valid_count = step_function_at(days, col("started"), last_day) - step_function_at(
        days, col("ended"), first_day
    )
    series_count = when(coalesce(*PERIOD_COLUMNS).isNull(), col("total")).otherwise(
        col("unlisted") + when(first_day <= last_day, valid_count).otherwise(0)
    )
    return (
        salted_join(cumulative_counts, selections, ["trait"], spread_by="tag_name")
        # Explode prevents predicate pushdown into the join, which would run every search twice.
        .select(
            "selection", "tag_name", explode(array(series_count)).alias("series_count")
        ).where(col("series_count") > 0)
    )


def canonicalize_periods(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace real-time periods that select the same valid series with one canonical period.

    Periods are equivalent if no series starts between their ends and none ends between their
    starts. The distinct start and end days are bounded by the calendar, so they are broadcast.
    """
    first_day, last_day = period_to_day_numbers(struct(*PERIOD_COLUMNS))
    boundaries = catalog.agg(
        sort_array(collect_set(first_day)).alias("_starts"),
        sort_array(collect_set(last_day)).alias("_ends"),
    )

    def count_until(days_column: str, day: Column) -> Column:
        return step_function_at(
            col(days_column), sequence(lit(1), size(days_column)), day
        )

    equivalence_key = [
        count_until("_starts", last_day),
        count_until("_ends", first_day - 1),
        first_day <= last_day,
    ]
    equivalence_window = Window.partitionBy("_kind")
    period = struct(*PERIOD_COLUMNS)
    canonical_periods = (
        requests.dropna(how="all", subset=list(PERIOD_COLUMNS))
        .select(*PERIOD_COLUMNS)
        .distinct()
        .crossJoin(broadcast(boundaries))
        .select(period.alias("_period"), struct(*equivalence_key).alias("_kind"))
        .select("_period", F.min("_period").over(equivalence_window).alias("_shared"))
    )
    keyed = requests.withColumn("_period", period)
    joined = lookup_join(
        keyed, canonical_periods, ["_period"], spread_by="request_id", how="left"
    )
    bounds = {name: col("_shared")[name] for name in PERIOD_COLUMNS}
    return joined.withColumns(bounds).select(requests.columns)


def build_cumulative_tag_counts(
    members: DataFrame, series_tags: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build cumulative ``started`` and ``ended`` series counts over ``days`` per trait and tag.

    The three arrays are bounded by the calendar. A series counts as ended the day after its last
    valid day. ``total`` counts all series, and ``unlisted`` those without a validity period.
    """
    with_validity = members.distinct().join(
        catalog.select("series_id", validity()), "series_id", "left"
    )
    tagged = salted_join(
        get_distinct_tag_pairs(series_tags),
        with_validity,
        ["series_id"],
        spread_by="tag_name",
    )
    first_day, last_day = period_to_day_numbers(col("validity"))
    is_unlisted = col("validity").isNull()
    is_start = col("edge") == 0
    has_valid_period = ~is_unlisted & (first_day <= last_day)
    group_key = ["trait", "tag_name"]
    cumulative_window = Window.partitionBy(group_key).orderBy("day")
    steps = sort_array(collect_list(struct("day", "started", "ended")))
    return (
        tagged.select(
            "*", posexplode(array(first_day, last_day + 1)).alias("edge", "day")
        )
        .groupBy(*group_key, "day")
        .agg(
            count_if(is_start).alias("total"),
            count_if(is_start & is_unlisted).alias("unlisted"),
            count_if(is_start & has_valid_period).alias("started"),
            count_if(~is_start & has_valid_period).alias("ended"),
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("started", "ended")}
        )
        .groupBy(group_key)
        .agg(
            *(F.sum(name).alias(name) for name in ("total", "unlisted")),
            steps["day"].alias("days"),
            *(steps[name].alias(name) for name in ("started", "ended")),
        )
    )


def period_to_day_numbers(period: Column) -> tuple[Column, Column]:
    """Convert the bounds of a real-time period to epoch days; a null bound is open."""
    first_day, last_day = (unix_date(period[name]) for name in PERIOD_COLUMNS)
    return coalesce(first_day, lit(_NEVER_BEFORE)), coalesce(
        last_day, lit(_NEVER_AFTER)
    )
