"""Rank-based pagination of release dates.

Dates are indexed once into numbered *lists*: per release and across all releases, with and without
the dates that had no data, in ascending and descending order. Each list also stores its cumulative
count by day. Two lookups in those counts convert a period into a position range, which gives the
match count and the positions on the page. Each query therefore joins only the dates on its page.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    first,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from macroloom.functions.core import step_function_at
from macroloom.operators import serving
from macroloom.operators.joins import join_ranges, lookup_join
from macroloom.operators.vintages import PERIOD_COLUMNS
from macroloom.sources.scratch import materialize

RELEASE_DATE_COLUMNS = ("release_id", "release_date", "release_name", "has_data")

_LIST_KEY = ["scope", "without_data"]


def release_scope(release_id: Column) -> Column:
    """Return the scope key for one release's lists, or for the all-releases lists if the id is null."""
    return struct(release_id.cast("bigint").alias("id"))


def paginate_release_dates(queries: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the page for each ``question``: ``RELEASE_DATE_COLUMNS``, ``position`` and ``match_count``.

    Each query has a ``scope``, ``without_data``, a real-time period, ``order_by``, ``sort_order``
    and page bounds. ``calendar`` has the ``RELEASE_DATE_COLUMNS`` and each release's ``validity``.
    """
    daily_counts = _count_dates_per_day(calendar)
    join_key = [*_LIST_KEY, "newest_first"]
    page_ranges = materialize(_compute_page_ranges(queries, daily_counts))
    page_rows = join_ranges(
        page_ranges, _number_dates(daily_counts), join_key, spread_by="question"
    )
    position = (col("position") + col("shift")).alias("position")
    return page_rows.select("question", *RELEASE_DATE_COLUMNS, position, "match_count")


def _count_dates_per_day(calendar: DataFrame) -> DataFrame:
    """Collect ``dates`` (at most one per release) per list and day, with cumulative count ``through``."""
    scopes = array(release_scope(col("release_id")), release_scope(lit(None)))
    list_window = Window.partitionBy(_LIST_KEY)
    date_count = size("dates")
    count_windows = {"through": list_window.orderBy("day"), "total": list_window}
    return materialize(
        calendar.withColumn("scope", explode(scopes))
        .withColumn("without_data", explode(lit([False, True])))
        .where("has_data OR without_data")
        .groupBy(*_LIST_KEY, unix_date("release_date").alias("day"))
        .agg(
            sort_array(collect_list(struct(*RELEASE_DATE_COLUMNS, "validity"))).alias(
                "dates"
            )
        )
        .withColumns(
            {
                name: F.sum(date_count).over(window)
                for name, window in count_windows.items()
            }
        )
    )


def _number_dates(daily_counts: DataFrame) -> DataFrame:
    """Assign each date a ``position`` in both sort directions, breaking ties by ascending id."""
    offset = expr("IF(newest_first, total - through, through - size(dates))")
    return (
        daily_counts.withColumn("newest_first", explode(lit([False, True])))
        .select(*_LIST_KEY, "newest_first", offset.alias("before"), posexplode("dates"))
        .selectExpr(*_LIST_KEY, "newest_first", "before + pos + 1 AS position", "col.*")
    )


def _compute_page_ranges(queries: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Compute each page's position range (``low`` to ``high``) and offset (``shift``) per list.

    When dates are sorted by a release attribute, the per-release lists are concatenated in that order.
    """
    is_all_releases = col("scope.id").isNull()
    is_date_order = col("order_by") == "release_date"
    # A release's list serves queries for that release and null-scope queries sorted by release.
    lookup_keys = when(
        is_all_releases, array(_scope_struct(col("scope"), False))
    ).otherwise(
        array(
            _scope_struct(col("scope"), False),
            _scope_struct(release_scope(lit(None)), True),
        )
    )
    date_lists = (
        daily_counts.groupBy(_LIST_KEY)
        .agg(
            *(
                sort_array(collect_list(name)).alias(name)
                for name in ("day", "through")
            ),
            first(col("dates")[0]).alias("release"),
        )
        .withColumn("asked_as", explode(lookup_keys))
    )
    keyed_queries = queries.withColumns(
        {
            "asked_as": _scope_struct(col("scope"), is_all_releases & ~is_date_order),
            "newest_first": is_date_order & serving.is_descending(),
        }
    )
    first_day, last_day = map(unix_date, PERIOD_COLUMNS)
    count_before, count_through = (
        step_function_at(col("day"), col("through"), d)
        for d in (first_day - 1, last_day)
    )
    count_after = element_at("through", -1) - count_through
    release = col("release")
    validity_days = {name: unix_date(release.validity[name]) for name in PERIOD_COLUMNS}
    query_lists = lookup_join(
        keyed_queries.drop("scope"),
        date_lists,
        ["asked_as", "without_data"],
        "question",
    )
    match_ranges = query_lists.select(
        *("question", *_LIST_KEY, "newest_first", "first_position", "last_position"),
        when(col("newest_first"), count_after).otherwise(count_before).alias("skipped"),
        greatest(count_through - count_before, lit(0)).alias("size"),
        *serving.sort_columns(
            {"release_name": release.release_name},
            {"release_id": release.release_id, **validity_days},
        ),
    )
    query_window = Window.partitionBy("question")
    offset = F.sum("size").over(
        query_window.orderBy(*serving.requested_order("scope"))
    ) - col("size")
    with_offsets = match_ranges.withColumns(
        {"before": offset, "match_count": F.sum("size").over(query_window)}
    )
    return with_offsets.selectExpr(
        *("question", *_LIST_KEY, "newest_first", "match_count"),
        "skipped + greatest(first_position - before, 1) AS low",
        "skipped + least(last_position - before, size) AS high",
        "before - skipped AS shift",
    ).where("low <= high")


def _scope_struct(scope: Column, by_release: Column | bool) -> Column:
    return struct(scope.alias("scope"), lit(by_release).alias("by_release"))
