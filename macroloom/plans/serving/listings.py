"""Serve requests for filtered, sorted and paginated series listings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    substring,
    unix_date,
)

from macroloom.functions.clock import clock_text, epoch_micros
from macroloom.functions.parameters import (
    TIME_OF_DAY,
    TAG_LIST,
    TEXT,
    NON_NEGATIVE_INTEGER,
    one_of,
)
from macroloom.operators import catalog, serving
from macroloom.operators.endpoints import (
    PAGING_PARAMS,
    REALTIME_PARAMS,
    SORTED_PAGING_PARAMS,
    Endpoint,
    fill_default_period,
)
from macroloom.operators.joins import salted_join
from macroloom.operators.ranking import top_n_per_group
from macroloom.operators.selections import (
    SELECTION_COLUMNS,
    Matches,
    trait,
    extract_traits,
    with_selection,
)
from macroloom.operators.sizing import override_parallelism, estimate_tasks_for_rows
from macroloom.operators.tag_periods import canonicalize_periods
from macroloom.operators.unions import union_all
from macroloom.operators.vintages import PERIOD_COLUMNS, is_valid_in_period, validity
from macroloom.plans.serving.tags import build_tag_predicates
from macroloom.sources.output import Output
from macroloom.sources.tables import LandedTables

LISTING_OPTIONS = {
    "filter_variable": one_of(catalog.FILTER_VARIABLES),
    "filter_value": TEXT,
    "tag_names": TAG_LIST,
    "exclude_tag_names": TAG_LIST,
    "order_by": one_of(catalog.SERIES_SORT_FIELDS),
    **SORTED_PAGING_PARAMS,
}

CATEGORY_SERIES_REQUEST = Endpoint(
    "/category/series",
    required={"category_id": NON_NEGATIVE_INTEGER},
    optional=LISTING_OPTIONS,
    defaults={
        "tag_names": [],
        "exclude_tag_names": [],
        "order_by": "series_id",
        "sort_order": "asc",
    },
)
RELEASE_SERIES_REQUEST = replace(
    CATEGORY_SERIES_REQUEST,
    path="/release/series",
    required={"release_id": NON_NEGATIVE_INTEGER},
    optional=LISTING_OPTIONS | REALTIME_PARAMS,
)
TAGGED_SERIES_REQUEST = replace(
    RELEASE_SERIES_REQUEST,
    path="/tags/series",
    required={"tag_names": TAG_LIST},
    kept=["requested_at"],
)
UPDATES_REQUEST = Endpoint(
    "/series/updates",
    optional={
        "start_time": TIME_OF_DAY,
        "end_time": TIME_OF_DAY,
        **REALTIME_PARAMS,
        **PAGING_PARAMS,
    },
    defaults={"start_time": "00:00", "end_time": "23:59"},
)


def serve_category_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve the series directly in a category, with per-request filter, tags, sort and pagination.

    Null and unparseable sort values come last in both directions, and ties are broken by id.
    Rejected requests are written to ``quarantine/category_series``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = CATEGORY_SERIES_REQUEST.admit(
        landed["request_log"], output, "category_series"
    )
    return _paginate_series(landed, accepted, category_id=landed["series_categories"])


def serve_release_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve the series of a release, with the same options as ``serve_category_series``.

    A real-time period filters to series that were valid on at least one day of it. Rejected
    requests are written to ``quarantine/release_series``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = RELEASE_SERIES_REQUEST.admit(
        landed["request_log"], output, "release_series"
    )
    canonical_requests = canonicalize_periods(accepted, landed["series_catalog"])
    return _paginate_series(
        landed, canonical_requests, release_id=landed["series_catalog"]
    )


def serve_ordered_tag_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve series by tag, with per-request real-time period, filter, sort and pagination.

    The options match ``serve_release_series``, and the real-time period defaults to the request
    date. Rejected requests are written to ``quarantine/ordered_tag_series``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = TAGGED_SERIES_REQUEST.admit(
        landed["request_log"], output, "ordered_tag_series"
    )
    canonical_requests = canonicalize_periods(
        fill_default_period(accepted), landed["series_catalog"]
    )
    return _paginate_series(landed, canonical_requests)


def _paginate_series(
    landed: LandedTables, accepted: DataFrame, **memberships: DataFrame
) -> DataFrame:
    """Return the page of catalog series for each request.

    ``memberships`` maps an id column, such as ``category_id``, to the table linking it to series.
    Membership, filter and tag predicates are combined into one selection, which starts from the
    most selective predicate and returns only the series that can appear on a requested page.
    """
    series_catalog = landed["series_catalog"]
    filter_trait = trait(col("filter_variable"), col("filter_value"))
    membership_traits = (trait(id_column, col(id_column)) for id_column in memberships)
    selections = with_selection(
        accepted, **build_tag_predicates(*membership_traits, filter_trait)
    )
    requests, queries = serving.deduplicate_paged_requests(
        selections, *SELECTION_COLUMNS, "order_by", "sort_order"
    )
    series_traits = [
        *(
            extract_traits(members, id_column)
            for id_column, members in memberships.items()
        ),
        extract_traits(series_catalog, *catalog.FILTER_VARIABLES),
        extract_traits(landed["series_tags"], "tag_name"),
    ]
    series_validity = series_catalog if "realtime_start" in accepted.columns else None
    sort_attributes = catalog.normalize_catalog(series_catalog).select(
        *catalog.SERIES_SORT_FIELDS
    )
    matches = (
        Matches(queries, union_all(series_traits), series_validity)
        .series(sort_attributes, paged=True, owner=next(iter(memberships), None))
        .select("question", "reach", "series_id", *series_sort_columns())
    )
    max_rows = queries.agg(F.sum(least("reach", lit(series_catalog.count())))).first()[
        0
    ]
    with override_parallelism(
        landed.spark, estimate_tasks_for_rows(landed.spark, max_rows or 0)
    ):
        pages = serving.paginate_matches(
            requests, matches, serving.requested_order("series_id")
        )
    return pages.select("request_id", "series_id", "position")


def series_sort_columns(**extra_numeric_keys: Column) -> list[Column]:
    """Build ``serving.sort_columns`` for typed series records, plus any extra numeric sort keys."""
    numeric_keys = {
        **extra_numeric_keys,
        **{name: col(name) for name in catalog.NUMERIC_SORT_FIELDS},
        **{name: unix_date(name) for name in catalog.DATE_SORT_FIELDS},
        "last_updated": epoch_micros(col("last_updated")),
    }
    return serving.sort_columns(
        {name: col(name) for name in catalog.TEXT_SORT_FIELDS}, numeric_keys
    )


def serve_series_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve polls for the most recently updated series within a UTC time-of-day window.

    Windows span whole minutes, so a window's latest series are among the top N for each minute and
    validity period. Only those candidates are searched, newest first, up to the window's last
    requested position. A real-time period filters to series that were valid during it. Rejected
    requests are written to ``quarantine/update_polls``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = UPDATES_REQUEST.admit(landed["request_log"], output, "update_polls")
    requests, windows = serving.deduplicate_paged_requests(
        accepted, "start_time", "end_time", *PERIOD_COLUMNS
    )
    max_position = windows.agg(F.max("reach")).first()[0] or 1
    last_updated = col("last_updated")
    newest_first = [desc("last_updated"), "series_id"]
    updates = catalog.normalize_catalog(landed["series_catalog"]).where(
        last_updated.isNotNull()
    )
    updates_by_minute = updates.select(
        "series_id", last_updated, clock_text(last_updated).alias("minute"), validity()
    )
    top_updates = top_n_per_group(
        updates_by_minute, ["minute", "validity"], newest_first, max_position
    ).drop("position")
    matches = serving.find_top_matches(
        windows, top_updates, newest_first, _join_updates_to_windows
    )
    candidates = matches.select("question", "reach", "series_id", last_updated)
    pages = serving.paginate_matches(requests, candidates, newest_first)
    return pages.select("request_id", "position", "series_id", "last_updated")


def _join_updates_to_windows(updates: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each update to the windows that contain its minute and overlap its validity period."""
    windows_by_hour = windows.withColumn(
        "hour", explode(sequence(_parse_hour("start_time"), _parse_hour("end_time")))
    )
    return (
        salted_join(
            updates.withColumn("hour", _parse_hour("minute")),
            windows_by_hour,
            ["hour"],
            "series_id",
        )
        .where("minute BETWEEN start_time AND end_time")
        .where(is_valid_in_period())
    )


def _parse_hour(time_column: str) -> Column:
    return substring(time_column, 1, 2).cast("int")
