"""Serve requests for release tables, observations and dates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    nullifzero,
    struct,
    trunc,
    when,
)

from macroloom.functions.parameters import (
    CURSOR,
    DATE,
    FLAG,
    NON_NEGATIVE_INTEGER,
    one_of,
)
from macroloom.functions.periods import OPEN_END, OPEN_START
from macroloom.operators import paging, serving
from macroloom.operators.catalog import build_release_calendar
from macroloom.operators.endpoints import (
    REALTIME_PARAMS,
    SORTED_PAGING_PARAMS,
    Endpoint,
)
from macroloom.operators.joins import lookup_join, salted_join
from macroloom.operators.release_dates import (
    RELEASE_DATE_COLUMNS,
    paginate_release_dates,
    release_scope,
)
from macroloom.operators.release_tables import find_descendant_elements, label_elements
from macroloom.operators.serving import LIST_LIMIT, OBSERVATION_LIMIT
from macroloom.operators.sizing import override_parallelism, estimate_tasks_for_files
from macroloom.operators.vintages import (
    OBSERVATION_KEY,
    PERIOD_COLUMNS,
    get_current_rows,
    of_series,
    validity,
)
from macroloom.plans.ingest.bulk import build_release_store
from macroloom.sources.output import Output
from macroloom.sources.release_store import ReleaseStore
from macroloom.sources.scratch import materialize, materialize_for_join
from macroloom.sources.tables import LandedTables

RELEASE_TABLE_REQUEST = Endpoint(
    "/release/tables",
    required={"release_id": NON_NEGATIVE_INTEGER, "element_id": NON_NEGATIVE_INTEGER},
    optional={"include_observation_values": FLAG, "observation_date": DATE},
)
BULK_REQUEST = Endpoint(
    "/v2/release/observations",
    required={"release_id": NON_NEGATIVE_INTEGER},
    optional={"limit": NON_NEGATIVE_INTEGER, "next_cursor": CURSOR},
)
BULK_PAGE_REQUEST = replace(BULK_REQUEST, kept=["source_table"])
RELEASE_DATES_REQUEST = Endpoint(
    {"/releases/dates": None, "/release/dates": "release_id"},
    optional={
        "release_id": NON_NEGATIVE_INTEGER,
        "include_releases_dates_with_no_data": FLAG,
        "order_by": one_of(
            ["release_date", "release_id", "release_name", *PERIOD_COLUMNS]
        ),
        **REALTIME_PARAMS,
        **SORTED_PAGING_PARAMS,
    },
    defaults={
        "include_releases_dates_with_no_data": False,
        "order_by": "release_date",
        "realtime_end": OPEN_END,
    },
    kept=["source_table", "endpoint", "requested_at"],
)

# Default page size for the dates of a single release.
RELEASE_DATE_LIMIT = 10_000

_PAGE_ROW_COLUMNS = (
    *OBSERVATION_KEY,
    "release_id",
    "position",
    "value",
    "has_more",
    "next_cursor",
)
_DESCRIPTION_COLUMNS = (
    "title",
    "frequency",
    "units",
    "seasonal_adjustment",
    "last_updated",
    "notes",
)


def serve_release_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all descendants of a release table element, at any depth.

    If requested, each element includes its series' current value on the given date, defaulting to
    the series' latest date. Only the requested releases are labelled, and observations are read
    only for series whose values were requested.
    """
    landed = LandedTables(spark, data_dir)
    accepted = RELEASE_TABLE_REQUEST.read(landed["request_log"]).accepted.select(
        "request_id",
        "release_id",
        col("element_id").alias("above_id"),
        # A struct with a null date selects the latest value; a null struct selects no value.
        when(col("include_observation_values"), struct("observation_date")).alias(
            "asked"
        ),
    )
    requests, queries = serving.deduplicate_requests(
        accepted, "release_id", "above_id", "asked"
    )
    labelled_elements = label_elements(
        _filter_by_releases(landed["release_elements"], queries)
    )
    descendants = find_descendant_elements(queries, labelled_elements)
    elements = materialize(
        salted_join(descendants, queries, ["release_id", "above_id"], "element_id")
    )
    join_keys = ["series_id", "asked"]
    elements_to_enrich = elements.dropna(subset=join_keys)
    values = _get_requested_values(landed["observations"], elements_to_enrich)
    results = lookup_join(
        elements_to_enrich, values, join_keys, spread_by="question", how="left"
    ).unionByName(
        elements.where("series_id IS NULL OR asked IS NULL"), allowMissingColumns=True
    )
    return serving.fan_out_results(requests, results).select(
        "request_id", "element_id", "depth", "name", "series_id", "value"
    )


def _filter_by_releases(df: DataFrame, queries: DataFrame) -> DataFrame:
    release_ids = materialize_for_join(queries.select("release_id").distinct())
    return df.join(release_ids, "release_id", "semi")


def _get_requested_values(observations: DataFrame, elements: DataFrame) -> DataFrame:
    """Return the current value of each element's series on each requested date.

    Every observation is also emitted with a null date, as a candidate for the latest value.
    """
    candidates = (
        get_current_rows(of_series(observations, elements))
        .withColumn("observation_date", explode(array("obs_date", lit(None))))
        .withColumn("asked", struct("observation_date"))
    )
    join_keys = ["series_id", "asked"]
    matches = candidates.join(
        materialize_for_join(elements.select(join_keys).distinct()), join_keys, "semi"
    )
    return matches.groupBy(join_keys).agg(max_by("value", "obs_date").alias("value"))


def serve_bulk_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the pages of each requested release, starting from the request's cursor.

    Knowing all cursors up front lets a consumer fetch pages in parallel instead of waiting for
    each page's next cursor. Rejected requests are written to ``quarantine/bulk_requests``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = BULK_REQUEST.admit(landed["request_log"], output, "bulk_requests")
    requests, first_pages, numbered_rows = _fetch_first_pages(
        landed, accepted, OBSERVATION_LIMIT
    )
    return serving.fan_out_results(
        requests, paging.list_remaining_pages(first_pages, numbered_rows)
    )


def serve_release_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve one page of observations per bulk request in either log, starting from its cursor.

    A cursor need not match an existing row: the page starts at the first row at or after it, and
    ``next_cursor`` points to the first row after the page. Pages are written with their series
    metadata to ``release_observation_pages``, and rejected requests to
    ``quarantine/release_observation_pages``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = _validate_from_both_logs(
        BULK_PAGE_REQUEST, landed, output, "release_observation_pages"
    )
    series_metadata = landed["series_catalog"].select(
        "series_id", *_DESCRIPTION_COLUMNS, "copyright_id"
    )
    with override_parallelism(spark, estimate_tasks_for_files(landed["observations"])):
        requests, pages, numbered_rows = _fetch_first_pages(
            landed, accepted, LIST_LIMIT
        )

        def enrich_and_fan_out(page_slices: DataFrame) -> DataFrame:
            return serving.fan_out_results(
                requests, page_slices.join(series_metadata, "series_id")
            )

        results = paging.fetch_page_rows(
            pages, numbered_rows, enrich_and_fan_out
        ).select(
            "request_id.*",
            *_PAGE_ROW_COLUMNS,
            *series_metadata.columns[1:],
        )
        stored = output.table("release_observation_pages").replace(results).read()
    return stored.drop(*series_metadata.columns[1:])


def serve_stored_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve bulk requests in both logs from the release store, reading only the files they need.

    Pages match those of ``serve_release_observations`` as of the last ``build_release_store``,
    which is run first if the output directory has no store. The landed observations are not
    otherwise read. Rejected requests are written to ``quarantine/stored_pages``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    if not ReleaseStore.exists(output):
        build_release_store(spark, data_dir, output.path)
    accepted = _validate_from_both_logs(
        BULK_PAGE_REQUEST, landed, output, "stored_pages"
    )
    requests, queries = _deduplicate_bulk_requests(accepted, LIST_LIMIT)
    pages = serving.fan_out_results(requests, ReleaseStore(output).pages(queries))
    return pages.select("request_id.*", *_PAGE_ROW_COLUMNS)


def _deduplicate_bulk_requests(
    accepted: DataFrame, default_limit: int
) -> tuple[DataFrame, DataFrame]:
    requests_with_size = accepted.withColumn("size", serving.page_size(default_limit))
    return serving.deduplicate_requests(
        requests_with_size, "release_id", "next_cursor", "size"
    )


def _validate_from_both_logs(
    endpoint: Endpoint, landed: LandedTables, output: Output, quarantine_name: str
) -> DataFrame:
    """Return the accepted requests from both logs.

    Ids are unique only within a log, so ``request_id`` becomes a struct of source table and id.
    """
    accepted = endpoint.admit(landed.both_logs(), output, quarantine_name)
    return accepted.withColumn("request_id", struct("source_table", "request_id"))


def _fetch_first_pages(
    landed: LandedTables, accepted: DataFrame, default_limit: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return requests keyed by query, each query's first page, and the releases' numbered rows."""
    requests, queries = _deduplicate_bulk_requests(accepted, default_limit)
    release_series = _filter_by_releases(landed["series_catalog"], queries)
    histories = paging.collect_release_histories(landed["observations"], release_series)
    return (
        requests,
        paging.locate_cursors(queries, histories),
        paging.number_observations(histories),
    )


def serve_release_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve sorted, paginated dates of one release or all releases for requests in both logs.

    Dates with no published data are included only on request. By default, a request for all
    releases starts on January 1 of the request year and sorts newest first, while a request for
    one release covers all time, oldest first. ``match_count`` is the number of dates before
    pagination. Rejected requests are written to ``quarantine/release_date_requests``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    accepted = _validate_from_both_logs(
        RELEASE_DATES_REQUEST, landed, output, "release_date_requests"
    )
    is_single_release = col("endpoint") == "/release/dates"
    year_start = trunc(col("requested_at").cast("date"), "year")
    options = {
        "scope": release_scope(when(is_single_release, col("release_id"))),
        "without_data": col("include_releases_dates_with_no_data"),
        "realtime_start": coalesce(
            "realtime_start", when(is_single_release, OPEN_START), year_start
        ),
        "sort_order": coalesce(
            "sort_order", when(is_single_release, "asc"), lit("desc")
        ),
    }
    limit = coalesce(nullifzero("limit"), when(is_single_release, RELEASE_DATE_LIMIT))
    requests, queries = serving.deduplicate_requests(
        serving.with_page_bounds(accepted.withColumns(options | {"limit": limit})),
        *(*options, "realtime_end", "order_by", "first_position", "last_position"),
    )
    releases = landed["releases"]
    schedule = build_release_calendar(
        releases, landed["series_catalog"], landed["observations"]
    )
    calendar = schedule.join(releases.select("release_id", validity()), "release_id")
    pages = serving.fan_out_results(requests, paginate_release_dates(queries, calendar))
    return pages.select(
        "request_id.*", *RELEASE_DATE_COLUMNS, "position", "match_count"
    )
