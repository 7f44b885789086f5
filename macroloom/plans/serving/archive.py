"""Jobs that serve list requests for the document archive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    try_multiply,
    unix_date,
    when,
)

from macroloom.functions.core import lookup
from macroloom.functions.parameters import NON_NEGATIVE_INTEGER, one_of
from macroloom.functions.parsing import full_match
from macroloom.operators import archive, serving
from macroloom.operators.endpoints import Endpoint
from macroloom.operators.forest import descendants
from macroloom.operators.joins import lookup_join
from macroloom.operators.ranking import number_rows
from macroloom.operators.unions import union_all
from macroloom.operators.validation import violation_entry
from macroloom.sources.output import Output
from macroloom.sources.tables import LandedTables

_BROWSING_PATHS = r"/title/\d+/items|/(title|item)/\d+/toc|/author/\d+/records|/subject|/theme|/timeline"
_LISTING_PATHS = r"/author|/toc/\d+|/(subject|theme)/\d+/records|/timeline/\d+/events"
_SUBJECT_PATHS = {"topic": "/subject", "theme": "/theme"}
_ANY_ROLE = "any"


def _unknown_path_violations() -> list[Column]:
    violation = violation_entry(
        lit("endpoint"), lit("value"), "must be a list of the archive"
    )
    return [
        when(
            ~full_match(col("endpoint"), f"{_BROWSING_PATHS}|{_LISTING_PATHS}"),
            violation,
        )
    ]


LISTING_REQUEST = Endpoint(
    None,
    optional={"limit": NON_NEGATIVE_INTEGER, "page": NON_NEGATIVE_INTEGER},
    kept=["endpoint"],
)
ARCHIVE_REQUEST = Endpoint(
    None,
    optional={**LISTING_REQUEST.optional, "role": one_of(archive.NAME_ROLES)},
    conflicts=_unknown_path_violations,
    kept=["endpoint"],
)


def serve_archive_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one page of ids and names for each archive list request.

    Supported lists are a title's items, a title's or item's table of contents, an author's records
    (optionally filtered by role), all subjects, themes and timelines, and the lists handled by
    ``serve_archive_listings``. Page numbers are 1-based. Invalid requests and unknown paths are
    written to ``quarantine/archive_requests``.
    """
    tables = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    raw_requests = tables["request_log"].where(col("service") == "archive")
    valid_requests = ARCHIVE_REQUEST.admit(raw_requests, output, "archive_requests")
    records = tables["archive_records"]
    toc_entries = archive.label_toc_entries(records)
    entry_dfs = _build_browsing_lists(records, toc_entries) + _build_listings(
        records, toc_entries, valid_requests
    )
    return _paginate_lists(valid_requests, entry_dfs, archive.PAGE_SIZE).select(
        "request_id",
        "position",
        "entry_id",
        "name",
        col("group_size").alias("entry_count"),
    )


def serve_archive_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve requests for all authors, a subject's records, a timeline's events or a TOC section.

    Authors and records are sorted by id, events by date, and table of contents (TOC) sections in
    outline order, starting with the requested entry. ``match_count`` is the number of entries
    before pagination. Invalid requests are written to ``quarantine/archive_listings``.
    """
    tables = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    raw_requests = tables["listing_log"].where(
        full_match(col("endpoint"), _LISTING_PATHS)
    )
    valid_requests = LISTING_REQUEST.admit(raw_requests, output, "archive_listings")
    records = tables["archive_records"]
    entry_dfs = _build_listings(
        records, archive.label_toc_entries(records), valid_requests
    )
    pages = _paginate_lists(
        valid_requests.withColumn("role", lit(_ANY_ROLE)), entry_dfs, serving.LIST_LIMIT
    )
    responses = pages.withColumnsRenamed({"group_size": "match_count", "name": "label"})
    return responses.select(
        "request_id", "entry_id", "position", "match_count", "label"
    )


def _paginate_lists(
    valid_requests: DataFrame, entry_dfs: list[DataFrame], default_limit: int
) -> DataFrame:
    path = regexp_replace("endpoint", r"/0+(?=\d)", "/")
    role = when(path.startswith("/author/"), coalesce("role", lit(_ANY_ROLE)))
    # An offset that overflows 64 bits becomes null, so the request returns no rows.
    offset = try_multiply(
        greatest("page", lit(1)) - 1, serving.page_size(default_limit)
    )
    keyed_requests = valid_requests.withColumns(
        {"offset": offset, "question": concat_ws("?", path, role)}
    )
    requests = serving.with_page_bounds(
        keyed_requests.dropna(subset="offset"), default_limit
    )
    query_keys = requests.select("question").distinct()
    matches = lookup_join(
        union_all(entry_dfs), query_keys, ["question"], spread_by="entry_id"
    ).distinct()
    ranked_matches = number_rows(
        matches, ["question"], [col("place").asc_nulls_last(), "entry_id"]
    )
    return serving.fan_out_pages(requests, ranked_matches)


def _build_list_entries(
    df: DataFrame,
    path: Column,
    id_col: str,
    name_col: str,
    sort_key: Column | None = None,
) -> DataFrame:
    """Project rows to list entries keyed by path, to be sorted by ``sort_key`` and then by id."""
    entries = df.select(path, id_col, name_col, lit(sort_key).cast("array<bigint>"))
    return entries.toDF("question", "entry_id", "name", "place")


def _build_record_entries(
    df: DataFrame, path: Column, sort_value: Column | None = None
) -> DataFrame:
    sort_key = (
        None if sort_value is None else when(sort_value.isNotNull(), array(sort_value))
    )
    return _build_list_entries(df, path, "record_id", "title", sort_key)


def _build_browsing_lists(
    records: DataFrame, toc_entries: DataFrame
) -> list[DataFrame]:
    items = archive.join_items_to_titles(records)
    roles = explode(array("name_role", lit(_ANY_ROLE)))
    credits = archive.extract_credit_entries(records).withColumn("role", roles)
    subjects = archive.subjects(archive.extract_subject_entries(records))
    subject_path = lookup(_SUBJECT_PATHS, col("subject_kind"))
    toc_path = format_string("/%s/%d/toc", "owner_type", "owner_id")
    return [
        _build_record_entries(
            items, format_string("/title/%d/items", "parent_id"), col("seq")
        ),
        _build_record_entries(
            credits, format_string("/author/%d/records?%s", "author_id", "role")
        ),
        _build_record_entries(
            archive.filter_records_by_type(records, "timeline"), lit("/timeline")
        ),
        _build_record_entries(toc_entries, toc_path, col("position")),
        _build_list_entries(subjects, subject_path, "subject_id", "subject_label"),
    ]


def _build_listings(
    records: DataFrame, toc_entries: DataFrame, valid_requests: DataFrame
) -> list[DataFrame]:
    authors = archive.authors(archive.extract_name_entries(records))
    subject_records = archive.extract_subject_entries(
        records.withColumn("title", archive.main_title()), "title"
    )
    subject_path = lookup(_SUBJECT_PATHS, col("subject_kind"))
    events = archive.join_events_to_timelines(records)
    event_day = unix_date("event_date")
    sections = _get_requested_sections(toc_entries, valid_requests)
    return [
        _build_list_entries(authors, lit("/author"), "author_id", "author_name"),
        _build_record_entries(
            subject_records, format_string("%s/%d/records", subject_path, "subject_id")
        ),
        _build_record_entries(
            events, format_string("/timeline/%d/events", "parent_id"), event_day
        ),
        _build_record_entries(
            sections, format_string("/toc/%d", "above_id"), col("position")
        ),
    ]


def _get_requested_sections(
    toc_entries: DataFrame, valid_requests: DataFrame
) -> DataFrame:
    """Return each requested TOC entry and its descendants, with its id in ``above_id``."""
    toc_id = regexp_extract("endpoint", r"\A/toc/(\d+)\z", 1).try_cast("bigint")
    requested_ids = valid_requests.select(toc_id.alias("above_id")).distinct()
    roots = toc_entries.withColumn("above_id", col("record_id")).join(
        requested_ids, "above_id", "semi"
    )
    return roots.unionByName(descendants(roots, toc_entries, "record_id", "parent_id"))
