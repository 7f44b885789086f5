"""Serve list requests for releases, sources and categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, unix_date

from macroloom.functions.core import select_by_code
from macroloom.functions.parameters import TEXT, NON_NEGATIVE_INTEGER, one_of
from macroloom.operators import catalog, serving
from macroloom.operators.endpoints import (
    REALTIME_PARAMS,
    SORTED_PAGING_PARAMS,
    Endpoint,
    fill_default_period,
)
from macroloom.operators.joins import FAN_OUT_ROWS, lookup_join, salted_join
from macroloom.operators.unions import union_all
from macroloom.operators.vintages import PERIOD_COLUMNS, is_valid_in_period, validity
from macroloom.sources.output import Output
from macroloom.sources.tables import LandedTables

CATALOG_LIST_REQUEST = Endpoint(
    {
        "/releases": None,
        "/sources": None,
        "/source/releases": "source_id",
        "/release/sources": "release_id",
        "/series/release": "series_id",
        "/series/categories": "series_id",
    },
    optional={
        "source_id": NON_NEGATIVE_INTEGER,
        "release_id": NON_NEGATIVE_INTEGER,
        "series_id": TEXT,
        "order_by": one_of(
            ["name", "press_release", "release_id", "source_id", *PERIOD_COLUMNS]
        ),
        **REALTIME_PARAMS,
        **SORTED_PAGING_PARAMS,
    },
    defaults={"order_by": "release_id"},
    kept=["endpoint", "requested_at"],
)

_ENTRY_KEY = ["entity_id", "entity"]
_DETAIL_COLUMNS = ("press_release", "link", "notes", "parent_id")


def serve_catalog_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one page of releases, sources or categories for each catalog list request.

    Supported lists are all releases, all sources, a source's releases, a release's sources, and a
    series' release or categories. Entries must be valid in the real-time period, which defaults
    to the request date, and are sorted by id unless another order is requested. Invalid requests
    are written to ``quarantine/catalog_lists``.
    """
    tables = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    valid_requests = CATALOG_LIST_REQUEST.admit(
        tables["listing_log"], output, "catalog_lists"
    )
    owner_id_by_path = {
        path: col(column).cast("string")
        for path, column in _get_owner_columns_by_path().items()
    }
    list_key = concat_ws(
        "?", "endpoint", select_by_code(col("endpoint"), owner_id_by_path)
    )
    requests, queries = serving.deduplicate_paged_requests(
        fill_default_period(valid_requests).withColumn("list", list_key),
        *("list", *PERIOD_COLUMNS, "order_by", "sort_order"),
    )
    entries = build_directory_entries(tables)
    sort_keys = entries.select(*_ENTRY_KEY, "name", "press_release", validity())
    requested_lists = queries.select("list").distinct()
    members = lookup_join(
        _build_list_members(tables), requested_lists, ["list"], spread_by="entity_id"
    ).distinct()
    enriched_members = lookup_join(members, sort_keys, _ENTRY_KEY, spread_by="list")
    text_sort_cols = {"name": col("name")}
    numeric_sort_cols = {
        column: unix_date(f"validity.{column}") for column in PERIOD_COLUMNS
    }
    numeric_sort_cols["press_release"] = col("press_release").cast("int")
    numeric_sort_cols |= dict.fromkeys(("release_id", "source_id"), col("entity_id"))
    matches = (
        salted_join(
            queries, enriched_members, ["list"], "question", per_salt=FAN_OUT_ROWS
        )
        .where(is_valid_in_period())
        .select(
            "question",
            "reach",
            *_ENTRY_KEY,
            *serving.sort_columns(text_sort_cols, numeric_sort_cols),
        )
    )
    pages = serving.paginate_matches(
        requests, matches, serving.requested_order("entity_id")
    )
    return lookup_join(pages, entries, _ENTRY_KEY, spread_by="request_id").select(
        "request_id", *_ENTRY_KEY, "position", "name", *PERIOD_COLUMNS, *_DETAIL_COLUMNS
    )


def _get_owner_columns_by_path() -> dict[str, str]:
    """Map each entity-scoped path to the id column of the entity that owns the list."""
    return {
        path: column for path, column in CATALOG_LIST_REQUEST.path.items() if column
    }


def build_directory_entries(tables: LandedTables) -> DataFrame:
    """Union all releases, sources and categories, filling missing columns with null."""

    def with_entity_columns(df: DataFrame, entity_type: str) -> DataFrame:
        renamed_df = df.withColumnRenamed(f"{entity_type}_id", "entity_id")
        return renamed_df.withColumn("entity", lit(entity_type))

    releases = tables["releases"]
    return (
        with_entity_columns(releases, "release")
        .unionByName(
            with_entity_columns(catalog.sources(releases), "source"),
            allowMissingColumns=True,
        )
        .unionByName(
            with_entity_columns(tables["categories"], "category"),
            allowMissingColumns=True,
        )
        .select(*_ENTRY_KEY, "name", *PERIOD_COLUMNS, *_DETAIL_COLUMNS)
    )


def _build_list_members(tables: LandedTables) -> DataFrame:
    """Return the members of every ``list``, keyed by its path and its owner's id, if any."""

    def select_members(path: str, df: DataFrame, entity_type: str) -> DataFrame:
        owner_cols = (
            [_get_owner_columns_by_path()[path]]
            if path in _get_owner_columns_by_path()
            else []
        )
        list_key = concat_ws("?", lit(path), *owner_cols)
        return df.select(list_key, f"{entity_type}_id", lit(entity_type)).toDF(
            "list", *_ENTRY_KEY
        )

    release_sources = catalog.explode_release_sources(tables["releases"])
    return union_all(
        [
            select_members("/releases", tables["releases"], "release"),
            select_members("/sources", release_sources, "source"),
            select_members("/source/releases", release_sources, "release"),
            select_members("/release/sources", release_sources, "source"),
            select_members("/series/release", tables["series_catalog"], "release"),
            select_members(
                "/series/categories", tables["series_categories"], "category"
            ),
        ]
    )
