"""Jobs that load paginated bulk releases, resume interrupted downloads and export releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, max_by, when

from macroloom.operators import paging
from macroloom.operators.hierarchy import traverse_chains
from macroloom.operators.ranking import page_number
from macroloom.operators.sizing import override_parallelism, estimate_tasks_for_files
from macroloom.operators.unions import union_all
from macroloom.operators.vintages import OBSERVATION_KEY
from macroloom.options import OptionError, parse_count
from macroloom.sources.loading import (
    filter_unloaded_responses,
    deduplicate_responses,
    screened,
)
from macroloom.sources.merging import KeepLastWrite, KeepLatest
from macroloom.sources.output import Output, Table
from macroloom.sources.payloads import observations as payloads
from macroloom.sources.payloads.envelope import FETCH_ORDER
from macroloom.sources.release_store import ROWS_PER_SEGMENT, ReleaseStore
from macroloom.sources.scratch import materialize
from macroloom.sources.tables import LandedTables


class BulkTables:
    """Target tables for bulk pages. Each keeps the most recently fetched row per key."""

    def __init__(self, output: Output):
        def define_table(
            name: str, key_cols: list[str], order_cols: list[str]
        ) -> Table:
            return output.table(name, KeepLatest(["release_id", *key_cols], order_cols))

        self.releases = define_table("bulk_releases", [], ["response_id"])
        self.sources = define_table("bulk_sources", ["name"], ["response_id", "url"])
        self.series = define_table("bulk_series", ["series_id"], FETCH_ORDER)
        self.observations = define_table(
            "bulk_observations", OBSERVATION_KEY, [*FETCH_ORDER, "place"]
        )
        self.ledger = output.table("bulk_pages")


def load_bulk_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert paginated downloads into the release, source, series and observation tables.

    Loading is independent of page boundaries and of whether a run finished. Pages are recorded in
    the ``bulk_pages`` ledger only after all four data tables are written, so an interrupted job
    resumes with the unloaded pages. Reloading a page is idempotent. Returns the observations.
    """
    responses = LandedTables(spark, data_dir)["api_responses"]
    output = Output(spark, output_dir)
    tables = BulkTables(output)
    new_pages = payloads.parse_bulk_pages(
        deduplicate_responses(filter_unloaded_responses(responses, tables.ledger))
    )
    with screened(new_pages, output, "bulk_pages") as parsed:
        headers = payloads.bulk_release_rows(parsed)
        sources = headers.select("release_id", inline("sources"), "response_id")
        tables.releases.upsert(headers.drop("sources"))
        tables.sources.upsert(sources.dropna(subset="name"))
        tables.series.upsert(payloads.bulk_series_rows(parsed).drop("observations"))
        tables.observations.upsert(payloads.bulk_observation_rows(parsed))
        tables.ledger.upsert(
            parsed.select("response_id", "run_id", "page_cursor", "reason")
        )
    return tables.observations.read().drop("position", "place")


def bulk_resume_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Traverse each download's cursor chain to find its completion status and resume cursor.

    A missing page breaks the chain, and valid pages after it are counted in ``stray_pages``.
    Incomplete runs are written to ``restart_list``, where a null cursor means the first page.
    """
    responses = LandedTables(spark, data_dir)["api_responses"].where(
        col("run_id").isNotNull()
    )
    valid_response_id = when(col("reason").isNull(), col("response_id"))
    # A cursor with no successful fetch has a null `has_more`.
    cursors = (
        payloads.parse_bulk_links(responses)
        .groupBy("run_id", "page_cursor")
        .agg(
            F.max("release_id").alias("release_id"),
            max_by("has_more", valid_response_id).alias("has_more"),
            max_by("next_cursor", valid_response_id).alias("next_cursor"),
        )
    )
    valid_step = when(col("has_more").isNotNull(), col("step"))
    runs = materialize(
        traverse_chains(cursors, "run_id", "page_cursor", "next_cursor")
        .groupBy("run_id")
        .agg(
            F.max("release_id").alias("release_id"),
            count(valid_step).alias("page_count"),
            max_by("has_more", valid_step).eqNullSafe(False).alias("is_complete"),
            max_by("next_cursor", valid_step).alias("resume_cursor"),
            (count("has_more") - count(valid_step)).alias("stray_pages"),
        )
    )
    incomplete_runs = runs.where(~col("is_complete")).select(
        "run_id", "release_id", "resume_cursor"
    )
    Output(spark, output_dir).table("restart_list").replace(incomplete_runs)
    return runs.drop("release_id")


def export_release_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    page_size: int = 1000,
    release_id: int | None = None,
    cursor: str | None = None,
) -> DataFrame:
    """Export each release's current observations with cursor-based pagination.

    Rows are written to ``release_observations``, partitioned by release, and the returned page list
    to ``release_pages``. A cursor is the ``series_id,date`` key of a page's first row.

    If ``release_id`` is set, only that release is re-exported and other releases are unchanged. If
    ``cursor`` is also set, stored rows before the cursor are retained, the next page starts at
    exactly that key, and only pages from that point on are returned.
    """
    parse_count(page_size, "page_size")
    if cursor is not None and release_id is None:
        raise OptionError(
            "a cursor belongs to one release, so release_id is needed too"
        )
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    merge_strategy = KeepLastWrite(["release_id"])
    observations_table = output.table(
        "release_observations", merge_strategy, folder_by=["release_id"]
    )
    release_col = col("release_id")
    cursor_filter = paging.is_at_or_after_cursor(cursor)
    release_filter = (
        release_col.isNotNull() if release_id is None else release_col == release_id
    )
    retained_dfs, page_offset = [], 0
    if cursor is not None and observations_table.exists():
        retained_dfs = [
            observations_table.read(lambda df: df.where(release_filter)).where(
                ~cursor_filter
            )
        ]
        page_offset = retained_dfs[0].agg(F.max("page_no")).first()[0] or 0

    release_series = landed["series_catalog"].where(release_filter)
    with override_parallelism(spark, estimate_tasks_for_files(landed["observations"])):
        histories = paging.collect_release_histories(
            landed["observations"].where(cursor_filter), release_series
        )
        page_no = (page_offset + page_number(col("position"), page_size)).alias(
            "page_no"
        )
        paginated = paging.number_observations(histories).select(
            release_col, page_no, *OBSERVATION_KEY, "value"
        )
        write = Table.replace if release_id is None else Table.upsert
        write(
            observations_table,
            union_all([paginated, *retained_dfs]).hint("rebalance", "release_id"),
        )
        page_list = paging.summarize_cursor_pages(
            observations_table.last_written(), "release_id"
        )
        pages = write(
            output.table("release_pages", merge_strategy), page_list
        ).last_written()
    return pages.where(col("page_no") > page_offset)


def build_release_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_segment: int = ROWS_PER_SEGMENT,
) -> DataFrame:
    """Store each release's current observations in cursor order, indexed by each file's first key.

    ``serve_stored_pages`` and ``ReleaseStore.page`` can then serve any cursor and page size by
    reading only the files that contain the page. Returns the index, which has one row per file.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    release_series = landed["series_catalog"].dropna(subset="release_id")
    numbered = paging.number_observations(
        paging.collect_release_histories(landed["observations"], release_series)
    )
    return ReleaseStore.write(output, numbered, rows_per_segment).index
