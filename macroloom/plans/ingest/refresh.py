"""Incremental jobs that refresh published values and the search index from raw responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lag, lit, when

from macroloom.functions.units import percent_change
from macroloom.operators.joins import lookup_join
from macroloom.operators.timeseries import by_date, with_date_number, year_ago
from macroloom.operators.vintages import OBSERVATION_KEY, get_current_rows
from macroloom.sources.loading import filter_unloaded_responses, screened
from macroloom.sources.merging import KeepLastWrite, KeepLatest
from macroloom.sources.output import BUCKETS, Output
from macroloom.sources.payloads import observations as payloads
from macroloom.sources.payloads.envelope import FETCH_ORDER
from macroloom.sources.scratch import materialize_with_metric
from macroloom.sources.search_index import SearchIndex
from macroloom.sources.series_records import merge_series_records
from macroloom.sources.tables import LandedTables

PUBLISHED_TABLE = "published_values"

# Landed rows have a null fetch order, so any fetched row supersedes them while inheriting
# was_stored and stored_value.
_KEEP_LATEST_OBSERVATION = KeepLatest(
    OBSERVATION_KEY, [*FETCH_ORDER, "place"], greatest=["was_stored", "stored_value"]
)
_CANDIDATE_COLUMN_TYPES = {
    "response_id": "bigint",
    "position": "int",
    "place": "int",
    "was_stored": "boolean",
    "stored_value": "double",
}


def refresh_published_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Ingest series, observation and bulk responses, and publish current values and growth rates.

    ``series_catalog`` and ``current_values`` are initialized from the landed tables. Each new
    response is merged once, keeping the latest fetched value. Only affected series are recomputed
    and atomically replaced in ``published_values``, which is also registered as a temp view.
    Responses are marked as loaded only after that write, so an interrupted run is safe to retry.
    ``change_kind`` describes each value relative to the landed value.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    bucket_spec = {
        "bucket_by": ["series_id"],
        "sort_by": OBSERVATION_KEY,
        "buckets": buckets,
    }
    values = output.table("current_values", _KEEP_LATEST_OBSERVATION, **bucket_spec)
    published = output.table(
        PUBLISHED_TABLE, KeepLastWrite(["series_id"]), **bucket_spec
    )
    ledger = output.table(f"loaded/{PUBLISHED_TABLE}")
    responses = landed["api_responses"].where(
        col("kind").isin("series", "observations", "bulk")
    )
    new_responses = filter_unloaded_responses(responses, ledger)
    new_ids, new_count = materialize_with_metric(
        new_responses.select("response_id").distinct(), count("*")
    )
    if new_count or not published.exists():
        if not values.exists():
            baseline_cols = {"was_stored": lit(True), "stored_value": col("value")}
            values.replace(
                _align_to_candidate_schema(
                    get_current_rows(landed["observations"]).withColumns(baseline_cols)
                )
            )
        catalog = merge_series_records(landed["series_catalog"], new_responses, output)
        with (
            screened(
                payloads.parse_observations(new_responses), output, PUBLISHED_TABLE
            ) as parsed_single,
            screened(
                payloads.parse_bulk_pages(new_responses), output, PUBLISHED_TABLE
            ) as parsed_bulk,
        ):
            fetched = _align_to_candidate_schema(
                payloads.observation_rows(parsed_single)
            )
            values.upsert(
                fetched.union(
                    _align_to_candidate_schema(
                        payloads.bulk_observation_rows(parsed_bulk)
                    )
                )
            )
        if published.exists():
            updated_series_ids = catalog.join(new_ids, "response_id", "semi").select(
                "series_id"
            )
            affected_values = values.read_keys(
                values.last_written().select("series_id").union(updated_series_ids)
            )
        else:
            affected_values = values.read()
        published.upsert(_with_growth(affected_values, catalog))
        ledger.upsert(new_ids)
    published.read().createOrReplaceTempView(PUBLISHED_TABLE)
    return published.read()


def _align_to_candidate_schema(df: DataFrame) -> DataFrame:
    """Align stored or fetched values to a common schema, filling missing columns with nulls."""
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in _CANDIDATE_COLUMN_TYPES.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols).select(
        *OBSERVATION_KEY, "value", *_CANDIDATE_COLUMN_TYPES
    )


def _with_growth(values: DataFrame, catalog: DataFrame) -> DataFrame:
    value = col("value")
    series_window = by_date(["series_id"])
    change_kind = (
        when(col("response_id").isNull(), "kept")
        .when(col("was_stored").isNull(), "new")
        .when(value.eqNullSafe(col("stored_value")), "confirmed")
        .otherwise("revised")
    )
    base_values = {
        "pch": lag(value).over(series_window),
        "pc1": year_ago("value", col("frequency_short"), series_window),
    }
    joined = values.join(
        catalog.select("series_id", "frequency_short"), "series_id", "left"
    )
    with_base_values = with_date_number(joined).withColumns(base_values)
    return with_base_values.select(
        *(
            *OBSERVATION_KEY,
            value,
            "response_id",
            change_kind.alias("change_kind"),
            "frequency_short",
        ),
        *(percent_change(value, col(name)).alias(name) for name in base_values),
    )


def update_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Update ``search_index``, the inverted index of series titles, units, notes and tags.

    Fetched records are merged into ``series_catalog`` as in ``upsert_series_catalog``, and
    series whose text or tags changed are reindexed. ``Database.indexed_search`` and
    ``serve_indexed_search`` query this index. Returns all postings, each with its word's
    document frequency in ``series_count``.
    """
    landed = LandedTables(spark, data_dir)
    output = Output(spark, output_dir)
    index = SearchIndex(output, buckets)
    records = merge_series_records(
        landed["series_catalog"], landed["api_responses"], output
    )
    index.update(records, landed["series_tags"])
    postings = index.postings()
    counts = postings.groupBy("word").agg(count("*").alias("series_count"))
    return lookup_join(postings, counts, ["word"], spread_by="series_id")
