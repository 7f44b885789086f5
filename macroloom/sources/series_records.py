"""The stored series catalog: landed series records merged with fetched records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from macroloom.operators.catalog import normalize_catalog
from macroloom.sources.loading import merge_new_entries, with_null_fetch_order
from macroloom.sources.merging import KeepLatest
from macroloom.sources.output import Output
from macroloom.sources.payloads.catalog import parse_series, series_rows
from macroloom.sources.payloads.envelope import FETCH_ORDER

_TABLE_NAME = "series_catalog"
# Responses do not include a series' release, so the existing release_id is preserved.
_LATEST_RECORD_RULE = KeepLatest(
    ["series_id"], ["last_updated", *FETCH_ORDER], greatest=["release_id", "was_listed"]
)


def merge_series_records(
    landed_catalog: DataFrame, responses: DataFrame, output: Output
) -> DataFrame:
    """Upsert unprocessed responses into the table, seeding it from ``landed_catalog`` if absent."""
    table = output.table(_TABLE_NAME, _LATEST_RECORD_RULE)
    if not table.exists():
        table.replace(
            with_null_fetch_order(normalize_catalog(landed_catalog)).withColumn(
                "was_listed", lit(True)
            )
        )

    def extract_records(parsed: DataFrame) -> DataFrame:
        defaults = {"release_id": lit(None).cast("bigint"), "was_listed": lit(False)}
        return series_rows(parsed).withColumns(defaults)

    return merge_new_entries(
        responses,
        parse_series,
        extract_records,
        output,
        _TABLE_NAME,
        _LATEST_RECORD_RULE,
    )


def read_series_records(output: Output) -> DataFrame:
    """Read the table as of the last merge, with the columns of the normalized catalog."""
    return output.table(_TABLE_NAME).read().drop(*FETCH_ORDER, "was_listed")
