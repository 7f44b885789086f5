"""Shared incremental load steps: skip loaded responses, parse once, quarantine and write."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from macroloom.sources.merging import MergeRule
from macroloom.sources.output import Output, Table
from macroloom.sources.payloads.envelope import rejected, drop_accepted_payloads
from macroloom.sources.scratch import cached, materialize_and_check_broadcast

DataFrameTransform = Callable[[DataFrame], DataFrame]


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Remove duplicate response rows.

    If the set of duplicate IDs is small enough to broadcast, only their payloads are shuffled.
    """
    counts = responses.groupBy("response_id").count()
    duplicate_ids, can_broadcast = materialize_and_check_broadcast(
        counts.where("count > 1").select("response_id")
    )
    if not can_broadcast:
        return responses.distinct()
    unique_df, duplicates_df = (
        responses.join(broadcast(duplicate_ids), "response_id", how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(duplicates_df.distinct())


def filter_unloaded_responses(responses: DataFrame, *tables: Table) -> DataFrame:
    """Return the responses whose ``response_id`` is not in any of the given tables."""
    for table in tables:
        if table.exists():
            loaded_ids = table.read(lambda df: df.select("response_id")).distinct()
            responses = responses.join(loaded_ids, "response_id", "anti")
    return responses


def with_null_fetch_order(df: DataFrame) -> DataFrame:
    """Add null fetch-order columns to stored rows so that any fetched entry takes precedence."""
    null_value = lit(None)
    return df.withColumns(
        {"response_id": null_value.cast("bigint"), "position": null_value.cast("int")}
    )


@contextmanager
def screened(parsed: DataFrame, output: Output, name: str) -> Iterator[DataFrame]:
    """Quarantine rejected responses and yield all parsed responses, cached for the block."""
    with cached(drop_accepted_payloads(parsed)) as cached_df:
        output.quarantine(name).upsert(rejected(cached_df))
        yield cached_df


def load_new_entries(
    responses: DataFrame,
    parse: DataFrameTransform,
    to_rows: DataFrameTransform,
    output: Output,
    name: str,
    folder_by: Sequence[str] = (),
) -> DataFrame:
    """Append entries from unprocessed responses to table ``name`` and return the table.

    Writes are atomic, so each response is loaded exactly once, even if the job is interrupted
    or rerun.
    """
    table = output.table(name, folder_by=folder_by)
    new_responses = deduplicate_responses(
        filter_unloaded_responses(responses, table, output.quarantine(name))
    )
    with screened(parse(new_responses), output, name) as parsed:
        table.upsert(to_rows(parsed))
    return table.read()


def merge_new_entries(
    responses: DataFrame,
    parse: DataFrameTransform,
    to_rows: DataFrameTransform,
    output: Output,
    name: str,
    rule: MergeRule,
) -> DataFrame:
    """Upsert entries from unprocessed responses into table ``name`` and return the table.

    After the upsert, responses are recorded in the ledger ``loaded/<name>`` and are never parsed
    again. If the job stops between the two writes, the merge rule makes the retry idempotent.
    """
    table = output.table(name, rule)
    ledger = output.table(f"loaded/{name}")
    with screened(
        parse(filter_unloaded_responses(responses, ledger)), output, name
    ) as parsed:
        table.upsert(to_rows(parsed))
        ledger.upsert(parsed.select("response_id"))
    return table.read()
