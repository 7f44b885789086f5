"""Serve a batch of requests with joins instead of per-request lookups.

A few queries account for most requests. Requests are therefore deduplicated into distinct
*queries*, keyed by the ``question`` column. Each query is evaluated once, and only the final pages
are joined back to the requests.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    nullifzero,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from macroloom.functions.core import select_by_code
from macroloom.operators.joins import FAN_OUT_ROWS, salted_join
from macroloom.operators.ranking import (
    SortTerms,
    directional_order,
    prune_to_top_rows,
    number_rows,
    page_number,
)
from macroloom.operators.unions import union_all
from macroloom.sources.scratch import (
    materialize,
    materialize_with_metric,
    write_parquet_with_metric,
)

# Default page sizes, used when a request's limit is missing or 0.
LIST_LIMIT = 1_000
OBSERVATION_LIMIT = 100_000

# Cap on offsets and limits, so that their sum cannot overflow.
_MAX_POSITION = 2**52
_POSITIONS_PER_BLOCK = 256
# Number of blocks in the first scan range, and the factor by which each range's upper bound grows.
_INITIAL_SCAN_ROWS = 32
_SCAN_GROWTH_FACTOR = 4


def is_descending() -> Column:
    """Return whether a request's ``sort_order`` is descending; the default is ascending."""
    return col("sort_order").eqNullSafe("desc")


def sort_columns(
    text_columns: Mapping[str, Column], numeric_columns: Mapping[str, Column]
) -> list[Column]:
    """Build the sort columns for ``requested_order`` from the field that ``order_by`` names."""
    order_by = col("order_by")
    return [
        col("sort_order"),
        select_by_code(order_by, text_columns).alias("sort_text"),
        select_by_code(order_by, numeric_columns).alias("sort_number"),
    ]


def requested_order(tie_breaker: str) -> SortTerms:
    """Return sort terms for each query's ``order_by`` and ``sort_order``, with nulls last."""
    return [
        *directional_order(col("sort_text"), is_descending()),
        *directional_order(col("sort_number"), is_descending()),
        tie_breaker,
    ]


def page_size(default_limit: int) -> Column:
    """Return the maximum number of rows that a request's ``limit`` allows."""
    limit = coalesce(nullifzero("limit"), lit(default_limit))
    return least(limit, lit(_MAX_POSITION))


def with_page_bounds(requests: DataFrame, default_limit: int = LIST_LIMIT) -> DataFrame:
    """Convert ``offset`` and ``limit`` to the page's ``first_position`` and ``last_position``."""
    offset = least(zeroifnull("offset"), lit(_MAX_POSITION))
    bounds = {
        "first_position": offset + 1,
        "last_position": offset + page_size(default_limit),
    }
    return requests.withColumns(bounds).drop("offset", "limit")


def is_on_page() -> Column:
    """Return whether a row's ``position`` is within its request's page bounds."""
    return col("position").between(col("first_position"), col("last_position"))


def hash_key(*columns: str) -> Column:
    """Hash the columns into a compact, null-safe key: the first 128 bits of their SHA-256."""
    return unhex(substring(sha2(to_json(struct(*columns)), 256), 1, 32))


def deduplicate_requests(
    requests: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the requests with a ``question`` key, and the distinct queries with their columns."""
    keyed = requests.withColumn("question", hash_key(*columns))
    return keyed, keyed.select("question", *columns).distinct()


def deduplicate_paged_requests(
    requests: DataFrame, *columns: str, default_limit: int = LIST_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate like ``deduplicate_requests``, mapping all pages of a query to the same key.

    Each request gets its page bounds, and each query gets a ``reach``: the highest position
    requested for it.
    """
    keyed = with_page_bounds(requests, default_limit).withColumn(
        "question", hash_key(*columns)
    )
    max_position = F.max("last_position").alias("reach")
    return keyed, materialize(keyed.groupBy("question", *columns).agg(max_position))


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    order: SortTerms,
    match_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return each query's top ``reach`` rows of ``match_fn(candidates, queries)``, plus a few more.

    All queries share one total ``order``. Candidates are scanned in that order, in geometrically
    growing ranges, and a query is dropped once it has enough matches. Matches are counted before
    they are fetched, so a query over-fetches by less than one block however they are clustered.
    """
    block = col("_block")
    remaining = col("_owed")
    count = col("count")
    block_number = page_number(col("position"), _POSITIONS_PER_BLOCK).alias("_block")
    indexed, last_block = materialize_with_metric(
        number_rows(candidates, [], order).select(*candidates.columns, block_number),
        F.max(block),
    )
    preceding_count = (
        F.sum(count).over(Window.partitionBy("question").orderBy(block)) - count
    )
    pending = queries.withColumn("_owed", col("reach"))
    results = []
    scanned_blocks, end_block = 0, _INITIAL_SCAN_ROWS
    while True:
        chunk = indexed.where(block.between(scanned_blocks + 1, end_block))
        cutoffs = (
            match_fn(chunk, pending)
            .groupBy("question", remaining, block)
            .count()
            .withColumn("_before", preceding_count)
            .where(col("_before") < remaining)
            .groupBy("question")
            .agg(F.max(block).alias("_last"), F.sum(count).alias("count"))
        )
        with_cutoffs = pending.join(cutoffs, "question", "left")
        progress, pending_count = write_parquet_with_metric(
            with_cutoffs.withColumn("_owed", remaining - zeroifnull(count)),
            count_if(remaining > 0),
        )
        fetched = match_fn(chunk, progress.dropna(subset="_last")).where(
            block <= col("_last")
        )
        results.append(fetched.drop("_block", "_owed", "_last", "count"))
        if not pending_count or end_block >= (last_block or 0):
            return union_all(results)
        pending = progress.where(remaining > 0).drop("_last", "count")
        scanned_blocks = end_block
        end_block = end_block * _SCAN_GROWTH_FACTOR


def paginate_matches(
    requests: DataFrame, matches: DataFrame, order: SortTerms
) -> DataFrame:
    """Return each request's page of its query's ``matches``, which must include ``reach``."""
    top_matches = prune_to_top_rows(matches, ["question"], order, col("reach"))
    return fan_out_pages(requests, number_rows(top_matches, ["question"], order)).drop(
        "group_size"
    )


def fan_out_results(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Join each ``request_id`` to all result rows of its query, salting hot keys across tasks."""
    request_keys = requests.select("request_id", "question")
    joined = salted_join(
        request_keys, results, ["question"], "request_id", per_salt=FAN_OUT_ROWS
    )
    return joined.drop("question")


def fan_out_pages(
    requests: DataFrame, ranked: DataFrame, reverse: Column | None = None
) -> DataFrame:
    """Join each ``request_id`` to its page of its query's ranked results.

    The join key includes a block of positions, so a request joins only to rows near its page,
    regardless of the offset. Requests for a hot page are salted across tasks. Requests for which
    ``reverse`` is true read the results in reverse order.
    """
    group_size = col("group_size")

    def apply_direction(position: Column) -> Column:
        return when(col("_reverse"), group_size + 1 - position).otherwise(position)

    def to_block(position: Column) -> Column:
        return page_number(position, _POSITIONS_PER_BLOCK)

    is_reversed = lit(False) if reverse is None else reverse
    first = col("first_position")
    last = least("last_position", group_size)
    request_blocks = (
        requests.withColumn("_reverse", is_reversed)
        .select("request_id", "question", "first_position", "last_position", "_reverse")
        .join(
            ranked.where(col("position") == 1).select("question", group_size),
            "question",
        )
        .where(first <= group_size)
        .withColumn(
            "_block",
            explode(
                sequence(
                    to_block(apply_direction(first)), to_block(apply_direction(last))
                )
            ),
        )
        .drop("group_size")
    )
    result_blocks = ranked.withColumn("_block", to_block(col("position")))
    join_key = ["question", "_block"]
    return (
        salted_join(
            materialize(request_blocks),
            result_blocks,
            join_key,
            "request_id",
            per_salt=FAN_OUT_ROWS,
        )
        .withColumn("position", apply_direction(col("position")))
        .where(is_on_page())
        .select("request_id", *ranked.columns)
    )
