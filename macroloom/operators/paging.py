"""Cursor pagination of observations; a cursor is a page's first key, ``series_id,YYYY-MM-DD``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from macroloom.functions.clock import day_text
from macroloom.operators.joins import FAN_OUT_ROWS, lookup_join, salted_join
from macroloom.operators.ranking import page_number, with_running_totals
from macroloom.operators.vintages import get_current_rows, of_series
from macroloom.options import OptionError, parse_date
from macroloom.sources.scratch import materialize, materialize_for_join

_RELEASE_SERIES_KEY = ["release_id", "series_id"]
_ROWS_PER_BLOCK = 256
_PAGES_PER_RUN = 65_536


def encode_cursor(series_id: Column, obs_date: Column) -> Column:
    """Encode an observation's key as a cursor string."""
    return concat(series_id, lit(","), day_text(obs_date))


def is_at_or_after_cursor(cursor: str | None) -> Column:
    """Return a predicate matching rows at or after the cursor, or all rows if it is None."""
    if cursor is None:
        return lit(True)
    series_id, separator, date_str = cursor.rpartition(",")
    if not separator:
        raise OptionError(f"a cursor has the form series_id,YYYY-MM-DD, not {cursor!r}")
    start_date = parse_date(date_str, "the cursor's date")
    in_first_series = (col("series_id") == series_id) & (col("obs_date") >= start_date)
    return in_first_series | (col("series_id") > series_id)


def filter_from_cursor(df: DataFrame, cursor: str | None) -> DataFrame:
    """Keep rows at or after the cursor. Unlike an offset, this is pushed down to the scan."""
    return df.where(is_at_or_after_cursor(cursor))


def collect_release_histories(observations: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per series in ``members``, with sorted current ``points`` and a ``rows`` count.

    The array is bounded by the number of calendar days. Later steps sort series, not their rows.
    """
    points = sort_array(collect_list(struct("obs_date", "value")))
    return materialize(
        get_current_rows(of_series(observations, members))
        .groupBy("series_id")
        .agg(
            points.alias("points"),
            count("*").alias("rows"),
            count("value").alias("numbers"),
        )
        .join(members.select(_RELEASE_SERIES_KEY), "series_id")
    )


def number_observations(histories: DataFrame) -> DataFrame:
    """Return each observation with its ``position`` among the ``group_size`` rows of its release.

    ``series_before`` counts the preceding series in the release. ``numbers_through`` is the
    release's running count of non-null values, including the current row.
    """
    counts = histories.select(
        *_RELEASE_SERIES_KEY, "rows", "numbers", lit(1).alias("series")
    )
    offsets = with_running_totals(
        counts, ["release_id"], ["series_id"], ["rows", "numbers", "series"]
    )
    running_value_count = count("point.value").over(
        Window.partitionBy(_RELEASE_SERIES_KEY).orderBy("place")
    )
    return (
        histories.select(*_RELEASE_SERIES_KEY, "points")
        .join(materialize_for_join(offsets), _RELEASE_SERIES_KEY)
        .select("*", posexplode("points").alias("place", "point"))
        .select(
            *_RELEASE_SERIES_KEY,
            "point.*",
            (col("rows_before") + col("place") + 1).alias("position"),
            col("rows_total").alias("group_size"),
            "series_before",
            (col("numbers_before") + running_value_count).alias("numbers_through"),
        )
    )


def locate_cursors(requests: DataFrame, histories: DataFrame) -> DataFrame:
    """Add the ``first_position`` at or after each ``next_cursor``, and the release's row count.

    Cursors are unioned with the series as zero-row entries, so a running total gives their offsets.
    """
    cursors = requests.withColumns(
        {"series_id": col("next_cursor.series_id"), "rows": lit(0)}
    )
    combined = cursors.unionByName(
        histories.select(*_RELEASE_SERIES_KEY, "rows"), allowMissingColumns=True
    )
    order_by = ["series_id", asc_nulls_last("question")]
    offsets = with_running_totals(combined, ["release_id"], order_by, ["rows"]).dropna(
        subset="question"
    )
    skipped_points = F.filter(
        "points", lambda point: point.obs_date < col("next_cursor.obs_date")
    )
    first_position = col("rows_before") + zeroifnull(array_size(skipped_points)) + 1
    joined = salted_join(
        offsets,
        histories.select(*_RELEASE_SERIES_KEY, "points"),
        _RELEASE_SERIES_KEY,
        "question",
        "left",
    )
    request_cols = requests.drop("next_cursor").columns
    return materialize(
        joined.select(
            *request_cols, first_position.alias("first_position"), "rows_total"
        )
    )


def fetch_page_rows(
    pages: DataFrame,
    numbered_rows: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fetch up to ``size`` rows from ``first_position`` per ``question``, plus the next cursor.

    Rows are packed into one array per series and block, and exploded last. ``enrich`` runs before
    the explode, so it can join on ``question`` or series at the cost of one row per array.
    """
    page_start = col("first_position")
    chunk_start = col("start")
    points = col("points")
    # Also fetch the first row after the page, to build the next cursor.
    page_end = page_start + col("size")
    last_block = page_number(least(page_end, "rows_total"), _ROWS_PER_BLOCK)
    blocks = explode(sequence(page_number(page_start, _ROWS_PER_BLOCK), last_block))
    page_blocks = pages.where(page_start <= col("rows_total")).withColumn(
        "block", blocks
    )
    block = page_number(col("position"), _ROWS_PER_BLOCK).alias("block")
    chunks = numbered_rows.groupBy(*_RELEASE_SERIES_KEY, block).agg(
        F.min("position").alias("start"),
        sort_array(collect_list(struct("obs_date", "value"))).alias("points"),
    )
    chunk_end = chunk_start + F.size(points)
    low = greatest(page_start, chunk_start)
    high = least(page_end, chunk_end)
    page_points = F.slice(
        points, (low - chunk_start + 1).cast("int"), (high - low).cast("int")
    )
    next_date = get(points, (high - chunk_start).cast("int"))["obs_date"]
    page_chunks = materialize(
        salted_join(
            page_blocks,
            chunks,
            ["release_id", "block"],
            "question",
            per_salt=FAN_OUT_ROWS,
        )
        .where((chunk_start <= page_end) & (page_start < chunk_end))
        .select(
            "question",
            *_RELEASE_SERIES_KEY,
            (low - page_start + 1).alias("position"),
            page_points.alias("points"),
            encode_cursor(col("series_id"), next_date).alias("next_cursor"),
        )
    )
    cursors = page_chunks.select("question", "next_cursor").dropna()
    with_cursors = lookup_join(
        page_chunks.drop("next_cursor"), cursors, ["question"], "position", "left"
    )
    return (
        (with_cursors if enrich is None else enrich(with_cursors))
        .select("*", posexplode(points).alias("place", "point"))
        .select("*", "point.*", col("next_cursor").isNotNull().alias("has_more"))
        .withColumn("position", col("position") + col("place"))
        .drop("points", "place", "point")
    )


def list_remaining_pages(first_pages: DataFrame, numbered_rows: DataFrame) -> DataFrame:
    """List all pages from ``first_position`` onward for each ``question``.

    The result has the columns of ``summarize_cursor_pages``. Page statistics come from the running
    counts on each page's first and last row, so only boundary rows are joined, regardless of how
    many page sizes are requested.
    """
    size, total_rows, page_no, run_start = map(
        col, ("size", "rows_total", "page_no", "run")
    )
    page_count = page_number(total_rows - col("first_position") + 1, size)
    page_start = col("first_position") + (page_no - 1) * size
    boundaries = array(
        page_start, least(page_start + size - 1, total_rows), page_start + size
    )
    page_boundaries = (
        first_pages.where(page_count > 0)
        # Generate page numbers in two stages to bound the size of each sequence array.
        .withColumn("run", explode(sequence(lit(1), page_count, lit(_PAGES_PER_RUN))))
        .withColumn("run_end", least(run_start + _PAGES_PER_RUN - 1, page_count))
        .withColumn("page_no", explode(sequence(run_start, "run_end")))
        .select(
            "question",
            "release_id",
            page_no,
            posexplode(boundaries).alias("edge", "position"),
        )
    )
    row_stats = struct(
        "position",
        "series_before",
        "numbers_through",
        col("value").isNotNull().cast("int").alias("number"),
        encode_cursor(col("series_id"), col("obs_date")).alias("cursor"),
    )
    first_row, last_row, next_row = (
        F.max(when(col("edge") == edge, row_stats)) for edge in range(3)
    )
    row_count = last_row.position - first_row.position + 1
    non_null_count = (
        last_row.numbers_through - first_row.numbers_through + first_row.number
    )
    return (
        salted_join(
            page_boundaries,
            numbered_rows,
            ["release_id", "position"],
            spread_by="question",
        )
        .groupBy("question", "release_id", page_no)
        .agg(
            row_count.alias("row_count"),
            (last_row.series_before - first_row.series_before + 1).alias(
                "series_count"
            ),
            (row_count - non_null_count).alias("missing_count"),
            first_row.cursor.alias("first_cursor"),
            next_row.cursor.alias("next_cursor"),
            next_row.isNotNull().alias("has_more"),
        )
    )


def summarize_cursor_pages(df: DataFrame, group_col: str) -> DataFrame:
    """Return one row per group and ``page_no``, with its counts, first cursor and next cursor."""
    first_key = F.min(struct("series_id", "obs_date"))
    pages = df.groupBy(group_col, "page_no").agg(
        count("*").alias("row_count"),
        count_distinct("series_id").alias("series_count"),
        count_if(col("value").isNull()).alias("missing_count"),
        encode_cursor(first_key["series_id"], first_key["obs_date"]).alias(
            "first_cursor"
        ),
    )
    # Also emit each page under the previous page number, to avoid a window over the whole group.
    page_stats = struct("row_count", "series_count", "missing_count", "first_cursor")
    is_current_page = col("_for_page") == col("page_no")
    return (
        pages.withColumn("_for_page", explode(array("page_no", col("page_no") - 1)))
        .groupBy(group_col, "_for_page")
        .agg(
            F.max(when(is_current_page, page_stats)).alias("own"),
            F.max(when(~is_current_page, col("first_cursor"))).alias("next_cursor"),
        )
        .where(col("own").isNotNull())
        .select(group_col, col("_for_page").alias("page_no"), "own.*", "next_cursor")
        .withColumn("has_more", col("next_cursor").isNotNull())
    )
