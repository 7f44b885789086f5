"""Storage for the current observations of all releases, so a page scans only the files it needs.

Each release's rows are sorted by cursor key and split into *segments* with a fixed row count, one
file per segment. A sparse index holds the first key and position of every segment.
"""

import json
from collections.abc import Iterable
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
)

from macroloom.functions.core import integer_divide
from macroloom.operators import paging
from macroloom.operators.ranking import with_running_totals
from macroloom.operators.vintages import OBSERVATION_KEY
from macroloom.options import parse_count
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize, materialize_for_join

ROWS_PER_SEGMENT = 20_000

_STORE_NAME = "release_store"
_METADATA_FILE = "_segments.json"
_SEGMENT_KEY = ["release_id", "segment"]
_ROW_SCHEMA = """series_id string, obs_date date, value double, position bigint,
    release_id bigint, segment bigint"""


class ReleaseStore:
    """The latest committed version of the store in an output directory.

    ``index`` has one row per ``release_id`` and ``segment``, with the ``series_id``, ``obs_date``
    and ``position`` of the segment's first row and the segment's ``row_count``.
    """

    def __init__(self, output: Output):
        committed_version = output.finished_version(_STORE_NAME, _METADATA_FILE)
        if committed_version is None:
            raise FileNotFoundError(
                f"no release store has been written to {output.path}"
            )
        self._spark, (self._path, metadata_json) = output.spark, committed_version
        self._rows_per_segment = json.loads(metadata_json)["rows_per_segment"]
        self.index = self._spark.read.parquet(f"{self._path}/index")

    @staticmethod
    def exists(output: Output) -> bool:
        """Return whether a committed version of the store exists."""
        return output.finished_version(_STORE_NAME, _METADATA_FILE) is not None

    @classmethod
    def write(cls, output: Output, rows: DataFrame, rows_per_segment: int) -> Self:
        """Write the result of ``paging.number_observations`` as a new version of the store.

        Readers see the previous version until the write commits.
        """
        parse_count(rows_per_segment, "rows_per_segment")
        path = output.new_version(_STORE_NAME)
        segment = integer_divide(col("position") - 1, rows_per_segment).alias("segment")
        segmented_rows = rows.select(
            *OBSERVATION_KEY, "value", "position", "release_id", segment
        )
        sorted_rows = segmented_rows.repartition(*_SEGMENT_KEY).sortWithinPartitions(
            *_SEGMENT_KEY, "position"
        )
        sorted_rows.write.partitionBy(_SEGMENT_KEY).parquet(f"{path}/rows")
        stored_rows = output.spark.read.schema(_ROW_SCHEMA).parquet(f"{path}/rows")
        index = stored_rows.groupBy(_SEGMENT_KEY).agg(
            *(
                min_by(name, "position").alias(name)
                for name in (*OBSERVATION_KEY, "position")
            ),
            count("*").alias("row_count"),
        )
        materialize(index).orderBy(_SEGMENT_KEY).write.parquet(f"{path}/index")
        metadata_json = json.dumps({"rows_per_segment": rows_per_segment})
        output.finish_version(path, _METADATA_FILE, metadata_json)
        return cls(output)

    def page(
        self, release_id: int, cursor: str | None = None, limit: int = 1000
    ) -> tuple[DataFrame, str | None]:
        """Return up to ``limit`` rows from a cursor, and the next cursor (None on the last page)."""
        parse_count(limit, "limit")
        at_or_after_cursor = paging.is_at_or_after_cursor(cursor)
        position = col("position")
        index_entries = self.index.where(col("release_id") == release_id)
        preceding_segment_count, total_rows = index_entries.agg(
            count_if(~at_or_after_cursor), F.sum("row_count")
        ).first()
        first_position = 1
        if preceding_segment_count:
            preceding_rows = self._segments(
                [(release_id, preceding_segment_count - 1)]
            ).where(~at_or_after_cursor)
            first_position += preceding_rows.agg(F.max(position)).first()[0]

        def read_range(start: int, end: int) -> DataFrame:
            end = min(end, total_rows or 0)
            first_segment, last_segment = (
                (bound - 1) // self._rows_per_segment for bound in (start, end)
            )
            segment_ids = range(first_segment, last_segment + 1) if start <= end else []
            rows = self._segments((release_id, segment) for segment in segment_ids)
            return rows.where(position.between(start, end))

        lookahead = read_range(first_position + limit, first_position + limit)
        next_row = lookahead.select(
            paging.encode_cursor(*map(col, OBSERVATION_KEY))
        ).first()
        rows = read_range(first_position, first_position + limit - 1).select(
            *OBSERVATION_KEY, "value"
        )
        return rows.orderBy(OBSERVATION_KEY), next_row and next_row[0]

    def pages(self, requests: DataFrame) -> DataFrame:
        """Fetch one page per request using ``paging.fetch_page_rows``.

        Each request specifies a ``release_id``, ``next_cursor`` and ``size``.
        """
        resolved_requests = self._located(requests)
        first_position = col("first_position")
        total_rows = col("rows_total")
        segment_ids = sequence(
            *map(
                self._segment_of,
                (first_position, least(first_position + col("size"), total_rows)),
            )
        )
        required_segments = resolved_requests.where(
            first_position <= total_rows
        ).withColumn("segment", explode(segment_ids))
        return paging.fetch_page_rows(
            resolved_requests, self._segments_of(required_segments)
        )

    def _located(self, requests: DataFrame) -> DataFrame:
        """Resolve each cursor to a position by ranking it in the index, then within its segment."""
        totals = self.index.groupBy("release_id").agg(
            F.sum("row_count").alias("rows_total")
        )
        matched_requests = requests.join(materialize_for_join(totals), "release_id")
        cursors = matched_requests.select("*", "next_cursor.*").drop("next_cursor")
        preceding_count = col("earlier")
        # A cursor at or just before a segment's first row maps to the end of the previous segment.
        cursor_segments = materialize(
            _with_preceding_row_count(cursors, self.index, ["release_id"])
            .withColumn("segment", preceding_count - 1)
            .drop("earlier")
        )
        rows = self._segments_of(cursor_segments.where(col("segment") >= 0))
        first_position = (
            greatest("segment", lit(0)) * self._rows_per_segment + preceding_count + 1
        )
        resolved_requests = _with_preceding_row_count(
            cursor_segments, rows, _SEGMENT_KEY
        ).withColumn("first_position", first_position)
        return materialize(
            resolved_requests.drop(*OBSERVATION_KEY, "segment", "earlier")
        )

    def _segment_of(self, position: Column) -> Column:
        return integer_divide(position - 1, self._rows_per_segment)

    def _segments_of(self, segment_keys: DataFrame) -> DataFrame:
        """Read the given segments. As in any scan, the driver holds one entry per file read."""
        return self._segments(segment_keys.select(_SEGMENT_KEY).distinct().collect())

    def _segments(self, segment_keys: Iterable[tuple[int, int]]) -> DataFrame:
        base_path = f"{self._path}/rows"
        paths = [
            f"{base_path}/release_id={release_id}/segment={segment}"
            for release_id, segment in segment_keys
        ]
        return (
            self._spark.read.schema(_ROW_SCHEMA)
            .option("basePath", base_path)
            .parquet(*paths)
        )


def _with_preceding_row_count(
    cursors: DataFrame, rows: DataFrame, partition_by: list[str]
) -> DataFrame:
    """Add ``earlier``, the count of rows before the cursor in its group (0 for a null cursor)."""
    row_keys = rows.select(*partition_by, *OBSERVATION_KEY, lit(1).alias("keys"))
    combined = cursors.unionByName(row_keys, allowMissingColumns=True)
    running_totals = with_running_totals(
        combined, partition_by, [*OBSERVATION_KEY, asc_nulls_last("question")], ["keys"]
    )
    preceding_count = col("keys_before").alias("earlier")
    return running_totals.dropna(subset="question").select(
        *cursors.columns, preceding_count
    )
