"""Event-time window aggregations that are emitted once on close and corrected for late data.

Spark aggregates open windows in its state store and evicts each when the watermark passes its end,
so state is bounded by the watermark delay. Spark would drop any later rows for that window. Here
all rows are also appended to a date-partitioned archive, and a window that receives a late row is
recomputed from the partitions it overlaps. All writes are append-only.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    window,
)

from macroloom.operators.winners import latest_per_key
from macroloom.sources.files import HadoopFolder
from macroloom.sources.merging import KeepLatest
from macroloom.sources.output import Output
from macroloom.sources.scratch import materialize, materialize_for_join
from macroloom.streaming.runner import StreamFlow, run_flow_into_table

# Ledger entry types.
CLOSED = "closed"
CORRECTED = "corrected"

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class EventTimeWindows:
    """A windowed aggregation over events with an ``event_time`` timestamp and the ``key`` columns.

    Windows are ``length`` seconds long and slide by ``step`` seconds, aligned to ``offset`` seconds
    after the Unix epoch. Events are deduplicated by ``identity``, keeping the greatest by
    ``order``. A window is emitted with its ``aggregates`` if it satisfies ``condition``, which
    must be monotonic: once true, further events cannot make it false.
    """

    key: Sequence[str]
    length: int
    step: int
    identity: Sequence[str]
    order: Sequence[str]
    aggregates: Callable[[], Sequence[Column]]
    condition: Callable[[], Column] = lambda: lit(True)
    offset: int = 0

    @property
    def name(self) -> list[str]:
        """The columns that identify a window; ``start`` is in epoch seconds."""
        return [*self.key, "start"]

    def placed(self, events: DataFrame) -> DataFrame:
        """Assign events to windows, returning one row per event and ``window`` containing it."""
        durations = (
            f"{seconds} seconds" for seconds in (self.length, self.step, self.offset)
        )
        windowed = events.withColumn("window", window("event_time", *durations))
        return windowed.withColumn("start", unix_seconds("window.start")).drop(
            "event_time"
        )

    def summarize(self, windowed: DataFrame) -> DataFrame:
        """Aggregate batch or streaming events into one row per window satisfying ``condition``."""
        deduplicated = latest_per_key(
            windowed, ["window", *self.name, *self.identity], self.order
        )
        aggregated = deduplicated.groupBy("window", *self.name).agg(*self.aggregates())
        return aggregated.where(self.condition()).drop("window")


class EventArchive:
    """An archive of all events in a stream, with one partition per ``days_per_folder`` days.

    A replayed batch appends duplicates, which are removed before windows are aggregated.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        windows: EventTimeWindows,
        days_per_folder: int = 1,
    ):
        self._spark = output.spark
        self._path = f"{output.path}/{name}"
        self._windows = windows
        self._days_per_folder = days_per_folder

    def add(self, events: DataFrame) -> None:
        """Append the events, sorted by event time within each file."""
        with_partition = events.withColumn(
            "from_day", self._folder_of(unix_seconds("event_time"))
        )
        rebalanced = with_partition.hint("rebalance", "from_day")
        sorted_events = rebalanced.sortWithinPartitions("from_day", "event_time")
        # Parquet keeps no statistics for Spark's timestamps, so store them as epoch microseconds.
        encoded = sorted_events.withColumn("event_time", unix_micros("event_time"))
        encoded.write.partitionBy("from_day").mode("append").parquet(self._path)

    def recount(self, events: DataFrame, affected_windows: DataFrame) -> DataFrame:
        """Recompute ``affected_windows`` from the archive. ``events`` supplies the schema."""
        windows = self._windows
        window_keys = materialize_for_join(
            affected_windows.select(windows.name).distinct()
        )
        windowed = windows.placed(self.around(events, window_keys))
        return windows.summarize(windowed.join(window_keys, windows.name, "semi"))

    def around(self, events: DataFrame, window_keys: DataFrame) -> DataFrame:
        """Read the partitions and time range covering the windows, using the ``events`` schema."""
        start = col("start")
        end = col("start") + self._windows.length
        days = array_append(sequence(start, end - 1, lit(SECONDS_PER_DAY)), end - 1)
        window_days = window_keys.select(start, explode(days).alias("second"))
        partition_ranges = window_days.groupBy(self._folder_of(col("second"))).agg(
            F.min(start), F.max(end)
        )
        folder = HadoopFolder(self._spark, self._path)
        existing_ranges = [
            row
            for row in partition_ranges.collect()
            if folder.has(f"from_day={row[0]}")
        ]
        if not existing_ranges:
            return events.limit(0)
        partition_days, starts, ends = zip(*existing_ranges, strict=True)
        schema = events.withColumn("event_time", unix_micros("event_time")).schema
        paths = (f"{self._path}/from_day={day}" for day in partition_days)
        return (
            self._spark.read.schema(schema)
            .parquet(*paths)
            .where(col("event_time").between(min(starts) * 10**6, max(ends) * 10**6))
            .withColumn("event_time", timestamp_micros("event_time"))
        )

    def _folder_of(self, epoch_seconds: Column) -> Column:
        partition_index = floor(
            epoch_seconds / (SECONDS_PER_DAY * self._days_per_folder)
        )
        return date_from_unix_date(partition_index * self._days_per_folder).cast(
            "string"
        )


class WindowLedger:
    """The append-only table ``name``: one ``entry`` when a window closes, and one per correction.

    A window closes once the maximum event time is ``delay`` past its end. Each entry holds the
    window's complete aggregates and its ``batch`` ID, so consumers need only the latest entry per
    window. Spark's watermark starts at the Unix epoch, so earlier windows appear as corrections.
    """

    def __init__(
        self,
        output: Output,
        name: str,
        windows: EventTimeWindows,
        delay: timedelta,
        days_per_folder: int = 1,
    ):
        self.table = output.table(name, KeepLatest([*windows.name, "batch"], ["entry"]))
        self._archive = EventArchive(output, f"{name}_events", windows, days_per_folder)
        self._clock = output.table(
            f"{name}_clock", KeepLatest(["batch"], ["watermark"])
        )
        self._windows = windows
        self._delay = int(delay.total_seconds())

    def follow(self, events: DataFrame, poll_seconds: int | None) -> DataFrame:
        """Process an event stream and return the current aggregates of all closed windows."""
        watermarked = events.withWatermark("event_time", f"{self._delay} seconds")
        closed = self._windows.summarize(self._windows.placed(watermarked))
        combined = closed.select(struct("*").alias("closed")).unionByName(
            events.select(struct("*").alias("event")), allowMissingColumns=True
        )
        return self._last_entries(
            run_flow_into_table(
                self.table, StreamFlow(combined, self._record), poll_seconds
            )
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, windows = materialize(batch_df), self._windows
        closed, events = (
            batch_df.dropna(subset=column).select(f"{column}.*")
            for column in batch_df.columns
        )
        self._archive.add(events)
        is_closed = col("start") + windows.length <= self._watermark(batch_id)
        late_events = windows.placed(events).where(is_closed)
        entries = closed.withColumn("entry", lit(CLOSED))
        if not late_events.isEmpty():
            recomputed = self._archive.recount(
                events, late_events.join(closed, windows.name, "anti")
            )
            changed = self._news(materialize(recomputed), batch_id)
            entries = entries.unionByName(changed.withColumn("entry", lit(CORRECTED)))
        batch_col = lit(batch_id).cast("bigint").alias("batch")
        self.table.upsert(entries.select("*", batch_col).sortWithinPartitions("start"))
        watermark = unix_seconds(F.max("event_time")) - self._delay
        self._clock.upsert(events.agg(batch_col, watermark.alias("watermark")))

    def _watermark(self, batch_id: int) -> int:
        """Return a batch's watermark in epoch seconds, as determined by earlier batches.

        Like Spark's own watermark, it never decreases, even if a later run uses a longer delay.
        """
        if not self._clock.exists():
            return 0
        previous_watermarks = self._clock.read(
            lambda df: df.where(col("batch") < batch_id)
        )
        return max(0, previous_watermarks.agg(F.max("watermark")).first()[0] or 0)

    def _news(self, aggregates: DataFrame, batch_id: int) -> DataFrame:
        """Return the aggregates that differ from the latest entries written by earlier batches."""
        if not self.table.exists():
            return aggregates
        in_range = col("start").between(
            *aggregates.agg(F.min("start"), F.max("start")).first()
        )
        previous_entries = self.table.read(
            lambda df: df.where(in_range & (col("batch") < batch_id)).join(
                aggregates, self._windows.name, "semi"
            )
        )
        return aggregates.subtract(
            self._last_entries(previous_entries).select(aggregates.columns)
        )

    def _last_entries(self, entries: DataFrame) -> DataFrame:
        return latest_per_key(entries, self._windows.name, ["batch"]).drop(
            "entry", "batch"
        )
