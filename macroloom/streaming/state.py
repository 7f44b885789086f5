"""Per-key streaming state, maintained in Spark's state store by ``transformWithState``.

A micro-batch looks up only the keys it contains, regardless of the total number of keys. Merges are
idempotent and order-independent, and state never expires, so late rows are never dropped.

Before the shuffle, each task deduplicates its rows and serializes them into one Arrow payload per
key (the ``parcel`` column). Few duplicates are shuffled, and Python works per key, not per row.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import floor, lit, unix_date
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Days of one series covered by a state entry. This bounds the entry's date range and spreads a
# long, frequently revised series across many tasks. Changing it invalidates existing state.
_DAYS_PER_ENTRY = 512
# An entry that exceeds this many rows permanently switches to per-day map state.
_ROWS_PER_ENTRY = 20_000
# Payloads are deserialized in chunks; a chunk ends when it reaches either limit.
_PAYLOADS_PER_CHUNK = 256
_ROWS_PER_CHUNK = 100_000
# Payloads with fewer rows than this are not worth compressing.
_COMPRESSION_MIN_ROWS = 256
_STATE_KEY = ["series_id", "span"]
_BY_DAY_MARKER = b"by_day"

RecordBatches = Iterator[pa.RecordBatch]


def track_fact_histories(
    facts: DataFrame, day: str, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Emit all facts known so far for each ``series_id`` and ``day`` in a micro-batch.

    Facts are deduplicated by ``key``, which must be non-null, keeping the greatest by ``order``.
    A span of a series that receives only duplicate or stale facts emits no rows.
    """
    bucketed = facts.withColumn("span", floor(unix_date(day) / _DAYS_PER_ENTRY))
    return _apply_stateful_processor(
        bucketed, _HistoryProcessor(to_arrow_schema(facts.schema), key, order, day)
    )


def track_latest_facts(
    facts: DataFrame, timestamp_col: str, order: Sequence[str], count: str
) -> DataFrame:
    """Emit the latest fact by ``timestamp_col`` for each ``series_id`` whenever it changes.

    Ties go to the greatest by ``order``. The added ``count`` column holds the number of distinct
    timestamps seen for the series, and a change in that number also emits a row.
    """
    processor = _LatestFactProcessor(
        to_arrow_schema(facts.schema), timestamp_col, order, count
    )
    return _apply_stateful_processor(
        facts.withColumn("span", lit(0).cast("bigint")), processor
    )


class _FactProcessor(StatefulProcessor):
    """Base processor that consumes and emits Arrow payloads. Subclasses define state updates."""

    def __init__(self, schema: pa.Schema, key: Sequence[str], order: Sequence[str]):
        self.schema = self.result_schema = schema
        self._key, self._order = list(key), list(order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._known = handle.getValueState("known", "parcel binary")

    def wrap(self, batches: RecordBatches) -> RecordBatches:
        """Deduplicate each record batch and serialize it into one payload row per state key."""
        for batch in batches:
            key = list(dict.fromkeys([*_STATE_KEY, *self._key]))
            facts = _latest(pa.table(batch), key, self._order)
            group_ends = _group_end_indices(facts, _STATE_KEY)
            values = facts.select(self.schema.names)
            payloads = [
                _serialize_facts(values[start:end])
                for start, end in pairwise([0, *(group_ends + 1)])
            ]
            keys = facts.select(_STATE_KEY).take(group_ends)
            yield from keys.append_column(
                "parcel", pa.array(payloads, pa.binary())
            ).to_batches()

    def unwrap(self, batches: RecordBatches) -> RecordBatches:
        """Deserialize the payloads emitted by ``handleInputRows`` into rows."""
        payloads = (payload.as_py() for batch in batches for payload in batch["parcel"])
        for chunk in _deserialize_in_chunks(payloads, self.result_schema):
            yield from chunk.combine_chunks().to_batches()


class _HistoryProcessor(_FactProcessor):
    def __init__(
        self, schema: pa.Schema, key: Sequence[str], order: Sequence[str], day: str
    ):
        super().__init__(schema, key, order)
        self._day = day

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._by_day = handle.getMapState("by_day", "day bigint", "parcel binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        chunks = _deserialize_in_chunks((row.parcel for row in rows), self.schema)
        return (Row(parcel=payload) for payload in self._revised(chunks))

    def _revised(self, chunks: Iterator[pa.Table]) -> Iterable[bytes]:
        """Merge incoming facts into a key's state and return payloads for the affected days."""
        (stored,) = self._known.get() or (None,)
        if stored == _BY_DAY_MARKER:
            return self._revised_by_day(chunks)
        previous = state = _deserialize_facts([stored] if stored else [], self.schema)
        affected_days = pa.array([], pa.date32())
        for facts in chunks:
            state = _latest(pa.concat_tables([state, facts]), self._key, self._order)
            affected_days = pa.chunked_array(
                [affected_days, *facts[self._day].chunks]
            ).unique()
            if len(state) > _ROWS_PER_ENTRY:
                self._known.update((_BY_DAY_MARKER,))
                self._revised_by_day([previous])
                return self._revised_by_day(chain([state], chunks))
        if state.equals(previous):
            return []
        self._known.update((_serialize_facts(state),))
        return [
            _serialize_facts(state.filter(pc.is_in(state[self._day], affected_days)))
        ]

    def _revised_by_day(self, chunks: Iterable[pa.Table]) -> Iterable[bytes]:
        """Merge into a large entry, loading one day at a time; return payloads for changed days."""
        changed = {}
        for facts in chunks:
            sorted_facts = facts.sort_by(self._day)
            for start, end in pairwise(
                [0, *(_group_end_indices(sorted_facts, [self._day]) + 1)]
            ):
                day = (sorted_facts[self._day][start].value,)
                previous = _deserialize_facts(
                    self._by_day.getValue(day) or [], self.schema
                )
                combined = pa.concat_tables([previous, sorted_facts[start:end]])
                state = _latest(combined, self._key, self._order)
                if not state.equals(previous):
                    changed[day] = _serialize_facts(state)
                    self._by_day.updateValue(day, (changed[day],))
        return changed.values()


class _LatestFactProcessor(_FactProcessor):
    """Tracks the latest fact and the timestamps seen per day. A batch loads only its own days."""

    def __init__(
        self, schema: pa.Schema, timestamp_col: str, order: Sequence[str], count: str
    ):
        super().__init__(schema, ["series_id", timestamp_col], order)
        self.result_schema = schema.append(pa.field(count, pa.int64()))
        self._instant, self._count = timestamp_col, count

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self._seen = handle.getMapState("seen", "day bigint", "instants binary")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        previous = _deserialize_facts(self._known.get() or [], self.result_schema)
        count = sum(previous[self._count].to_pylist())
        latest = previous.drop_columns(self._count)
        for facts in _deserialize_in_chunks((row.parcel for row in rows), self.schema):
            combined = pa.concat_tables([latest, facts])
            latest = _latest(combined, ["series_id"], [self._instant, *self._order])
            timestamps = np.unique(facts[self._instant].to_numpy())
            days, day_starts = np.unique(
                timestamps.astype("datetime64[D]"), return_index=True
            )
            by_day = np.split(timestamps.astype("<i8"), day_starts[1:])
            count += sum(map(self._remember, days.astype(int).tolist(), by_day))
        state = latest.append_column(self._count, [[count]])
        if not state.equals(previous):
            self._known.update((_serialize_facts(state),))
            yield Row(parcel=_serialize_facts(state))

    def _remember(self, day: int, timestamps: np.ndarray) -> int:
        """Add timestamps to the set stored for a day and return how many are new."""
        (stored,) = self._seen.getValue((day,)) or (b"",)
        existing = np.frombuffer(stored, "<i8")
        merged = np.union1d(existing, timestamps)
        if len(merged) > len(existing):
            self._seen.updateValue((day,), (merged.tobytes(),))
        return len(merged) - len(existing)


def _apply_stateful_processor(facts: DataFrame, processor: _FactProcessor) -> DataFrame:
    return (
        facts.mapInArrow(processor.wrap, "series_id string, span bigint, parcel binary")
        .groupBy(_STATE_KEY)
        .transformWithState(processor, "parcel binary", "Update", "None")
        .mapInArrow(processor.unwrap, from_arrow_schema(processor.result_schema, True))
    )


def _latest(facts: pa.Table, key: Sequence[str], order: Sequence[str]) -> pa.Table:
    """Return the greatest fact by ``order`` for each key, sorted by key."""
    sort_keys = [(name, "ascending") for name in (*key, *order)]
    sorted_facts = facts.sort_by(sort_keys, null_placement="at_start")
    return sorted_facts.take(_group_end_indices(sorted_facts, key))


def _group_end_indices(sorted_facts: pa.Table, key: Sequence[str]) -> np.ndarray:
    is_last = np.arange(len(sorted_facts)) == len(sorted_facts) - 1
    for name in key:
        values = sorted_facts[name].to_numpy()
        is_last[:-1] |= values[:-1] != values[1:]
    return np.flatnonzero(is_last)


def _serialize_facts(facts: pa.Table) -> bytes:
    batch = facts.combine_chunks().to_batches()[0]
    if len(batch) < _COMPRESSION_MIN_ROWS:
        return batch.serialize().to_pybytes()
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    _schema, message = pa.ipc.MessageReader.open_stream(sink.getvalue())
    return message.serialize().to_pybytes()


def _deserialize_in_chunks(
    payloads: Iterable[bytes], schema: pa.Schema
) -> Iterator[pa.Table]:
    chunk, num_rows = [], 0
    for payload in payloads:
        chunk.append(_deserialize_facts([payload], schema))
        num_rows += len(chunk[-1])
        if num_rows >= _ROWS_PER_CHUNK or len(chunk) >= _PAYLOADS_PER_CHUNK:
            yield pa.concat_tables(chunk)
            chunk, num_rows = [], 0
    if chunk:
        yield pa.concat_tables(chunk)


def _deserialize_facts(payloads: Iterable[bytes], schema: pa.Schema) -> pa.Table:
    batches = (
        pa.ipc.read_record_batch(pa.py_buffer(payload), schema) for payload in payloads
    )
    return pa.Table.from_batches(batches, schema)
