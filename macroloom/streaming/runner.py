"""Run Structured Streaming queries that write to tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from macroloom.session import overridden
from macroloom.sources.output import Table

FILES_PER_BATCH = 1000

# RocksDB keeps state on the executors' local disks. Each micro-batch uploads only its changelog
# to the checkpoint directory, from which any other executor can restore the state.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamFlow(NamedTuple):
    """A stream with its ``foreachBatch`` function, checkpoint directory name and output mode."""

    stream: DataFrame
    apply: Callable[[DataFrame, int], object]
    checkpoint: str = "_progress"
    mode: str = "append"


def run_flow_into_table(
    table: Table, flow: StreamFlow, poll_seconds: int | None, *extra_flows: StreamFlow
) -> DataFrame:
    """Run the flow that maintains a table alongside any extra flows, then return the table's rows.

    Spark commits a micro-batch to the checkpoint, in the table's directory, only after it has been
    applied. An interrupted batch is therefore replayed from the previous state, which is safe
    because the tables' merge rules are idempotent. If one query fails, all are stopped.
    """
    queries: list[StreamingQuery] = []
    try:
        with overridden(table.spark, _ROCKSDB_SETTINGS):
            for stream_flow in (flow, *extra_flows):
                queries.append(_start_query(stream_flow, table.path, poll_seconds))
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
    if not table.exists():
        flow.apply(table.spark.createDataFrame([], flow.stream.schema), -1)
    return table.read()


def _start_query(
    flow: StreamFlow, table_path: str, poll_seconds: int | None
) -> StreamingQuery:
    writer = flow.stream.writeStream.outputMode(flow.mode).foreachBatch(flow.apply)
    writer = writer.option("checkpointLocation", f"{table_path}/{flow.checkpoint}")
    if poll_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{poll_seconds} seconds").start()
