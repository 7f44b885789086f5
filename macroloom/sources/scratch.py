"""Materialize intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from macroloom.session import overridden

# Maximum size of the broadcast side of a join, measured with its rows cast to strings.
BROADCAST_TEXT_BYTES = 8 * 1024 * 1024

# Without this, cached shuffle partitions are not coalesced, and each becomes a file however small.
_ADAPT_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every node can reach, which a cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all nodes share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="macroloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared checkpoint directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/macroloom-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared directory, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the rows and compute one aggregate metric in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get.get("measure")


def write_parquet_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like ``materialize_with_metric``, but backed by Parquet, for iterative self-joins.

    A checkpoint inherits Spark's size estimate, which every self-join raises to a power. After
    enough iterations the estimate has millions of digits. A Parquet scan uses the actual file size.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized, materialized.agg(metric).first()[0]


def materialize_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized rows and whether they are small enough to broadcast."""
    row_text = struct("*").cast("string")
    materialized, size_bytes = materialize_with_metric(
        rows, F.sum(octet_length(row_text))
    )
    return materialized, (size_bytes or 0) <= BROADCAST_TEXT_BYTES


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    Spark's size estimate for a filtered or aggregated side is usually far too high, and by the
    time adaptive query execution has the actual size, the large side has already been shuffled.
    """
    materialized, can_broadcast = materialize_and_check_broadcast(rows)
    return broadcast(materialized) if can_broadcast else materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the writes inside the ``with`` block. Lost partitions are recomputed."""
    with overridden(rows.sparkSession, {_ADAPT_CACHED_PARTITIONS: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
