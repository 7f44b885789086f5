"""Scale task counts with input size to keep per-task memory bounded.

Spark uses a fixed number of shuffle partitions, and splits scans and coalesces partitions by
compressed size. These tables compress more than tenfold, which leaves a task with millions of rows
to sort or aggregate, and even more when a join fans out.
"""

from collections import defaultdict
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from macroloom.session import overridden
from macroloom.sources.files import HadoopFolder

# Target Parquet or shuffle bytes per task; about 400,000 landed observations.
BYTES_PER_TASK = 4 * 1024 * 1024
ROWS_PER_TASK = 400_000

# Workloads that need fewer tasks use the session's settings.
_MIN_TASKS = 4
# Above this, task scheduling overhead outweighs the cost of spilling.
_MOST_TASKS = 20_000
# If more files than this are read from a folder, fetch the whole folder's size in one call.
_FILE_SAMPLE_SIZE = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_tasks_for_files(*tables: DataFrame, fan_out: int = 1) -> int | None:
    """Estimate the task count from input file sizes, assuming each row yields ``fan_out`` rows.

    All files are included, since a few backfills among many small appends may hold nearly all
    rows. Does not trigger a Spark job. Returns None for small inputs.
    """
    total_bytes = sum(map(_estimate_file_bytes, tables))
    return _clamp_task_count(
        tables[0].sparkSession, total_bytes * fan_out // BYTES_PER_TASK
    )


def estimate_tasks_for_rows(spark: SparkSession, count: int) -> int | None:
    """Estimate the task count for ``count`` rows, or return None for small inputs."""
    return _clamp_task_count(spark, count // ROWS_PER_TASK)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition large file inputs by key, sized for a downstream aggregation, join or window."""
    tasks = estimate_tasks_for_files(rows)
    return rows.repartition(tasks, *key) if tasks else rows


def override_parallelism(
    spark: SparkSession, tasks: int | None
) -> AbstractContextManager:
    """Temporarily use ``tasks`` shuffle partitions and keep scan and coalesced partitions small."""
    settings = {
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(BYTES_PER_TASK),
        "spark.sql.files.maxPartitionBytes": str(2 * BYTES_PER_TASK),
    }
    return overridden(spark, settings if tasks else {})


def _clamp_task_count(spark: SparkSession, tasks: int) -> int | None:
    if tasks < _MIN_TASKS:
        return None
    return max(min(tasks, _MOST_TASKS), get_shuffle_partitions(spark))


def _estimate_file_bytes(rows: DataFrame) -> int:
    files_by_folder = defaultdict(list)
    for uri in [] if rows.isStreaming else rows.inputFiles():
        path, _, name = unquote(uri).rpartition("/")
        files_by_folder[path].append(name)
    total_bytes = 0
    for path, names in files_by_folder.items():
        folder = HadoopFolder(rows.sparkSession, f"{path}/")
        total_bytes += (
            folder.size()
            if len(names) > _FILE_SAMPLE_SIZE
            else sum(map(folder.size_of, names))
        )
    return total_bytes
