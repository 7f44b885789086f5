"""Distributed listing and reading of mounted folders too large for the driver to index."""

import os
import re
import sys
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, udf
from pyspark.sql.pandas.types import from_arrow_schema

from macroloom.operators.unions import union_all
from macroloom.sources.scratch import materialize_with_metric

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_TASK = 20_000
_DIR_ENTRY_SCHEMA = pa.schema(
    {"uri": pa.string(), "is_folder": pa.bool_(), "modified": pa.int64()}
)
# Match the names that Spark's file readers skip and the characters they escape in file URIs.
_HIDDEN_NAME_PATTERN = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
_URI_ESCAPE_PATTERN = re.compile(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\x9f\s]')


def list_files(spark: SparkSession, folder_uri: str) -> DataFrame:
    """Recursively list files under a ``file:`` URI as ``uri`` and ``modified`` (microseconds).

    Empty and hidden files are skipped, as in Spark's readers. Each directory level is listed by
    one job, and the files are then repartitioned evenly across tasks, regardless of folder.
    """
    parallelism = spark.sparkContext.defaultParallelism
    is_folder = col("is_folder")
    counts = struct(count_if(is_folder), count_if(~is_folder))
    folders = spark.range(1, numPartitions=1).select(lit(folder_uri).alias("uri"))
    files_by_level = []
    folder_count = 1
    file_count = 0
    while folder_count:
        repartitioned = folders.repartition(min(folder_count, parallelism), "uri")
        listing = repartitioned.mapInArrow(
            _list_folders, from_arrow_schema(_DIR_ENTRY_SCHEMA)
        )
        entries, (folder_count, level_file_count) = materialize_with_metric(
            listing, counts
        )
        files_by_level.append(entries.where(~is_folder).drop("is_folder"))
        folders = entries.where(is_folder).select("uri")
        file_count = file_count + level_file_count
    return union_all(files_by_level).repartition(
        max(parallelism, file_count // _FILES_PER_TASK), "uri"
    )


def read_file_content(uri: Column) -> Column:
    """Read a listed file as bytes, opening it only if the query needs this column for its row."""
    return udf(_read_file_bytes, "binary", useArrow=False)(uri)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folders = (uri for batch in batches for uri in batch["uri"].to_pylist())
    entries = (entry for uri in folders for entry in _scan_folder(uri))
    while chunk := list(islice(entries, _FILES_PER_TASK)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_DIR_ENTRY_SCHEMA)


def _scan_folder(folder_uri: str) -> Iterator[tuple[str, bool, int]]:
    with os.scandir(_path(folder_uri)) as entries:
        for entry in entries:
            if _HIDDEN_NAME_PATTERN.fullmatch(entry.name):
                continue
            if entry.is_dir() or (entry.is_file() and entry.stat().st_size):
                escaped_name = _URI_ESCAPE_PATTERN.sub(
                    lambda match: quote(match[0]), entry.name
                )
                modified_millis = entry.stat().st_mtime_ns // 1_000_000
                yield f"{folder_uri}/{escaped_name}", entry.is_dir(), modified_millis * 1000


def _read_file_bytes(uri: str) -> bytes:
    with open(_path(uri), "rb") as file:
        return file.read()


def _path(uri: str) -> str:
    return unquote(urlsplit(uri).path)
