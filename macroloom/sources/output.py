"""Output tables stored as plain Parquet folders with atomic commits.

Every write goes to a new numbered folder, ``<table>/<n>-full`` or ``<table>/<n>-changes``, and
is committed only once its ``_table.json`` exists. That file records the schema, the merge rule and
the folders that make up the table. Nothing is overwritten or deleted, so an interrupted job cannot
corrupt a table, readers see a consistent snapshot, and the cost of an upsert is proportional to
the rows it writes. A table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from macroloom.functions.core import named
from macroloom.options import parse_count
from macroloom.sources.files import HadoopFolder
from macroloom.sources.merging import MERGE_RULES_BY_NAME, KeepDistinct, MergeRule
from macroloom.sources.scratch import materialize_for_join, new_scratch_path

# A table or bucket is compacted into one folder once it spans more folders than this.
MAX_CHANGE_FOLDERS = 32
BUCKETS = 16

_METADATA_FILE = "_table.json"
_BUCKET_COLUMN = "key_bucket"

# Maps each bucket subfolder ("" for unbucketed tables) to its write folders, oldest first.
PartitionFolders = dict[str, list[str]]
DataFrameFilter = Callable[[DataFrame], DataFrame]


def _next_folder_number(newest_first: Iterator[str]) -> str:
    """Return the next folder number, zero-padded so that names sort in numeric order."""
    return f"{int(next(newest_first, '0').partition('-')[0]) + 1:09d}"


class Table:
    """A Parquet table at ``path``. The merge rule and layout arguments only affect writes.

    Data is partitioned into subfolders by ``folder_by``. Files are sorted by ``sort_by``, which
    enables data skipping for filters on those columns. With ``bucket_by``, rows are hashed on those
    columns into ``buckets`` buckets, each of which is read and compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: MergeRule | None = None,
        folder_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        buckets: int = BUCKETS,
    ):
        self.spark = spark
        self.path = path
        self._rule = rule or MergeRule()
        self._layout = {
            "folder_by": list(folder_by),
            "sort_by": list(sort_by),
            "bucket_by": list(bucket_by),
            "buckets": parse_count(buckets, "buckets"),
        }
        self._folder = HadoopFolder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._newest() is not None

    def read(self, key_filter: DataFrameFilter | None = None) -> DataFrame:
        """Read the table, applying ``key_filter`` to each folder before merging the folders."""
        state = self._state()
        return self._read(state, state["parts"], key_filter)

    def read_keys(
        self, keys: DataFrame, key_filter: DataFrameFilter | None = None
    ) -> DataFrame:
        """Read the rows for the given ``bucket_by`` keys, scanning only their buckets.

        Rows are filtered with a semi join unless a custom ``key_filter`` is given.
        """
        state = self._state()
        lookup_keys = materialize_for_join(keys.distinct())
        bucket_ids = (
            lookup_keys.select(_bucket_id(state["layout"])).distinct().collect()
        )
        bucket_folders = {
            f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids
        }
        parts = {
            part: names
            for part, names in state["parts"].items()
            if part in bucket_folders
        }
        key_filter = key_filter or (
            lambda rows: rows.join(lookup_keys, keys.columns, "semi")
        )
        return self._read(state, parts, key_filter)

    def last_written(self) -> DataFrame:
        """Return the rows written by the latest upsert or replace."""
        state = self._state()
        return self._read(state, state["brought"])

    def replace(self, rows: DataFrame) -> Self:
        """Replace the table contents with ``rows``."""
        self._write(rows, {})
        return self

    def upsert(self, rows: DataFrame) -> Self:
        """Upsert ``rows`` using the table's merge rule, preserving any existing layout."""
        previous_state = (
            self._state() if self.exists() else {"parts": {}, "layout": self._layout}
        )
        self._layout = previous_state["layout"]
        state = self._write(self._rule.reduce(rows), previous_state["parts"])
        parts = state["parts"]
        parts_to_compact = {
            part: names
            for part, names in parts.items()
            if len(names) > MAX_CHANGE_FOLDERS
        }
        if parts_to_compact:
            self._fold(state, parts_to_compact)
        return self

    def compact(self) -> str:
        """Compact the table into one folder that any Parquet reader can use; return its path."""
        state = self._state()
        if _referenced_folders(state["parts"]) - {self._newest()}:
            self._fold(state, state["parts"])
        return f"{self.path}/{self._newest()}"

    def superseded(self) -> list[str]:
        """List the folders that the table no longer references, for retention cleanup."""
        if (latest_folder := self._newest()) is None:
            return []
        state = self._state()
        referenced = _referenced_folders(state["parts"]) | _referenced_folders(
            state["brought"]
        )
        older_folders = (name for name in self._newest_first() if name < latest_folder)
        return [
            f"{self.path}/{name}" for name in older_folders if name not in referenced
        ]

    def _newest_first(self) -> Iterator[str]:
        return self._folder.last_to_first("[0-9]*-*")

    def _newest(self) -> str | None:
        names = self._newest_first()
        return next(
            (name for name in names if self._folder.has(f"{name}/{_METADATA_FILE}")),
            None,
        )

    def _state(self) -> dict:
        if (latest_folder := self._newest()) is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return json.loads(self._folder.read_text(f"{latest_folder}/{_METADATA_FILE}"))

    def _read(
        self,
        state: dict,
        parts: PartitionFolders,
        key_filter: DataFrameFilter | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        columns = [named(name) for name in schema.names]

        def read_folder(name: str | None) -> DataFrame:
            paths = (
                f"{self.path}/{name}/{part}" for part in parts if name in parts[part]
            )
            rows = self.spark.read.schema(schema).parquet(*paths).select(columns)
            return rows if key_filter is None else key_filter(rows)

        writes = [
            read_folder(name) for name in sorted(_referenced_folders(parts)) or [None]
        ]
        if len(writes) == 1:
            return writes[0]
        return _load_merge_rule(state).combine(writes).select(writes[0].columns)

    def _fold(self, state: dict, parts: PartitionFolders) -> None:
        """Compact the given partitions into one new folder, leaving the others in place."""
        other_parts = {
            part: names for part, names in state["parts"].items() if part not in parts
        }
        stored_table = Table(
            self.spark, self.path, _load_merge_rule(state), **state["layout"]
        )
        stored_table._write(self._read(state, parts), other_parts, state["brought"])

    def _write(
        self,
        rows: DataFrame,
        kept: PartitionFolders,
        brought: PartitionFolders | None = None,
    ) -> dict:
        """Commit a new folder on top of the ``kept`` partitions and return the new table state."""
        name = f"{_next_folder_number(self._newest_first())}-{'changes' if kept else 'full'}"
        output_df = rows
        folder_by = self._layout["folder_by"]
        bucket_by = self._layout["bucket_by"]
        if bucket_by:
            output_df = rows.withColumn(_BUCKET_COLUMN, _bucket_id(self._layout)).hint(
                "rebalance", _BUCKET_COLUMN
            )
            folder_by = [_BUCKET_COLUMN, *folder_by]
        if self._layout["sort_by"]:
            output_df = output_df.sortWithinPartitions(
                *folder_by, *self._layout["sort_by"]
            )
        output_df.write.partitionBy(folder_by).parquet(f"{self.path}/{name}")
        written_parts = (
            list(self._folder.last_to_first(f"{name}/{_BUCKET_COLUMN}=*"))
            if bucket_by
            else [""]
        )
        state = {
            "schema": rows.schema.jsonValue(),
            "rule": type(self._rule).__name__,
            "rule_columns": asdict(self._rule),
            "layout": self._layout,
            "parts": kept
            | {part: [*kept.get(part, []), name] for part in written_parts},
            "brought": (
                dict.fromkeys(written_parts, [name]) if brought is None else brought
            ),
        }
        self._folder.publish_text(f"{name}/{_METADATA_FILE}", json.dumps(state))
        return state


def _bucket_id(layout: dict) -> Column:
    return pmod(xxhash64(*layout["bucket_by"]), lit(layout["buckets"]))


def _referenced_folders(parts: PartitionFolders) -> set[str]:
    return set().union(*parts.values())


def _load_merge_rule(state: dict) -> MergeRule:
    return MERGE_RULES_BY_NAME[state["rule"]](**state["rule_columns"])


class Output:
    """The root folder for a job's tables. Defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = new_scratch_path(spark) if path is None else str(path).rstrip("/")

    def table(self, name: str, rule: MergeRule | None = None, **layout: Any) -> Table:
        """Return the table with the given name; see ``Table`` for the arguments."""
        return Table(self.spark, f"{self.path}/{name}", rule, **layout)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for input rejected from table ``name``."""
        return self.table(f"quarantine/{name}", KeepDistinct())

    def new_version(self, name: str) -> str:
        """Return the next version path for a non-table artifact, such as a trained model."""
        path = f"{self.path}/{name}"
        return f"{path}/{_next_folder_number(HadoopFolder(self.spark, path).last_to_first('[0-9]*'))}"

    def finish_version(self, path: str, file_name: str, description: str) -> None:
        """Commit a folder from ``new_version`` by writing its description file."""
        HadoopFolder(self.spark, path).publish_text(file_name, description)

    def finished_version(self, name: str, file_name: str) -> tuple[str, str] | None:
        """Return the path and description of the latest committed version, if any."""
        folder = HadoopFolder(self.spark, f"{self.path}/{name}")
        for version in folder.last_to_first("[0-9]*"):
            if folder.has(f"{version}/{file_name}"):
                return f"{self.path}/{name}/{version}", folder.read_text(
                    f"{version}/{file_name}"
                )
        return None
