"""Bucketed tables in the session catalog, which let downstream queries avoid a shuffle."""

import hashlib
import json
import re
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from macroloom.options import OptionError, parse_count
from macroloom.sources.output import Output

_METADATA_FILE = "_buckets.json"


class BucketedTable:
    """A catalog view ``name``, backed by Parquet files in the output subdirectory of that name.

    Every write creates a new table in a new directory and only then points the view at it, so an
    interrupted write leaves the previous version in use. The layout is also stored with the files,
    so a session whose catalog lacks the table can still ``read`` it as a bucketed table.
    """

    def __init__(self, output: Output, name: str):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise OptionError(
                f"a table's name must be a plain identifier, not {name!r}"
            )
        self._output = output
        self._spark = output.spark
        self.name = name

    def exists(self) -> bool:
        """Return whether a committed version of the table exists."""
        return self._output.finished_version(self.name, _METADATA_FILE) is not None

    def replace(
        self,
        rows: DataFrame,
        bucket_by: Sequence[str],
        sort_by: Sequence[str],
        buckets: int,
        folder_by: Sequence[str] = (),
    ) -> Self:
        """Overwrite the table with ``rows``, partitioned by the ``folder_by`` columns.

        Each bucket gets one file per partition, or several if adaptive query execution splits a
        skewed bucket, so a hot key is not written by a single task.
        """
        path = self._output.new_version(self.name)
        bucket = pmod(F.hash(*bucket_by), lit(parse_count(buckets, "buckets")))
        rebalanced = rows.withColumn("_bucket", bucket).hint(
            "rebalance", *folder_by, "_bucket"
        )
        writer = (
            rebalanced.drop("_bucket")
            .write.bucketBy(buckets, *bucket_by)
            .sortBy(*sort_by)
        )
        writer.partitionBy(*folder_by).saveAsTable(
            self._table_at(path), "parquet", path=path
        )
        metadata = {
            "columns": self._spark.table(self._table_at(path)).schema.toDDL(),
            "layout": [*map(", ".join, (folder_by, bucket_by, sort_by)), buckets],
        }
        self._output.finish_version(path, _METADATA_FILE, json.dumps(metadata))
        self._point_view_at(self._table_at(path))
        return self

    def read(self) -> DataFrame:
        """Read the latest committed version, registering it in the catalog first if needed."""
        committed_version = self._output.finished_version(self.name, _METADATA_FILE)
        if committed_version is None:
            raise FileNotFoundError(
                f"no table {self.name} has been written to {self._output.path}"
            )
        path, metadata_json = committed_version
        table = self._table_at(path)
        if not self._spark.catalog.tableExists(table):
            self._register(table, path, **json.loads(metadata_json))
            self._point_view_at(table)
        return self._spark.table(table)

    def _register(self, table: str, path: str, columns: str, layout: list) -> None:
        folder_by, bucket_by, sort_by, buckets = layout
        location = re.sub(r"(['\\])", r"\\\1", path)
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet
            {f"PARTITIONED BY ({folder_by})" if folder_by else ""}
            CLUSTERED BY ({bucket_by}) SORTED BY ({sort_by}) INTO {buckets} BUCKETS
            LOCATION '{location}'""")
        if folder_by:
            self._spark.catalog.recoverPartitions(table)

    def _point_view_at(self, table: str) -> None:
        # Replacing a view would briefly drop it, whereas ALTER VIEW is atomic.
        for command in ("CREATE VIEW IF NOT EXISTS", "ALTER VIEW"):
            self._spark.sql(f"{command} {self.name} AS SELECT * FROM {table}")

    def _table_at(self, path: str) -> str:
        return f"{self.name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
