"""Batch and streaming readers for the landed tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from macroloom.operators.unions import union_all
from macroloom.sources.files import HadoopFolder
from macroloom.sources.payload_files import read_payload_files
from macroloom.sources.schemas import SCHEMAS

PAYLOAD_FOLDER = "api_responses"


@dataclass(frozen=True)
class LandedTables:
    """The tables under ``data_dir``. Each is a Parquet file or directory named ``<name>.parquet``.

    Responses may also, or instead, be stored as raw files in the ``api_responses`` directory,
    following the naming convention in ``macroloom.sources.payload_files``.
    """

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, lambda: self.spark.read, f"{name}.parquet")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream, oldest files first."""
        # By default Spark would skip a late file that is a week older than the newest one.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        # A file stream accepts a single file only as a glob, so wrap the name in braces.
        pattern = f"{{{name}.parquet}}"
        return self._read(
            name, lambda: self.spark.readStream.options(**options), pattern
        )

    def both_logs(self) -> DataFrame:
        """Union both request logs, adding ``source_table`` because ids are only unique per log."""
        log_names = ("request_log", "listing_log")
        return union_all(
            self[name].withColumn("source_table", lit(name)) for name in log_names
        )

    def create_views(self) -> None:
        """Register each table present in ``data_dir`` as a temporary view of the same name."""
        for name in SCHEMAS:
            if self._has(f"{name}.parquet") or self._has_raw_files(name):
                self[name].createOrReplaceTempView(name)

    def _read(self, name: str, reader_factory: Callable, pattern: str) -> DataFrame:
        sources = []
        if self._has_raw_files(name):
            payload_dir = f"{self.data_dir}/{PAYLOAD_FOLDER}"
            sources.append(
                read_payload_files(self.spark, reader_factory(), payload_dir)
            )
        if not sources or self._has(f"{name}.parquet"):
            sources.append(
                reader_factory()
                .schema(SCHEMAS[name])
                .parquet(f"{self.data_dir}/{pattern}")
            )
        return union_all(sources)

    def _has_raw_files(self, name: str) -> bool:
        return name == PAYLOAD_FOLDER and self._has(PAYLOAD_FOLDER)

    def _has(self, entry: str) -> bool:
        return HadoopFolder(self.spark, str(self.data_dir)).has(entry)
