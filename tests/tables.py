"""Helpers for writing small input tables in tests. Columns omitted from a row default to null."""

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroloom.functions.periods import OPEN_END
from macroloom.sources.schemas import SCHEMAS

NOON = datetime(2025, 6, 1, 12)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so reading it requires no Python worker."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        make_arrow_table(schema, (dict(zip(columns, row)) for row in rows)), schema
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        # Spark ignores underscore-prefixed files, so a running stream never reads a partial file.
        temp_path = table_dir / "_draft"
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), temp_path)
        temp_path.rename(table_dir / f"part-{part_number}.parquet")
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def make_version(
    row_id: int,
    series_id: str,
    obs_date: str,
    value,
    start: str,
    end: str | None = None,
):
    """Build an ``observations`` row."""
    return {
        "row_id": row_id,
        "series_id": series_id,
        "obs_date": day(obs_date),
        "value": None if value is None else str(value),
        "realtime_start": day(start),
        "realtime_end": day(end) if end else OPEN_END,
        "fetched_at": NOON,
    }


def listed(series_id: str, frequency_short: str | None = "M", **fields):
    """Build a ``series_catalog`` row."""
    required_defaults = dict.fromkeys(
        ("title", "frequency", "units", "seasonal_adjustment"), "-"
    )
    series_fields = {"series_id": series_id, "frequency_short": frequency_short}
    return (
        required_defaults
        | {"last_updated": "2024-01-01T00:00:00Z"}
        | series_fields
        | fields
    )


def make_response(response_id: int, kind: str, payload, **fields):
    """Build an ``api_responses`` row, JSON-encoding ``payload`` unless it is a string or None."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    defaults = {"fetched_at": NOON, "endpoint": f"/{kind}", "http_status": 200}
    return (
        defaults | {"response_id": response_id, "kind": kind, "payload": text} | fields
    )


def make_call(request_id: int, endpoint: str, params, **fields):
    """Build a ``request_log`` row, JSON-encoding ``params`` unless it is a string or None."""
    text = params if params is None or isinstance(params, str) else json.dumps(params)
    defaults = {"requested_at": NOON, "client_id": 1, "service": "main"}
    return (
        defaults
        | {"request_id": request_id, "endpoint": endpoint, "params": text}
        | fields
    )
