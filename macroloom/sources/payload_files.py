"""Raw API responses saved by a collector, one file per response.

The file name encodes the request metadata as a URL query string over the ``api_responses``
columns, and the parent folder name is the response kind:

    .../observations/response_id=17&series_id=GDP&endpoint=%2Fseries%2Fobservations.json

Only ``response_id`` is required. The status defaults to 200, and the fetch time (UTC) to the file's
modification time. Folders above the kind folder can use any layout, for example one per day.
"""

from collections.abc import Mapping
from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    get,
    lit,
    nvl,
    nvl2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    try_url_decode,
    try_validate_utf8,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from macroloom.functions.clock import MICROS_PER_SECOND, from_epoch_seconds
from macroloom.sources.files import HadoopFolder
from macroloom.sources.mounted import read_file_content, list_files
from macroloom.sources.schemas import SCHEMAS
from macroloom.sources.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def payload_file_name(response: Mapping) -> str:
    """Build the relative file path for an ``api_responses`` row, starting at its kind folder.

    Spark skips empty files, so a response without a body should be saved as whitespace.
    """
    metadata = {
        name: value
        for name, value in response.items()
        if name not in ("kind", "payload")
    }
    params = {name: value for name, value in metadata.items() if value is not None}
    if metadata.get("http_status", 200) is None:
        params["http_status"] = "none"
    return f"{response['kind']}/{urlencode(params)}.json"


def read_payload_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively read ``.json`` files as ``api_responses`` rows, in batch or streaming mode.

    No file is skipped silently. A file with no ID in its name gets a negative ID, a null status and
    its path as ``endpoint``, so the loader for its kind quarantines it. Invalid UTF-8 produces a
    null payload, which is also quarantined.

    Spark's reader keeps the full file listing on the driver. Batch reads of a mounted folder list
    files on executors instead, parse the names once and open only files whose payload is needed.
    """
    uri = HadoopFolder(spark, folder).uri()
    if isinstance(reader, DataFrameReader) and uri.startswith("file:"):
        path = col("uri")
        files = list_files(spark, uri).where(path.endswith(".json"))
        metadata_df = materialize(
            _extract_response_metadata(files, path, col("modified"), path)
        )
        return metadata_df.withColumn(
            "payload", _decode_utf8(read_file_content(path))
        ).drop("uri")
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(folder)
    )
    path = col("_metadata.file_path")
    modified = unix_micros("_metadata.file_modification_time")
    payload = _decode_utf8(col("content")).alias("payload")
    return _extract_response_metadata(
        files.select("content", "_metadata"), path, modified, payload
    )


def _extract_response_metadata(
    files: DataFrame, path: Column, modified_micros: Column, extra_column: Column
) -> DataFrame:
    """Derive response metadata from file path and modification time; append ``extra_column``."""
    # Spark returns the path as a URI, so percent-escapes in the file name are double-encoded.
    encoded_name = regexp_extract(path, r"([^/]*)\.json\z", 1)
    query = url_decode(regexp_replace(encoded_name, r"\+", "%2B"))
    modified = modified_micros.cast("decimal(19)")
    kind = element_at(split(path, "/"), -2)
    schema = StructType.fromDDL(SCHEMAS["api_responses"])
    params = {
        field.name: _extract_path_parameter(field.name).try_cast(field.dataType)
        for field in schema
    }
    del params["payload"]
    has_id = params["response_id"].isNotNull()
    status = nvl2(
        _extract_path_parameter("http_status"), params["http_status"], lit(200)
    )
    columns = params | {
        "response_id": coalesce(
            params["response_id"], xxhash64(path).bitwiseOR(-(2**63))
        ),
        "fetched_at": nvl(
            params["fetched_at"], from_epoch_seconds(modified / MICROS_PER_SECOND)
        ),
        "kind": kind,
        "endpoint": when(has_id, coalesce(params["endpoint"], kind)).otherwise(path),
        "http_status": when(has_id, status),
    }
    files_with_query = files.withColumn("query", query)
    return files_with_query.select(
        *(column.alias(name) for name, column in columns.items()), extra_column
    )


def _decode_utf8(content: Column) -> Column:
    return try_validate_utf8(content.cast("string"))


def _extract_path_parameter(name: str) -> Column:
    matches = regexp_extract_all("query", lit(rf"(?:\A|&){name}=([^&]*)"))
    return try_url_decode(get(matches, 0))
