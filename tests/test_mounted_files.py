"""Test that listing and reading raw files on executors matches Spark's built-in reader."""

from unittest.mock import Mock

from macroloom.sources.payload_files import read_payload_files
from tests.tables import collect_sorted_rows

# Synthetic files with deliberate edge cases in their names and contents.
FILES = {
    "observations/response_id=1&series_id=A+B%2B&endpoint=%2Fseries.json": b"{}",
    "day 1/deep/tags/response_id=2&http_status=none.json": b"\xff\xfe",
    "_day=2/tags/no id é #%[1]{x}?~.json": b"[]",
    "tags/response_id=3.json": b"",
    "tags/response_id=4.txt": b"{}",
    "tags/.response_id=5.json": b"{}",
    "_drafts/tags/response_id=6.json": b"{}",
}


def test_executor_read_matches_spark_reader_without_driver_file_index(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    for name, content in FILES.items():
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_bytes(content)
    executor_df = read_payload_files(spark, spark.read, str(raw_dir))
    indexed_df = read_payload_files(spark, Mock(wraps=spark.read), str(raw_dir))
    assert indexed_df.inputFiles() and not executor_df.inputFiles()
    assert collect_sorted_rows(executor_df) == collect_sorted_rows(indexed_df)
    assert executor_df.dtypes == indexed_df.dtypes and executor_df.count() == 3


def test_empty_directory_returns_no_responses(spark, tmp_path):
    assert (
        collect_sorted_rows(read_payload_files(spark, spark.read, str(tmp_path))) == []
    )
