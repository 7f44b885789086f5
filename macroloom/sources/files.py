"""File operations for output tables on any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the directory's fully qualified URI, as it appears in Spark's file paths."""
        qualified_path = self._files.makeQualified(self._root).toString()
        return self._path_type(qualified_path).toUri().toString()

    def last_to_first(self, pattern: str) -> Iterator[str]:
        """Lazily iterate over the names matching a glob pattern, in descending order."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._entry(name))

    def size(self) -> int:
        """Return the directory's total size in bytes, including subdirectories."""
        return self._files.getContentSummary(self._root).getLength()

    def size_of(self, name: str) -> int:
        """Return a file's size in bytes."""
        return self._files.getFileStatus(self._entry(name)).getLen()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = self._entry(f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise OSError(f"could not publish {name} in {self._root}")

    def _entry(self, name: str):
        return self._path_type(self._root, name)
