"""Directory listings and small marker files on any file system that Spark can read."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

_SPARK_METADATA_PATTERNS = ("_SUCCESS", "_temporary", ".spark-staging-*", ".*.crc")


class Location:
    """A file or directory identified by a path or a URI such as ``hdfs://`` or ``s3a://``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._jvm = spark._jvm
        self._path = self._hadoop("Path")(uri)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified URI, so the catalog resolves it to the same location."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._path)

    def count(self, *patterns: str) -> int:
        """Count the directory entries that match any of the glob patterns."""
        if not self.exists():
            return 0
        glob_filter = self._hadoop("GlobFilter")("{" + ",".join(patterns) + "}")
        return len(self._file_system.listStatus(self._path, glob_filter))

    def require_only_output(self, *patterns: str) -> None:
        """Raise if overwriting this location would delete anything other than Spark output."""
        allowed_patterns = (*patterns, *_SPARK_METADATA_PATTERNS)
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        if entries and (
            self._is_file() or len(entries) > self.count(*allowed_patterns)
        ):
            raise FileExistsError(
                f"{self.uri} holds files that are not an earlier output."
            )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small binary file."""
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(bytearray(content))

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _is_file(self) -> bool:
        return self._file_system.getFileStatus(self._path).isFile()


class NewFolder(Location):
    """A newly created, uniquely named directory. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.suffix = uuid.uuid4().hex[:12]
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{self.suffix}")
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._file_system.deleteOnExit(self._path)
