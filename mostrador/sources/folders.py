"""File operations missing from the DataFrame API, for any file system Spark can write to."""

import re

from pyspark.sql import SparkSession


def resolve_path(root: str, path: str) -> str:
    """Resolve ``path`` against ``root``, leaving absolute paths and URIs unchanged."""
    return path if re.match(r"/|[A-Za-z][\w+.-]*:/", path) else f"{root}/{path}"


class SharedPath:
    """A file or folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, as required by executors and the catalog."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matching_files(self) -> list[str]:
        """Expand this path as a glob pattern and return the URIs of the matching files."""
        return [
            entry.getPath().toString()
            for entry in self._files.globStatus(self._path) or []
            if entry.isFile()
        ]

    def names(self, folders_only: bool = False) -> list[str]:
        """List the entry names in this folder. Intended for folders with few entries, such as one per month."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [
            entry.getPath().getName()
            for entry in entries
            if not folders_only or entry.isDirectory()
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, destination: "SharedPath") -> None:
        if not self._files.rename(self._path, destination._path):
            raise OSError(f"could not move {self.uri()} to {destination.uri()}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(data)
        finally:
            stream.close()
