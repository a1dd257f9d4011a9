"""Small-file and folder operations on any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def normalize_path(uri: str) -> str:
    """Decode and normalize a percent-encoded file URI, which Spark reports in several forms."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return sorted paths matching ``pattern``; meant for folders and logs, not data files."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or folder to ``path``, which must not already exist."""
        if self.exists(path) or not self._fs.rename(
            self._path(staging_path), self._path(path)
        ):
            raise FileExistsError(f"cannot publish {path}")

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file via a staging file, so that readers never see a partial write."""
        folder, _, name = path.rpartition("/")
        staging_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)


class ScratchFolder(FileSystem):
    """A unique temporary folder in ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._own = self._path(self.path)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def remove(self) -> None:
        self._fs.delete(self._own, True)
        self._fs.cancelDeleteOnExit(self._own)
