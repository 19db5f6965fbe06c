"""Lightweight metadata operations on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A base path such as ``s3a://bucket/warehouse``. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.location).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._new_path(self.location)).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters escaped."""
        return (
            self._files.makeQualified(self._new_path(self.location)).toUri().toString()
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``accounts/*/part-*``."""
        statuses = self._files.globStatus(self._resolve(pattern)) or []
        paths = (status.getPath().toString().split("/") for status in statuses)
        return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in paths)

    def make(self, name: str) -> None:
        self._files.mkdirs(self._resolve(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        tmp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._resolve(tmp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(tmp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._files.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(
                f"Could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def _resolve(self, name: str):
        return self._new_path(self.path(name))
