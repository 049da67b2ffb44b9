"""Basic file operations for any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. All names are paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str = "") -> str:
        return f"{self.root}/{name}" if name else self.root

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self.exists(name) and self._fs.getFileStatus(self._locate(name)).isFile()

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._locate(name))

    def children(self, name: str = "") -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final path, which must not already exist."""
        if self.exists(name):
            raise FileExistsError(f"{self.path(name)} was written by another run")
        if not self._fs.rename(self._locate(temp_name), self._locate(name)):
            raise OSError(f"could not publish {self.path(name)}")

    def remove(self, name: str = "") -> None:
        """Recursively delete a file or directory that the caller wrote in this run."""
        self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
