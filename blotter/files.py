"""Read, write and list small files on any file system available through the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class MetadataDirectory:
    """A directory of metadata files. Table data is read and written by Spark, never through this class."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_type(self._root, name)

    def names(self, pattern: str) -> list[str]:
        """List the names that match a glob pattern, in ascending order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def bytes_under(self, name: str) -> int:
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        target_path = self._child(name)
        temp_path = self._path_type(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(target_path.toString())
