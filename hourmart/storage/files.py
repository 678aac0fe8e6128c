"""Small-file I/O on any Hadoop-compatible file system (local, HDFS, object store)."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_pattern(path: str) -> str:
    """Escape glob characters so that Spark's readers match `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder accessed using the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the folder's fully qualified, session-independent URI."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's children, excluding hidden ones."""
        return [child.getPath().getName() for child in self._children()]

    def file_sizes(self) -> list[int]:
        return [child.getLen() for child in self._children()]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self.path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites."""
        temp_path = self._hadoop_path(self.path, f"_draft-{uuid4().hex}")
        target_path = self._hadoop_path(self.path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _children(self):
        return (
            self._fs.globStatus(self._hadoop_path(escape_pattern(self.path), "[^._]*"))
            or []
        )
