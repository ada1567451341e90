"""Directory utilities for Hadoop-compatible file systems."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A thin Hadoop FileSystem wrapper for operations that Spark's readers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self, subdir: str | None = None) -> list[str]:
        """List sorted entry names in this directory or ``subdir``; empty if it does not exist."""
        directory = self._child(subdir) if subdir else self._root
        if not self._files.exists(directory):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(directory)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = self._child(f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not write {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class TemporaryFolder(HadoopFolder):
    """A temporary directory under ``parent``, deleted by ``remove()`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/trendloom-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
