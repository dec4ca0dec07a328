"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(location))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._files.makeQualified(hadoop_path).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match the glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._hadoop_path(pattern))
        ]

    def file_sizes(self) -> dict[str, int]:
        """Return each file's size in bytes by relative path, recursively. Includes hidden files that Spark skips."""
        sizes = {}
        file_iterator = self._files.listFiles(self._new_path(self.location), True)
        while file_iterator.hasNext():
            status = file_iterator.next()
            sizes[status.getPath().toString().removeprefix(f"{self.location}/")] = (
                status.getLen()
            )
        return sizes

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._new_path(self.location)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._hadoop_path(f"{name}.{uuid4().hex}.draft")
        target_path = self._hadoop_path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        if not self._files.exists(target_path):
            raise OSError(f"Could not create {self.path(name)}.")
        return False

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))


class ManagedFolder(Folder):
    """A directory with a unique random name. Only this kind of folder supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        super().__init__(spark, f"{parent}/{prefix}{uuid4().hex}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the named entry, or the directory itself if no name is given."""
        self._files.delete(self._hadoop_path(name), True)


class ScratchFolder(ManagedFolder):
    """A temporary directory that is created on entering a `with` block and deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "scratch-")

    def __enter__(self) -> "ScratchFolder":
        self._files.mkdirs(self._new_path(self.location))
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
