"""Directory operations for tables, on any file system that Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The absolute path, including its URI scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list for a missing directory."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName() for child in self._files.listStatus(self._root)
        )

    def create_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it exists. Readers never see a partial write."""
        self._files.create(self._to_path(self._root, name), False).close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it exists."""
        stream = self._files.create(self._to_path(self._root, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
