"""Path utilities for any file system that Spark can access."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self.resolve()
        return file_system.isFile(path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).depth()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        file_system, path = self.resolve()
        file_system.create(path, False).close()

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        context = self.spark.sparkContext
        path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path
