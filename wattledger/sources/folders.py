"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a local path or any Hadoop URI, as in Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def touch(self) -> None:
        """Create a marker file. It is empty, so it cannot be partially written."""
        file_system, path = self.resolve()
        file_system.createNewFile(path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location for every reader."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def resolve(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        spark_context = self.spark.sparkContext
        path = spark_context._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(spark_context._jsc.hadoopConfiguration()), path
