"""File system operations not provided by Spark's reader and writer APIs."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._text

    @property
    def uri(self) -> str:
        """The fully qualified URI, normalized so that equivalent paths compare equal."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def modified(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def touch(self) -> None:
        self._files.createNewFile(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"cannot move {self} onto {target}")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")
