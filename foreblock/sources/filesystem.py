"""File system operations that DataFrame readers and writers don't provide."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    path: str
    size: int
    modified: int


class Location:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: object) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def folder_names(self) -> list[str]:
        """Return the sorted names of immediate subdirectories, excluding hidden ones."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path)
            if status.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count_entries(self) -> int:
        """Count this directory's entries without fetching their names."""
        return len(self._fs.listStatus(self._path)) if self.exists() else 0

    def data_files(self) -> list[DataFile]:
        """Recursively list the files at or below this path that Spark would read."""
        files, pending_paths = [], [self._path]
        while pending_paths:
            for status in self._fs.listStatus(pending_paths.pop()):
                path = status.getPath()
                if path.getName().startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    pending_paths.append(path)
                else:
                    files.append(
                        DataFile(
                            path.toString(),
                            status.getLen(),
                            status.getModificationTime(),
                        )
                    )
        return sorted(files)

    def touch(self) -> None:
        """Create an empty file. Creation is atomic, so the file can serve as a completion marker."""
        self._fs.create(self._path, True).close()

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create this directory and register it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self.create_folder()
        self._fs.deleteOnExit(self._path)
