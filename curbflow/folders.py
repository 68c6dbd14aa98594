"""Directory operations on any Hadoop-compatible file system, using Spark's Hadoop client."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory or small file on shared storage. The path need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def file_size(self) -> int | None:
        """Return the size in bytes, or None if the path is not a file."""
        return (
            self._system.getFileStatus(self._location).getLen()
            if self._system.isFile(self._location)
            else None
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively. Use only for scratch directories created by this run."""
        self._system.delete(self._location, True)

    def read_text(self) -> str:
        with closing(self._system.open(self._location)) as file:
            return file.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file. Fails if it already exists."""
        with closing(self._system.create(self._location, False)) as file:
            file.write(bytearray(text.encode()))

    def rename(self, target: "Folder") -> None:
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")
