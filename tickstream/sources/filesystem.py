"""Directory operations on any Hadoop-compatible file system (HDFS, object store, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, for metadata and small files only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    @property
    def is_local(self) -> bool:
        return self.path.startswith("file:")

    @property
    def is_file(self) -> bool:
        """Whether the path points to a file."""
        return self._files.isFile(self._path_of(self.path))

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path_of(self.path))
        return self

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        hadoop_path = self._path_of(self.path)
        if not self._files.exists(hadoop_path):
            return []
        # Serialize the listing as one "{path,path}" string to fetch it in a single Py4J call.
        statuses = self._files.listStatus(hadoop_path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )[1:-1]
        delimiter = f",{self.path.partition(':')[0]}:/"
        return sorted(
            path.rpartition("/")[2] for path in listing.split(delimiter) if path
        )

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes."""
        return self._files.getContentSummary(
            self._path_of(self.child(name))
        ).getLength()

    def read_note(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._path_of(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file. Fails if it already exists."""
        stream = self._files.create(self._path_of(self.child(name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedFolder(Folder):
    """A directory created by this instance. Only owned directories support moves and deletion."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._files.exists(self._path_of(self.path)):
            raise FileExistsError(self.path)
        self.create()

    def move(self, name: str, target_path: str) -> None:
        """Move an entry to ``target_path``."""
        source_path = self.child(name)
        if not self._files.rename(
            self._path_of(source_path), self._path_of(target_path)
        ):
            raise OSError(f"could not move {source_path} to {target_path}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path_of(self.path), True)
