"""Directory operations on any Hadoop-compatible file system.

PySpark has no file system API, so this is the only module that calls the JVM directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_WRITE_BYTES = 1 << 22


class Folder:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        """Return the child path ``name`` under this directory."""
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def partition(self, column: str, value: str) -> Folder:
        """Return the partition directory that Spark uses for ``column=value``."""
        catalog_utils = _get_jvm_class(
            self._spark, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
        )
        return self.child(catalog_utils.getPartitionPathString(column, value))

    def takes_files(self) -> bool:
        """Return whether the path is a writable directory, trying to create it if missing."""
        action = _get_jvm_class(
            self._spark, "org.apache.hadoop.fs.permission.FsAction"
        ).WRITE_EXECUTE
        try:
            self.create()
            self._files.access(self._path, action)
            return not self.is_file()
        except Py4JJavaError:
            return False

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self.exists():
            self._files.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create a directory that is deleted on application exit. The path must not exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._path)

    def write_file(self, content: bytes) -> None:
        """Write ``content`` to a new file. The path must not exist."""
        stream = self._files.create(self._path, False)
        try:
            for offset in range(0, len(content), _WRITE_BYTES):
                stream.write(content[offset : offset + _WRITE_BYTES])
        finally:
            stream.close()

    def read_file(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def find(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob pattern."""
        matches = self._files.globStatus(self.child(pattern)._path)
        if not matches:
            return []
        # Join the paths in the JVM to avoid one Py4J round trip per path.
        paths = _get_jvm_class(self._spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        joined_paths = (
            _get_jvm_class(self._spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return joined_paths.split("\n")

    def values(self, name: str) -> list[str]:
        """Return the values parsed from child paths of the form ``name=value``."""
        return [path.rpartition("=")[2] for path in self.find(f"{name}=*")]

    def settled_number(self, name: str, default_factory: Callable[[], int]) -> int:
        """Return the integer stored as ``name``, persisting ``default_factory()`` on first use."""
        if not self.values(name):
            self.child(f"{name}={default_factory()}").create()
        return int(self.values(name)[0])

    def move_to(self, target: Folder) -> None:
        """Move the directory to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _remove(self) -> None:
        self._files.delete(self._path, True)


class RunFolderTracker:
    """Cleans up directories during a long run. Only deletes those that this run created."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()
        self._versions: dict[str, list[str]] = {}

    def add(self, path: str) -> None:
        """Track a newly created directory."""
        self._made.add(path)

    def add_version(self, name: str, path: str) -> None:
        """Track a new version. Keep the previous one for retries and readers; delete older ones."""
        self.add(path)
        versions = [*self._versions.get(name, ()), path]
        self.clear(versions[:-2])
        self._versions[name] = versions[-2:]

    def clear(self, paths: Iterable[str]) -> None:
        """Delete the given paths, ignoring any that are not tracked."""
        for path in self._made.intersection(paths):
            Folder(self._spark, path)._remove()
            self._made.remove(path)


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
