"""Directory operations using the Hadoop FileSystem API, to support any path Spark can read."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark writes this file last, after all write tasks have committed.
SUCCESS_MARKER = "_SUCCESS"

# Paths generated by this process. Only these are eligible for deletion.
_made: set[str] = set()


class Folder:
    """A directory on any file system accessible to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def is_local(self) -> bool:
        """Whether the directory is on the local file system."""
        return self._fs.getUri().getScheme() == "file"

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, which resolves the same way on every node."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def new_name(self, prefix: str) -> str:
        """Generate a name that is unique across past and concurrent writers to this directory."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._own.add(name)
        _made.add(self / name)
        return name

    def is_own(self, name: str) -> bool:
        """Return whether this instance generated ``name`` with ``new_name``."""
        return name in self._own

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def holds_file(self, name: str) -> bool:
        return self._fs.isFile(self._hadoop_path(self / name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._hadoop_path(self / name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._hadoop_path(self / name))

    def touch(self, name: str) -> None:
        """Create an empty file and its parent directories, unless it already exists."""
        try:
            self._fs.createNewFile(self._hadoop_path(self / name))
        except Py4JJavaError:
            # Another thread may create the file between Hadoop's existence check and create call.
            if not self.holds_file(name):
                raise

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(
            self._hadoop_path(self / name), self._hadoop_path(self / new_name)
        ):
            raise OSError(f"could not move {self / name} to {self / new_name}")
        self._forget(name)

    def discard(self, name: str, and_emptied_folder: bool = False) -> bool:
        """Delete ``name`` if this process generated it or its parent directory with ``new_name``.

        Set ``and_emptied_folder`` to also delete this directory if it is left empty. Use it when
        the directory was created only to contain ``name``.
        """
        if _made.isdisjoint([self / name, self / name.rpartition("/")[0]]):
            return False
        self._fs.delete(self._hadoop_path(self / name), True)
        self._forget(name)
        if and_emptied_folder and not self.glob("*"):
            self._fs.delete(self._hadoop_path(self.path), False)
        return True

    def _forget(self, name: str) -> None:
        self._own.discard(name)
        _made.discard(self / name)
