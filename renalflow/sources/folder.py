"""File operations on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper that addresses entries relative to a root folder.

    It only deletes entries that this instance reserved with `claim` before they existed, so data
    created by a caller or an earlier run is never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._claimed: set[str] = set()
        self.root = self._fs.makeQualified(root).toString()

    def path(self, entry: str) -> str:
        return f"{self.root}/{entry}"

    def exists(self, entry: str) -> bool:
        return self._fs.exists(self._at(entry))

    def glob(self, pattern: str) -> list[str]:
        """Return the entries matching `pattern`, sorted."""
        return [
            _get_relative_path(status, pattern)
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last matching entry without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._at(pattern))
        return _get_relative_path(statuses[-1], pattern) if statuses else None

    def claim(self, entry: str) -> str:
        """Reserve an entry that does not exist yet, and return its full path."""
        if self.exists(entry):
            raise FileExistsError(self.path(entry))
        self._claimed.add(entry)
        return self.path(entry)

    def claimed(self) -> list[str]:
        return sorted(self._claimed)

    def discard(self, entry: str) -> None:
        """Remove a claimed entry."""
        self._claimed.remove(entry)
        self._fs.delete(self._at(entry), True)

    def publish(self, entry: str, destination: str) -> None:
        """Rename a completed entry to `destination`, which must not already exist."""
        target = self._at(destination)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(entry), target):
            raise FileExistsError(f"could not publish {self.path(destination)}")

    def read_text(self, entry: str) -> str:
        stream = self._fs.open(self._at(entry))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, entry: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_file), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_file, entry)

    def _at(self, entry: str):
        return self._hadoop_path(self.path(entry))


def _get_relative_path(status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
