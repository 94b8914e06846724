"""File and folder operations on any Hadoop-compatible file system."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileSystem:
    """Client for the file system at ``location``, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._uri = spark._jvm.java.net.URI
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def describe(self, uri: str) -> tuple[str, int]:
        """Return the decoded path and modification time (epoch milliseconds) for an encoded URI."""
        status = self._fs.getFileStatus(self._path(self._uri(uri)))
        return status.getPath().toString(), status.getModificationTime()

    def glob(self, pattern: str, last: int | None = None) -> list[str]:
        """Return the sorted paths matching ``pattern``, optionally only the ``last`` N."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        start = 0 if last is None else max(len(matches) - last, 0)
        return [
            matches[index].getPath().toString() for index in range(start, len(matches))
        ]

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def write(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        move_error = OSError(f"could not move {source} to {target}")
        try:
            moved = self._fs.rename(self._path(source), self._path(target))
        except Py4JJavaError as error:
            raise move_error from error
        if not moved:
            raise move_error
