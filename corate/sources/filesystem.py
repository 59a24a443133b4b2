"""File operations not covered by the DataFrame API. They work on any Hadoop-compatible URI."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = frozenset("\\*?[]{}")


def _resolve_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join_uri(uri: str, *segments: object) -> str:
    """Append path segments to a URI."""
    return "/".join([uri.rstrip("/"), *map(str, segments)])


def escape_glob(uri: str) -> str:
    """Escape glob metacharacters so that the URI is matched literally."""
    return "".join(
        "\\" + character if character in _GLOB_CHARACTERS else character
        for character in uri
    )


def exists(spark: SparkSession, uri: str) -> bool:
    filesystem, path = _resolve_path(spark, uri)
    return filesystem.exists(path)


def size(spark: SparkSession, encoded_uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI from ``inputFiles``."""
    filesystem, path = _resolve_path(spark, unquote(encoded_uri))
    return filesystem.getFileStatus(path).getLen()


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified, percent-encoded form of a URI or plain path."""
    filesystem, path = _resolve_path(spark, uri)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, uri: str) -> None:
    filesystem, path = _resolve_path(spark, uri)
    filesystem.mkdirs(path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    filesystem, path = _resolve_path(spark, join_uri(escape_glob(folder), pattern))
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def read_text(spark: SparkSession, uri: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, path = _resolve_path(spark, uri)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, uri: str, text: str = "") -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    filesystem, path = _resolve_path(spark, uri)
    stream = filesystem.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class OwnedFolder:
    """A new, uniquely named folder owned by this process. These are the only folders the process may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.uri = join_uri(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._filesystem, self._path = _resolve_path(spark, self.uri)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)

    def remove_at_exit(self) -> None:
        # Hadoop ignores deleteOnExit for a path that doesn't exist yet.
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)
