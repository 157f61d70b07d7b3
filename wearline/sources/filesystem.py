"""Helpers for marker files and small documents on any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative one against the warehouse directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if not name.startswith(_HIDDEN_PREFIXES):
            yield name


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    return sorted(_iter_visible_names(spark, folder))


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains anything other than hidden metadata."""
    return any(_iter_visible_names(spark, folder))


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each non-hidden file in ``folder`` that matches a glob pattern, keyed by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in statuses
        if status.isFile()
    }
    return {
        name: size
        for name, size in sizes.items()
        if not name.startswith(_HIDDEN_PREFIXES)
    }


def get_dir_size(spark: SparkSession, folder: str) -> int:
    """Return the total size of a directory's contents in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the non-hidden files from ``source`` to ``target``, using one rename per file."""
    make_dirs(spark, target)
    for name in list_names(spark, source):
        fs, hadoop_path = _get_filesystem_and_path(spark, f"{source}/{name}")
        if not fs.rename(
            hadoop_path, _get_filesystem_and_path(spark, f"{target}/{name}")[1]
        ):
            raise OSError(f"Could not move {name} from {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a small file, creating parent directories as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str = "") -> None:
    """Write a small UTF-8 text file using ``write_bytes``."""
    write_bytes(spark, path, content.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class StagingDirectory:
    """A uniquely named staging directory. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"

    def discard(self) -> None:
        """Delete the staging directory and its contents."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
