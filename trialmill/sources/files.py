"""File utilities built on the Hadoop FileSystem API, so they work with any Spark path."""

import uuid

from pyspark.sql import SparkSession

from trialmill.errors import MissingInputError


class ManagedFolder:
    """A folder with a unique random name. This library deletes no other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._system, self._target = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.cancelDeleteOnExit(self._target)
        self._system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)


def join(folder: str, *parts: object) -> str:
    """Join path components onto `folder`, which may be a URI."""
    return "/".join([folder.rstrip("/"), *map(str, parts)])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str, description: str) -> None:
    """Raise `MissingInputError` unless the path exists."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def count_entries(spark: SparkSession, path: str, pattern: str) -> int:
    """Count the folder entries matching a glob pattern. If `path` is a file, match its name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return len(fs.listStatus(hadoop_path, glob_filter)) if fs.exists(hadoop_path) else 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or below the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files at or below the path, including hidden files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path, or None if the path is not on the local file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a marker or a report."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a completed file to its final path, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, destination)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], hadoop_path
    ):
        raise OSError(f"could not rename {source} to {destination}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
