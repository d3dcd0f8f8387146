"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import posixpath

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so a job can fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the entry names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{path}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each file at or under ``path``, by relative path, skipping dot-prefixed entries."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    sizes = {}
    entries = [("", fs.getFileStatus(hadoop_path))]
    for rel_path, status in entries:
        if status.isDirectory():
            children = (
                (child.getPath().getName(), child)
                for child in fs.listStatus(status.getPath())
            )
            entries += [
                (posixpath.join(rel_path, name), child)
                for name, child in children
                if not name.startswith(".")
            ]
        else:
            sizes[rel_path] = status.getLen()
    return sizes


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within a file system. ``target`` must not exist, so nothing is overwritten."""
    require_path_absent(spark, target)
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified form of a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, content: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


class ManagedFolder:
    """A folder created by this application. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        require_path_absent(spark, path)
        self.path = path
        self._system, self._location = _get_fs_and_path(spark, path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
