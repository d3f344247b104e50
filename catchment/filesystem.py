"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer option that forces a _SUCCESS marker on commit, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether the path is the folder itself or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(f"{qualify_path(spark, folder)}/")


def list_names(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the sorted entry names that start with the prefix, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


class ManagedFolder:
    """A uniquely named scratch folder. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{unique_name('scratch')}"
        self._system, self._location = _resolve_path(spark, self.path)

    def remove_at_exit(self) -> None:
        """Register the folder for deletion on application exit. The folder must already exist."""
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid4().hex}"
