"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, path = _resolve(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    filesystem, path = _resolve(spark, pattern)
    return bool(filesystem.globStatus(path))


def create_marker(spark: SparkSession, marker_path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    filesystem, path = _resolve(spark, marker_path)
    filesystem.create(path, False).close()


def get_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, path = _resolve(spark, directory)
    return filesystem.getContentSummary(path).getLength()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified, escaped URI."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


class OwnedPath:
    """A path that did not exist when this run claimed it. The library deletes only such paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._filesystem, self._location = _resolve(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        self._filesystem.delete(self._location, True)
