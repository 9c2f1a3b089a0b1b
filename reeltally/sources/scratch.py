"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.session import default_settings
from reeltally.sources.filesystem import OwnedPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Without this, shuffle files from completed steps fill executor disks until garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_OPEN_SCOPES: list[list[OwnedPath]] = []


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only local sessions fall back to a temporary directory, because on a cluster it would not be
    shared between nodes.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a directory that can be deleted after the application ends."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_checkpoint_dir(spark)}/reeltally/{app_id}/{prefix}-{uuid.uuid4().hex}"
    if _OPEN_SCOPES:
        _OPEN_SCOPES[-1].append(OwnedPath(spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch directories that any thread allocated within the block.

    Wrap both the entire job and any use of its result. No other job may run at the same time.
    """
    _OPEN_SCOPES.append([])
    try:
        yield
    finally:
        for scratch_dir in _OPEN_SCOPES.pop():
            scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it survives executor loss.

    Unlike an RDD checkpoint, the Parquet copy supports column pruning and gives the optimizer
    accurate size statistics.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "step"))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager for intermediate tables, which are removed on exit.

    Any derived result needed afterwards must be written or materialized inside the block.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = OwnedPath(spark, new_scratch_path(spark, "work"))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Like `materialize`, but the result is valid only until the block exits."""
        return _write_and_reload(df, f"{self._folder.path}/step-{uuid.uuid4().hex}")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return an output path under ``output_dir``, or a new scratch path if it is not set."""
    return f"{output_dir}/{name}" if output_dir else new_scratch_path(spark, name)
