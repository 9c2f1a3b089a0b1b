"""Shared streaming table components: file sources, deduplication and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reeltally.session import default_settings
from reeltally.sources.change_log import ChangeLog
from reeltally.sources.inputs import nan_to_null
from reeltally.sources.schemas import Table
from reeltally.sources.versions import VersionedFolder

FILES_PER_BATCH = 1_000
BATCH_TIME = "batch_time"

# Without a watermark, state grows with the history, so store it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, regardless of their modification time."""
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return nan_to_null(reader.parquet(input_dir))


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark preserves when a batch is retried."""
    return stream.withColumn(BATCH_TIME, current_timestamp())


def is_new_in_batch(batch_time: Column) -> Column:
    """Return an aggregate testing whether all of a key's timestamps, state included, match this batch."""
    return (F.min(batch_time) == F.max(batch_time)) & (
        F.max(batch_time) == current_timestamp()
    )


def deduplicate_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task. Aggregation combines
    duplicates before the shuffle, and in update mode emits only the keys in the current batch.
    """
    is_new = is_new_in_batch(col(BATCH_TIME)).alias("is_new")
    return (
        with_batch_time(stream)
        .groupBy(*keys)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


def deduplicate_rows(stream: DataFrame) -> DataFrame:
    """Deduplicate whole rows. Unlike :func:`deduplicate_keys`, this can precede an aggregation.

    Spark does not allow chained aggregations in update mode, so Arrow combines duplicates before
    the shuffle instead.
    """

    def deduplicate_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            groups = pyarrow.table(batch).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


class StreamingTable(ABC):
    """A table updated by streams, with its data and checkpoint stored under ``path``.

    Subclasses derive a change stream from their inputs and define how changes are merged. Each
    batch is stored under its batch ID, so replaying it after a restart is idempotent.
    """

    feeds: tuple[Table, ...]
    schema: StructType
    # Summary tables are small enough to be rewritten with every batch. Per-player tables increase
    # this limit and define the scopes within which their rows are merged; see ChangeLog.
    max_parts = 1
    scopes: Sequence[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        folder = VersionedFolder(spark, f"{path}/rows")
        self.stored = ChangeLog(
            folder, self.schema, self.merge, self.max_parts, self.scopes
        )

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream of incremental changes."""

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Convert a batch of changes to ``schema``, using operations unsupported on streams."""
        return batch_df

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Combine stored rows and changes."""

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.stored.read()

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stored.apply(self.prepare(batch_df), batch_id)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and stops, or polls at interval ``every``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self.store_batch)
            .trigger(**trigger)
        )
        # A query copies the session configuration when it starts.
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(*streams).awaitTermination()
        return self.read()


class StreamingTotalsTable(StreamingTable):
    """A streaming table that sums all non-key columns across batches, grouped by ``keys``."""

    keys: Sequence[str]

    def merge(self, df: DataFrame) -> DataFrame:
        measure_cols = [name for name in self.schema.names if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )
