"""A merge-on-read table whose write cost is proportional to the batch size.

Overwriting the affected partitions would be too expensive, because each day's late-arriving rows
span weeks of dates. Each batch is written as a delta instead. Accumulated deltas are compacted
together, and merged into the base only once they reach a significant fraction of its size, so a
row is rewritten a logarithmic number of times. Reads merge only the base rows affected by deltas.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from reeltally.sources import filesystem
from reeltally.sources.scratch import empty_dataframe
from reeltally.sources.versions import Version, VersionedFolder

# Compact a version only once the later versions total at least this fraction of its size.
FOLD_SHARE = 0.5
# Maximum number of changed keys to broadcast, as 8-byte hashes.
MAX_TOUCHED_KEYS = 4_000_000


@dataclass(frozen=True)
class ChangeLog:
    """A table stored as a base version plus deltas.

    ``merge`` reduces rows of ``schema`` to their current state. It must be associative, like a sum.

    ``scopes`` lists candidate merge keys, from finest to coarsest. Rows can affect each other only
    if they match on those columns.
    """

    folder: VersionedFolder
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int
    scopes: Sequence[Sequence[str]] = ()

    def apply(self, changes: DataFrame, number: int) -> None:
        """Write batch ``number``. Reapplying the same batch is idempotent."""
        prior_versions = self.folder.live(before=number)
        to_compact = (
            self._worth_folding(prior_versions)
            if len(prior_versions) >= self.max_parts
            else []
        )
        since = to_compact[0].since if to_compact else None
        with self.folder.publish(to_compact != prior_versions, number, since) as path:
            self._merged(self._scan(to_compact).unionByName(changes)).write.parquet(
                path
            )

    def read(self) -> DataFrame:
        """Return the current rows, avoiding a shuffle of unaffected base rows where possible."""
        versions = self.folder.live()
        base = self._scan(versions[:1])
        deltas = self._scan(versions[1:])
        if len(versions) <= 1:
            return base
        for key_cols in self.scopes:
            changed_keys = deltas.select(
                xxhash64(*key_cols).alias("touched")
            ).distinct()
            if changed_keys.count() <= MAX_TOUCHED_KEYS:
                unaffected, affected = (
                    base.join(
                        broadcast(changed_keys),
                        xxhash64(*key_cols) == col("touched"),
                        how,
                    )
                    for how in ("left_anti", "left_semi")
                )
                return unaffected.union(self._merged(affected.union(deltas)))
        return self._merged(base.union(deltas))

    def unmerged(self) -> DataFrame:
        """Return the raw base and delta rows, for queries that do not need the merge."""
        return self._scan(self.folder.live())

    def compact(self) -> None:
        """Merge all deltas into the base, so that reads are plain scans until the next batch."""
        versions = self.folder.live()
        if len(versions) > 1:
            with self.folder.publish(number=versions[-1].number) as path:
                self.read().write.parquet(path)

    def _worth_folding(self, versions: list[Version]) -> list[Version]:
        """Select the trailing versions to compact.

        Starts at the oldest version whose successors total at least ``FOLD_SHARE`` of its size,
        or at the latest version if none qualifies.
        """
        sizes = [
            filesystem.get_size_bytes(self.folder.spark, version.path)
            for version in versions
        ]
        eligible_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= FOLD_SHARE * size
        )
        return versions[next(eligible_indices, -1) :]

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self.merge(rows).select(
            *(col(c.name).cast(c.dataType) for c in self.schema)
        )

    def _scan(self, versions: list[Version]) -> DataFrame:
        spark = self.folder.spark
        if not versions:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )
