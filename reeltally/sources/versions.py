"""Replace outputs atomically using versioned directories.

Parquet and text directories are not transactional, so a failed in-place overwrite loses data.
Each write goes to a new subdirectory and becomes visible only once its commit marker exists::

    <path>/0000000002-full-1f0c.../     full snapshot at version 2
    <path>/0000000003-patch-9be4.../    incremental changes to that snapshot
    <path>/0000000009-patch3-77d1.../   versions 3 to 9, compacted into one patch
    <path>/_published/<directory name>  one empty marker per committed directory

The current and previous states are always retained, so an active reader survives one replacement.
Older versions are removed by the run that wrote them; those from earlier runs are only listed.
Concurrent writers to the same path are not supported.
"""

import logging
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources import filesystem

log = logging.getLogger(__name__)

MARKER_DIR = "_published"
FULL = "full"
PATCH = "patch"

# Version directories published by this run and their commit markers, keyed by output path.
_WRITTEN_PATHS: dict[str, dict[str, list[filesystem.OwnedPath]]] = defaultdict(dict)


@dataclass(frozen=True)
class Version:
    """A directory covering versions ``since`` through ``number``."""

    number: int
    since: int
    is_patch: bool
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def live(self, before: int | None = None) -> list[Version]:
        """Return the latest full version and its subsequent patches, oldest first.

        Versions published under the same number, such as by a micro-batch retry, are deduplicated.
        """
        chain = []
        upper_bound = math.inf if before is None else before
        for version in sorted(
            self._published(), key=lambda v: (-v.number, v.is_patch, v.since)
        ):
            if version.number < upper_bound:
                chain.append(version)
                upper_bound = version.since
        return chain[::-1]

    def exists(self) -> bool:
        return bool(self._published())

    def current(self) -> str:
        """Return the latest version's directory, for outputs that are always fully replaced."""
        versions = self.live()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return versions[-1].path

    @contextmanager
    def publish(
        self, patch: bool = False, number: int | None = None, since: int | None = None
    ) -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without an error.

        A patch with ``since`` supersedes the patches from that version onward.
        """
        if number is None:
            number = (
                max((version.number for version in self._published()), default=0) + 1
            )
        kind = f"{PATCH}{'' if since is None else since}" if patch else FULL
        name = f"{number:010d}-{kind}-{uuid.uuid4().hex}"
        version_dir = filesystem.OwnedPath(self.spark, f"{self.path}/{name}")
        marker = filesystem.OwnedPath(self.spark, f"{self.path}/{MARKER_DIR}/{name}")
        yield version_dir.path
        filesystem.create_marker(self.spark, marker.path)
        log.info("published %s", version_dir.path)
        self._expire()
        _WRITTEN_PATHS[self.path][version_dir.path] = [marker, version_dir]

    def superseded(self) -> list[str]:
        """List directories of superseded versions and aborted writes for a retention job to delete.

        The state before the latest version is excluded, because a restarted stream depends on it.
        """
        live_versions = self.live()
        if not live_versions:
            return []
        latest_number = live_versions[-1].number
        retained_paths = {
            version.path for version in live_versions + self.live(before=latest_number)
        }
        names = filesystem.list_names(self.spark, self.path)
        versions = [self._parse(name) for name in names if name[0].isdigit()]
        return [
            v.path
            for v in versions
            if v.number < latest_number and v.path not in retained_paths
        ]

    def _expire(self) -> None:
        """Remove this run's superseded versions, deleting each marker before its directory."""
        if written_paths := _WRITTEN_PATHS[self.path]:
            for version_dir in self.superseded():
                for owned_path in written_paths.pop(version_dir, ()):
                    owned_path.remove()

    def _published(self) -> list[Version]:
        names = filesystem.list_names(self.spark, f"{self.path}/{MARKER_DIR}")
        return [self._parse(name) for name in names if name[0].isdigit()]

    def _parse(self, name: str) -> Version:
        number, kind, _ = name.split("-")
        since = 0 if kind == FULL else int(kind.removeprefix(PATCH) or number)
        return Version(int(number), since, kind != FULL, f"{self.path}/{name}")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Publish ``rows`` as a new full version of a Parquet table and return the stored rows."""
    spark = rows.sparkSession
    with VersionedFolder(spark, path).publish() as version_dir:
        rows.write.parquet(version_dir)
    return spark.read.schema(rows.schema).parquet(version_dir)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`replace_table`."""
    return spark.read.parquet(VersionedFolder(spark, path).current())


def update_table(
    spark: SparkSession, path: str, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform a table and publish the result. A failure leaves the table unchanged."""
    return replace_table(transform_fn(read_current(spark, path)), path)
