"""Create a Spark session with the configuration that the jobs expect."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A task aggregates thousands of sketches; by default it falls back to sort-based aggregation
    # after 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Skip the sort when writing to only a few output partitions, such as one per verdict.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A refresh generates more classes than the default codegen cache holds. No session adds its
    # own artifacts, so all sessions, including streaming ones, can share the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("reeltally").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Settings are reference-counted, so contexts may overlap across threads. Each setting is unset
    when the last context using it exits.
    """
    with _SETTINGS_LOCK:
        applied_keys = [
            key
            for key in settings
            if _SETTING_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _SETTING_REF_COUNTS[spark, key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in applied_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)
