"""Submit independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""

import logging
import threading
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")
TableBuilder = Callable[[], Mapping[str, DataFrame]]


def once(job: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize a job across threads: the first caller runs it while others wait for the result."""
    lock, cached_job = threading.Lock(), cache(job)

    def get_result() -> Result:
        with lock:
            return cached_job()

    return get_result


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run all jobs under the caller's job group and return their results in order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def build_and_store(
    spark: SparkSession,
    builders: Iterable[TableBuilder],
    store: Callable[[str, DataFrame], Result],
) -> dict[str, Result]:
    """Store each builder's tables as soon as it finishes, and return the results by table name."""

    def run_builder(builder: TableBuilder) -> dict[str, Result]:
        start_time = time.monotonic()
        tables = builder()
        outputs = run_concurrently(
            spark, [partial(store, *table) for table in tables.items()]
        )
        log.info(
            "built %s in %.1f s", " and ".join(tables), time.monotonic() - start_time
        )
        return dict(zip(tables, outputs))

    results = run_concurrently(
        spark, [partial(run_builder, builder) for builder in builders]
    )
    return {name: output for result in results for name, output in result.items()}
