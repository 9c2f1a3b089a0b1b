"""Compute corpus-wide counts of hashed keys and make them available to each shard.

Most shingles and substrings occur only once, and identifying them lets a duplicate search skip
nearly all text. Texts are hash-partitioned into shards. Each shard sends its distinct keys and
local counts to buckets, and each bucket responds with the totals. A key costs one entry per shard
regardless of its frequency, and no positions or document ids are shuffled with it.

Keys are identified by their bucket plus 32 more bits. A total is therefore never too low and is
consistent across shards. Hash collisions inflate it for about one key in a few thousand,
regardless of corpus size.
"""

from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from reeltally.llm.arrays import assign_buckets
from reeltally.llm.packets import (
    PACKETS,
    ShuffleRouter,
    PartitionSizer,
    build_records,
    unpack_records,
)

SHARD_BYTES = 6 << 20

QUESTION = np.dtype([("key", "u4"), ("count", "u4"), ("shard", "u4")])
ANSWER = np.dtype([("total", "u4"), ("bucket", "u4")])


class Shard(Protocol):
    """The parsed rows of one shard. The same rows must always produce the same set of keys."""

    keys: np.ndarray

    def result(self, totals: np.ndarray) -> pa.Table:
        """Return the output rows, given the corpus-wide count of each entry in ``keys``."""


def map_with_counts(
    rows: DataFrame,
    shard_key: Column,
    sizer: PartitionSizer,
    read_shard: Callable[[pa.Table], Shard],
    schema: str,
) -> DataFrame:
    """Partition rows by ``shard_key`` and compute each shard's result from corpus-wide counts."""
    n_partitions = sizer.n_parts(SHARD_BYTES)
    router = ShuffleRouter(n_partitions)

    def request_counts(table: pa.Table) -> pa.Table:
        shard_id = table["shard"][0].as_py()
        keys, counts = np.unique(read_shard(table).keys, return_counts=True)
        requests = build_records(
            QUESTION, key=keys.astype(np.uint32), count=counts, shard=shard_id
        )
        return router.send(requests, assign_buckets(keys, n_partitions), shard_id)

    def aggregate_counts(packets: pa.Table) -> pa.Table:
        bucket_id = packets["destination"][0].as_py()
        requests = unpack_records(packets, QUESTION)
        _, inverse = np.unique(requests["key"], return_inverse=True)
        totals = np.bincount(inverse, requests["count"]).clip(
            max=np.iinfo(np.uint32).max
        )
        responses = build_records(ANSWER, total=totals[inverse], bucket=bucket_id)
        return router.send(responses, requests["shard"], bucket_id)

    def apply_counts(table: pa.Table, packets: pa.Table) -> pa.Table:
        shard = read_shard(table)
        responses = unpack_records(packets, ANSWER)
        # A stable sort by bucket aligns the responses with the sorted keys.
        totals = responses["total"][np.argsort(responses["bucket"], kind="stable")]
        return shard.result(totals[np.unique(shard.keys, return_inverse=True)[1]])

    shards = rows.withColumn(
        "shard", pmod(xxhash64(shard_key), lit(n_partitions))
    ).groupBy("shard")
    requests = router.deliver(shards.applyInArrow(request_counts, PACKETS), QUESTION)
    responses = router.deliver(requests.applyInArrow(aggregate_counts, PACKETS), ANSWER)
    return shards.cogroup(responses).applyInArrow(apply_counts, schema)
