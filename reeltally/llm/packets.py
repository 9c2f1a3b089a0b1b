"""Batch many small records into a few rows for shuffling.

A corpus has about as many word windows as words. As Spark rows they would take many times the
space of the text, so a task packs all its records for one destination into one compressed row.

With millions of destinations, these packets would hold one record each. In that case they are
routed through relays, as in a butterfly network: each task's fan-out is limited to a few thousand,
and each relay receives about as much data as one sender produced. One relay hop handles 100 TB.
"""

import math
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reeltally.llm.arrays import lengths_to_offsets, run_offsets

PACKETS = "destination long, layout long, payload binary"
MAX_FAN_OUT = 4096


class PartitionSizer:
    """Measures the ``text`` column to size partitions so that each fits in a task's memory."""

    def __init__(self, rows: DataFrame) -> None:
        self.n_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
        self._n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def n_parts(self, partition_bytes: int) -> int:
        """Return the partition count for a target size, scaled up to 64x to avoid idle tasks."""
        min_partitions = max(self.n_bytes, 1) / partition_bytes
        return math.ceil(max(min_partitions, min(self._n_tasks, 64 * min_partitions)))


def build_records(layout: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given values for each field."""
    result = np.empty(len(fields[layout.names[0]]), layout)
    for name in layout.names:
        result[name] = fields[name]
    return result


class ShuffleRouter:
    """Routes records from any number of senders to destinations 0 to ``n_destinations - 1``."""

    def __init__(self, n_destinations: int) -> None:
        self.n_destinations = n_destinations
        n_hops = max(1, math.ceil(math.log(n_destinations, MAX_FAN_OUT)))
        fan_out = math.ceil(n_destinations ** (1 / n_hops))
        # Number of destinations that share a packet at each hop.
        self._strides = [fan_out**hops_left for hops_left in reversed(range(n_hops))]

    def send(
        self, rows: np.ndarray, destinations: np.ndarray, sender: int, hop: int = 0
    ) -> pa.Table:
        """Pack records into `PACKETS` rows, preserving their order per call and destination.

        ``sender`` distributes calls across relays and must be stable across task retries.
        """
        stride = self._strides[hop]
        if stride == 1:
            return _pack_records(rows, destinations)
        fields = {name: rows[name] for name in rows.dtype.names}
        routed_rows = build_records(
            _with_destination_field(rows.dtype), destination=destinations, **fields
        )
        relay_offset = zlib.crc32(b"%d" % sender) % stride
        return _pack_records(
            routed_rows, routed_rows["destination"] // stride * stride + relay_offset
        )

    def deliver(self, packets: DataFrame, *layouts: np.dtype) -> GroupedData:
        """Route packets of the given layouts through any relays and group by ``destination``."""
        for hop in range(1, len(self._strides)):
            packets = self._relay(packets, layouts, hop)
        return packets.groupBy("destination")

    def _relay(
        self, packets: DataFrame, layouts: tuple[np.dtype, ...], hop: int
    ) -> DataFrame:
        def forward(incoming: pa.Table) -> pa.Table:
            relay_id = incoming["destination"][0].as_py()
            outgoing = []
            for layout in layouts:
                rows = unpack_records(incoming, _with_destination_field(layout))
                outgoing.append(
                    self.send(
                        rows[list(layout.names)], rows["destination"], relay_id, hop
                    )
                )
            return pa.concat_tables(outgoing)

        return packets.groupBy("destination").applyInArrow(forward, PACKETS)


def unpack_records(packets: pa.Table, layout: np.dtype) -> np.ndarray:
    """Deserialize the records from packets with the given layout, preserving order."""
    matches_layout = pc.equal(packets["layout"], _layout_id(layout))
    payloads = packets["payload"].filter(matches_layout).to_pylist()
    record_counts = [
        zstandard.frame_content_size(payload) // layout.itemsize for payload in payloads
    ]
    result = np.empty(sum(record_counts), layout)
    columns = [(result[name], *layout.fields[name]) for name in layout.names]
    decompress = zstandard.ZstdDecompressor().decompress
    for payload, (start, end) in zip(
        payloads, pairwise(lengths_to_offsets(record_counts).tolist())
    ):
        data = decompress(payload)
        for column, dtype, offset in columns:
            column[start:end] = np.frombuffer(
                data, dtype, end - start, offset * (end - start)
            )
    return result


def _pack_records(rows: np.ndarray, destinations: np.ndarray) -> pa.Table:
    """Serialize records into one packet per destination, in columnar form for best compression."""
    order = np.argsort(destinations, kind="stable")
    destinations = destinations[order]
    offsets = run_offsets(destinations)
    columns = [rows[name][order] for name in rows.dtype.names]
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(b"".join(column[start:end].tobytes() for column in columns))
        for start, end in pairwise(offsets.tolist())
    ]
    return pa.table(
        {
            "destination": destinations[offsets[:-1]].astype(np.int64),
            "layout": np.full(len(payloads), _layout_id(rows.dtype), np.int64),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _with_destination_field(layout: np.dtype) -> np.dtype:
    return np.dtype(
        [*((name, layout[name]) for name in layout.names), ("destination", "u4")]
    )


def _layout_id(layout: np.dtype) -> int:
    return zlib.crc32(" ".join(layout.names).encode())
