"""Extract the main text of web pages using wrapper induction over pages from the same host.

A single shuffle co-locates each host's pages. Large hosts are salted across many tasks, and a task
induces one wrapper per chunk of a few dozen pages. Every page therefore contributes to the wrapper
that extracts it, and memory use is independent of host size.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reeltally.llm.documents import SLICE_BYTES, to_utf8_bytes
from reeltally.llm.html_tree import parse_html
from reeltally.llm.html_wrapper import Wrapper

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"

# A host is split into groups of this many pages, or 1 / MAX_SPLIT_HOSTS of all pages if larger.
# Fewer than MAX_SPLIT_HOSTS hosts are therefore split, which bounds the broadcast table's size.
MIN_PAGES_PER_SPLIT = 128
MAX_SPLIT_HOSTS = 500_000

CHUNK_BYTES = 8 << 20
BATCH_ROWS = 4096


def extract_main_text(pages: DataFrame, pages_per_wrapper: int = 64) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each (page_id, url, html) row.

    Character references are decoded, whitespace is collapsed and blocks are joined by one space.
    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages whose URL is null or has no host are grouped as one host. Duplicate rows and null ids are
    preserved, and duplicate pages count once during induction. Other columns are ignored.
    """
    host = xxhash64(lower(regexp_extract(coalesce("url", lit("")), HOST_PATTERN, 1)))
    pages_with_host = pages.select(
        "page_id", "url", to_utf8_bytes("html").alias("html"), host.alias("host")
    )

    pages_per_split = max(
        MIN_PAGES_PER_SPLIT, math.ceil(pages.count() / MAX_SPLIT_HOSTS)
    )
    skewed_hosts = (
        pages_with_host.groupBy("host")
        .agg(ceil(count("*") / pages_per_split).alias("n_shares"))
        .where("n_shares > 1")
    )
    row_hash = xxhash64("page_id", "url", "html")
    salted_key = xxhash64("host", pmod(row_hash, coalesce("n_shares", lit(1))))
    partitioned_pages = (
        pages_with_host.join(broadcast(skewed_hosts), "host", "left")
        .select("page_id", "url", "html", salted_key.alias("share"))
        .repartition("share")
        .sortWithinPartitions("share", row_hash)
    )

    schema = pages.select("page_id", "url", lit("").alias("text")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        articles = (
            article
            for _, group in groupby(rows, itemgetter("share"))
            for chunk in _chunk_rows(group, "html", pages_per_wrapper, CHUNK_BYTES)
            for article in _extract_chunk(chunk)
        )
        for chunk in _chunk_rows(articles, "text", BATCH_ROWS, SLICE_BYTES):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return partitioned_pages.mapInArrow(extract_partition, schema)


def _extract_chunk(rows: list[dict]) -> Iterator[dict]:
    pages = [parse_html(row["html"].decode(errors="replace")) for row in rows]
    wrapper = Wrapper(pages)
    for row, page in zip(rows, pages):
        yield {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": wrapper.extract(page),
        }


def _chunk_rows(
    rows: Iterable[dict], column: str, target_rows: int, target_size: int
) -> Iterator[list[dict]]:
    """Yield chunks of about ``target_rows`` rows or ``target_size`` total length of ``column``.

    The last chunk includes the remainder, so it is larger than the target rather than smaller.
    """
    buffer: list[dict] = []
    buffer_size = 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[column])
        if len(buffer) >= 2 * target_rows or buffer_size >= 2 * target_size:
            midpoint = math.ceil(len(buffer) / 2)
            yield buffer[:midpoint]
            buffer = buffer[midpoint:]
            buffer_size = sum(len(buffered_row[column]) for buffered_row in buffer)
    if buffer:
        yield buffer
