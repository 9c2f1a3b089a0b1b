"""Benchmark decontamination using a prefix-filtered containment join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document can only contain the window if it contains all of them, so the join prefix is just the
rarest shingle. A candidate match must leave room for the window on both sides, and is then
verified by comparing the window's words with the document's.

Documents are scanned twice, to count shingles and to find prefix tokens, and are never shuffled.
Tasks receive only a size-bounded bitmap filter; the benchmark is joined, so it can be any size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from reeltally.llm.arrays import build_struct_lists
from reeltally.llm.documents import (
    doc_key,
    join_as_struct,
    map_text_batches,
    slice_by_size,
    to_utf8_bytes,
    with_struct_fields,
)
from reeltally.llm.words import LOWER_CASE_UNPUNCTUATED, Windows, TokenizedTexts
from reeltally.sources.scratch import Workspace, materialize

SHINGLE_WORDS = 3

# A filter is capped at 16 MB. A fuller one has more false positives, but no false negatives.
FILTER_BITS_PER_TOKEN = 4096
MAX_FILTER_BITS = 1 << 27

SHINGLES = "length int, width int, shingles array<struct<position: long, token: long, window: string>>"
PROBES = (
    "n_words long, probes array<struct<token: long, position: long, context: string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
) -> DataFrame:
    """Measure each document's text overlap with the ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    For each row, returns ``doc_id``, ``doc_key``, ``n_words``, ``hit_words`` (the positions of the
    words covered by any matching window), ``n_hit``, the sorted ``item_ids`` of those windows, and
    ``contaminated`` (at least one word, and at least ``min_hit_percent`` of all words, matched).

    Null texts have no words, and an item without words has no window. Each document row is
    evaluated independently, regardless of its id. Item ids are deduplicated; an item with a null
    id still matches words but is not listed. Other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    with Workspace(docs.sparkSession) as workspace:
        shingles = workspace.store(_build_item_shingles(benchmark, window_words))
        counts = _count_corpus_tokens(docs, _TokenFilter(shingles))
        windows = workspace.store(_with_prefix_token(shingles, counts, window_words))
        probe = partial(
            _probe_prefix_tokens, prefixes=_TokenFilter(windows), reach=window_words - 1
        )
        keyed_docs = docs.select("doc_id", doc_key().alias("doc_key"), "text")
        doc_probes = workspace.store(
            with_struct_fields(
                keyed_docs, map_text_batches(probe, PROBES, to_utf8_bytes())
            ).drop("text")
        )

        hit_columns = {
            name: coalesce(name, array()) for name in ("hit_words", "item_ids")
        }
        n_hit = size("hit_words").cast("long")
        is_contaminated = (n_hit > 0) & (
            100 * n_hit >= min_hit_percent * col("n_words")
        )
        return materialize(
            doc_probes.join(
                _aggregate_hits(doc_probes, windows, window_words - 1),
                "doc_key",
                "left",
            )
            .select("doc_id", "doc_key", "n_words", *hit_columns)
            .withColumns(hit_columns)
            .withColumns({"n_hit": n_hit, "contaminated": is_contaminated})
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    contaminated_docs = find_contamination(docs, benchmark, **options).filter(
        "contaminated"
    )
    # Materialize the keys so Spark knows their true size and, if small, avoids shuffling the texts.
    return join_as_struct(
        docs, materialize(contaminated_docs.select("doc_key").distinct()), "left_anti"
    )[0]


def _build_item_shingles(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's shingles by position, with the window that starts there, if any."""

    def shingle_texts(texts: list[bytes]) -> tuple:
        words = TokenizedTexts(texts, LOWER_CASE_UNPUNCTUATED)
        lengths = np.minimum(words.counts, window_words)
        widths = np.minimum(lengths, SHINGLE_WORDS)
        item_index, position, token = _merge_windows_by_text(
            _filter_windows(
                windows := words.windows(width), widths[windows.text] == width
            )
            for width in range(1, SHINGLE_WORDS + 1)
        )
        starts = words.offsets[item_index] + position
        ends = words.offsets[item_index + 1]
        window_texts = [
            (
                b" ".join(words.between(start, start + length))
                if start + length <= end
                else None
            )
            for start, length, end in zip(starts, lengths[item_index], ends)
        ]
        fields = {
            "position": position,
            "token": token.view(np.int64),
            "window": _to_string_array(window_texts),
        }
        return lengths, widths, build_struct_lists(item_index, len(texts), **fields)

    items = benchmark.select("item_id", "text").distinct()
    return with_struct_fields(
        items, map_text_batches(shingle_texts, SHINGLES, to_utf8_bytes())
    ).select(
        "item_id",
        xxhash64("text").alias("version"),
        "length",
        "width",
        inline("shingles"),
    )


class _TokenFilter:
    """Single-hash Bloom filter for finding shingles that may be in a table's ``token`` column."""

    def __init__(self, tokens: DataFrame) -> None:
        n_tokens, widths = tokens.agg(count("*"), collect_set("width")).first()
        self.widths = widths or [SHINGLE_WORDS]
        target_bits = max(n_tokens, 1) * FILTER_BITS_PER_TOKEN
        self.n_bits = min(1 << target_bits.bit_length(), MAX_FILTER_BITS)
        bit_index = pmod("token", lit(self.n_bits)).cast("int")
        bitmask = bit_or(
            call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
        )
        sparse_bitmap = tokens.groupBy(shiftright(bit_index, 6)).agg(bitmask).toArrow()
        bits = np.zeros(self.n_bits // 64, "<i8")
        bits[sparse_bitmap.column(0).to_numpy()] = sparse_bitmap.column(1).to_numpy()
        self.bits = bits.view(np.uint8)

    def shingles(self, words: TokenizedTexts) -> Windows:
        return _merge_windows_by_text(
            self._passing(words.windows(width)) for width in self.widths
        )

    def _passing(self, shingles: Windows) -> Windows:
        bit_index = shingles.hash.view(np.int64) & (self.n_bits - 1)
        is_set = (self.bits[bit_index >> 3] >> (bit_index & 7).astype(np.uint8)) & 1
        return _filter_windows(shingles, np.flatnonzero(is_set))


def _count_corpus_tokens(docs: DataFrame, token_filter: _TokenFilter) -> DataFrame:
    """Return the corpus frequency of each token that passes ``token_filter``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for row_slice in slice_by_size([len(text) for text in texts]):
                candidates = token_filter.shingles(
                    TokenizedTexts(texts[row_slice], LOWER_CASE_UNPUNCTUATED)
                )
                tokens, counts = np.unique(
                    candidates.hash.view(np.int64), return_counts=True
                )
                yield pa.record_batch({"token": tokens, "n": counts})

    partial_counts = docs.select(to_utf8_bytes()).mapInArrow(
        count_tokens, "token long, n long"
    )
    return partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))


def _with_prefix_token(
    shingles: DataFrame, counts: DataFrame, window_words: int
) -> DataFrame:
    """Return each window with its rarest shingle and that shingle's ``offset``.

    Windows whose rarest shingle occurs in no document are dropped.
    """
    by_item = Window.partitionBy("item_id", "version").orderBy("position")
    window_frame = by_item.rowsBetween(0, max(window_words - SHINGLE_WORDS, 0))
    rarest = F.min(struct("frequency", "token", "position")).over(window_frame)
    offset = col("rarest.position") - col("position")
    return (
        shingles.join(counts, "token", "left")
        .fillna({"frequency": 0})
        .withColumn("rarest", rarest)
        .filter("window IS NOT NULL AND rarest.frequency > 0")
        .select(
            "item_id",
            "window",
            "length",
            "width",
            "rarest.token",
            offset.alias("offset"),
        )
        .distinct()
    )


def _probe_prefix_tokens(
    texts: list[bytes], prefixes: _TokenFilter, reach: int
) -> tuple:
    """Return each text's word count and candidate prefix tokens, with ``reach`` words per side."""
    words = TokenizedTexts(texts, LOWER_CASE_UNPUNCTUATED)
    text_index, position, token = prefixes.shingles(words)
    starts = words.offsets[text_index] + np.maximum(position - reach, 0)
    ends = words.offsets[text_index] + np.minimum(
        position + reach + 1, words.counts[text_index]
    )
    context = _to_string_array(
        [b" ".join(words.between(start, end)) for start, end in zip(starts, ends)]
    )
    fields = {"token": token.view(np.int64), "position": position, "context": context}
    return words.counts, build_struct_lists(text_index, len(texts), **fields)


def _aggregate_hits(doc_probes: DataFrame, windows: DataFrame, reach: int) -> DataFrame:
    """Return the matched word positions and item ids for each document that contains a window."""
    start = col("position") - col("offset")
    start_in_context = greatest(least("position", lit(reach)) - col("offset"), lit(0))
    words = F.slice(
        split("context", " "), (start_in_context + 1).cast("int"), col("length")
    )
    hit_spans = collect_set(sequence(start, start + col("length") - 1))
    return (
        doc_probes.select("doc_key", "n_words", inline("probes"))
        .join(windows, "token")
        .filter(col("length") <= col("n_words"))
        .filter(start.between(0, col("n_words") - col("length")))
        .filter(array_join(words, " ") == col("window"))
        .groupBy("doc_key")
        .agg(
            sort_array(array_distinct(flatten(hit_spans))).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _filter_windows(windows: Windows, indexer: np.ndarray) -> Windows:
    return Windows(*(column[indexer] for column in windows))


def _merge_windows_by_text(parts: Iterator[Windows]) -> Windows:
    windows = Windows(*map(np.concatenate, zip(*parts)))
    return _filter_windows(windows, np.argsort(windows.text, kind="stable"))


def _to_string_array(values: list[bytes | None]) -> pa.StringArray:
    return pa.array(values, pa.binary()).view(pa.string())
