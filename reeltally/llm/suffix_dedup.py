"""Substring deduplication using longest previous factor (LPF) arrays, keeping first occurrences.

A byte is removed if it lies in a window whose LPF is at least the window length. A corpus-wide
suffix array would not fit on one machine, so the work is partitioned as follows:

1. Select an anchor (minimizer) for each window: its substring with the smallest hash. Identical
   windows select the same anchor at the same offset. Consecutive windows that share an anchor are
   shuffled as a single record, called a piece.
2. Drop pieces whose anchor occurs only once in the corpus. This filters out most of them.
3. Group the remaining pieces by anchor, align them on it, and compute LPFs from each group's suffix
   arrays. Matching compares the actual bytes; hashes are only used for partitioning.
4. Salt skewed anchors into several groups. The first occurrences within each salted group are then
   compared in a second pass, where each window is its own anchor.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from reeltally.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIER_1,
    assign_buckets,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    build_struct_lists,
)
from reeltally.llm.corpus_counts import map_with_counts
from reeltally.llm.documents import (
    doc_key,
    join_as_struct,
    map_text_batches,
    to_utf8_bytes,
    with_struct_fields,
)
from reeltally.llm.packets import (
    PACKETS,
    ShuffleRouter,
    PartitionSizer,
    build_records,
    unpack_records,
)
from reeltally.llm.suffix_order import longest_previous_factors
from reeltally.sources.scratch import Workspace, materialize

# Maximum windows per segment of a long document. Each segment goes to a single shard.
SEGMENT_WINDOWS = 1 << 18
# Maximum windows per piece, and minimum anchor length.
PIECE_WINDOWS = 64
MIN_ANCHOR_BYTES = 16
# Bytes of input text per sort block, in the worst case where all of it is duplicated.
BLOCK_BYTES = 4 << 20
# Batch sizes for processing windows and pieces.
CHUNK_WINDOWS = 1 << 15
CHUNK_PIECES = 1 << 17

SPAN = np.dtype([("rank", "i8"), ("tag", "i8"), ("start", "i4"), ("end", "i4")])
# A duplicate span if text is null, otherwise a candidate for the second pass.
FINDINGS = "rank long, tag long, start int, end int, text binary"
RESULT = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    whole_characters: bool = False,
    crowd: int = 4096,
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes.

    A UTF-8 byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs earlier,
    either in the same document or in one with a smaller id. Duplicates may overlap, never cross
    document boundaries and are detected on the original input. With ``whole_characters``, spans
    are expanded to character boundaries so that ``kept`` is valid UTF-8. Anchors with more than
    ``crowd`` occurrences are salted to reduce skew, which does not affect the result.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    if min_bytes < MIN_ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_ANCHOR_BYTES}")
    with Workspace(docs.sparkSession) as workspace:
        anchor_bytes = max(MIN_ANCHOR_BYTES, min_bytes - PIECE_WINDOWS + 1)
        findings = workspace.store(
            _DuplicateSearchPass(min_bytes, anchor_bytes, crowd).run(
                _split_into_segments(docs, min_bytes)
            )
        )
        candidates = findings.filter(col("text").isNotNull()).drop("end")
        spans = findings.filter(col("text").isNull())
        if not candidates.isEmpty():
            spans = spans.union(
                _DuplicateSearchPass(min_bytes, min_bytes, crowd=None).run(candidates)
            )
        spans_by_doc = materialize(
            spans.groupBy("rank", "tag")
            .agg(collect_list(struct("start", "end")).alias("spans"))
            .select(
                struct("rank", "tag").alias("doc_key"),
                sort_array("spans").alias("spans"),
            )
        )
    joined, struct_col = join_as_struct(docs, spans_by_doc)
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    return with_struct_fields(
        joined,
        map_text_batches(
            remove_spans, RESULT, to_utf8_bytes(), col(struct_col)["spans"]
        ),
    ).drop(struct_col)


def _split_into_segments(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping segments so that each window lies in exactly one segment."""
    texts = docs.select(doc_key().alias("key"), to_utf8_bytes().alias("text"))
    starts = sequence(lit(0), length("text") - min_bytes, lit(SEGMENT_WINDOWS))

    def build_segment(start):
        segment_text = substring("text", start + 1, SEGMENT_WINDOWS + min_bytes - 1)
        return struct(start.alias("start"), segment_text.alias("text"))

    segments = when(length("text") >= min_bytes, transform(starts, build_segment))
    return texts.select("key.*", inline(segments))


class _DuplicateSearchPass:
    """A duplicate detection pass that maps (rank, tag, start, text) segments to `FINDINGS` rows."""

    def __init__(self, window_bytes: int, anchor_bytes: int, crowd: int | None) -> None:
        self.window_bytes = window_bytes
        self.anchor_bytes = anchor_bytes
        self.crowd = crowd
        # Windows start in a piece's first n_columns columns; the anchor starts in the last of them.
        self.n_columns = window_bytes - anchor_bytes + 1
        self.width = self.n_columns - 1 + window_bytes
        placement_fields = [("group", "u8"), ("split", "?"), ("column", "u1")]
        self.piece = np.dtype(
            [*SPAN.descr, *placement_fields, ("text", "u1", self.width)]
        )

    def run(self, segments: DataFrame) -> DataFrame:
        sizer = PartitionSizer(segments)
        router = ShuffleRouter(sizer.n_parts(BLOCK_BYTES))
        read_shard = partial(_AnchoredShard, search=self, route=router)
        packets = map_with_counts(
            segments, struct("rank", "tag", "start"), sizer, read_shard, PACKETS
        )
        blocks = router.deliver(packets, self.piece, SPAN)
        return blocks.applyInArrow(lambda block: self._find_repeats(block), FINDINGS)

    def _find_repeats(self, packets: pa.Table) -> pa.Table:
        pieces = unpack_records(packets, self.piece)
        pieces = pieces.take(
            np.lexsort((pieces["start"], pieces["tag"], pieces["rank"]))
        )
        start_cols = pieces["column"].astype(np.int32)
        end_cols = start_cols + pieces["end"] - pieces["start"]
        lpf = longest_previous_factors(
            pieces["text"], pieces["group"], start_cols, end_cols, self.n_columns
        )

        columns = np.arange(self.n_columns)
        is_window = (start_cols[:, None] <= columns) & (
            columns <= end_cols[:, None] - self.window_bytes
        )
        is_duplicate = lpf >= self.window_bytes
        needs_second_pass = is_window & ~is_duplicate & pieces["split"][:, None]
        return pa.concat_tables(
            [
                _build_findings_table(unpack_records(packets, SPAN)),
                self._covering(pieces, is_duplicate, with_text=False),
                self._covering(pieces, needs_second_pass, with_text=True),
            ]
        )

    def _covering(
        self, pieces: np.ndarray, window_mask: np.ndarray, with_text: bool
    ) -> pa.Table:
        """Return the span of each piece's selected windows, which all overlap at its anchor."""
        rows = np.flatnonzero(window_mask.any(axis=1))
        start_cols = window_mask[rows].argmax(axis=1)
        end_cols = self.width - window_mask[rows, ::-1].argmax(axis=1)
        offsets = pieces["start"][rows] - pieces["column"][rows]
        rank = pieces["rank"][rows]
        tag = pieces["tag"][rows]
        spans = build_records(
            SPAN, rank=rank, tag=tag, start=offsets + start_cols, end=offsets + end_cols
        )
        if not with_text:
            return _build_findings_table(spans)
        slices = zip(pieces["text"][rows], start_cols, end_cols)
        return _build_findings_table(
            spans, [text[start:stop].tobytes() for text, start, stop in slices]
        )


def _build_findings_table(
    spans: np.ndarray, texts: list[bytes] | None = None
) -> pa.Table:
    columns = {name: np.ascontiguousarray(spans[name]) for name in SPAN.names}
    text = (
        pa.nulls(len(spans), pa.binary())
        if texts is None
        else pa.array(texts, pa.binary())
    )
    return pa.table({**columns, "text": text})


class _AnchoredShard:
    """A shard's segments in corpus order, split into runs of windows that share an anchor."""

    def __init__(
        self, table: pa.Table, search: _DuplicateSearchPass, route: ShuffleRouter
    ) -> None:
        self.search, self.route = search, route
        rank, tag, start = (table[name].to_numpy() for name in ("rank", "tag", "start"))
        order = np.lexsort((start, tag, rank))
        order = order[run_start_mask(rank[order], tag[order], start[order])]
        self.rank = rank[order]
        self.tag = tag[order]
        self.start = start[order]
        texts = table["text"].take(order).to_pylist()
        lengths = np.array([len(text) for text in texts])
        padding = bytes(search.width)
        self.buffer = b"".join([padding, *texts, padding])
        self.offsets = lengths_to_offsets(lengths) + len(padding)

        # Within a run, the anchor offset decreases by one with each successive window.
        anchor_offsets = self._anchor_offsets()
        invalid_offset = 2 * PIECE_WINDOWS
        anchor_offsets[: len(padding)] = invalid_offset
        tail_lengths = np.full(len(texts), search.window_bytes - 1)
        anchor_offsets[concat_ranges(self.offsets[1:] - tail_lengths, tail_lengths)] = (
            invalid_offset
        )
        run_starts = np.flatnonzero(anchor_offsets[1:] != anchor_offsets[:-1] - 1) + 1
        runs = np.flatnonzero(anchor_offsets[run_starts] != invalid_offset)
        self.firsts = run_starts[runs]
        self.n_windows = (run_starts[runs + 1] - run_starts[runs]).astype(np.uint8)
        self.leads = anchor_offsets[self.firsts]
        self.keys = self._hash_anchors(self.firsts + self.leads)

    def _anchor_offsets(self) -> np.ndarray:
        """Return the offset of the leftmost minimum-hash substring within each window."""
        uint64_view = sliding_uint64_view(self.buffer)
        n_columns = self.search.n_columns
        anchor_suffixes = uint64_view[self.search.anchor_bytes - 8 :]
        anchor_offsets = np.empty(self.offsets[-1], np.uint8)
        positions = np.arange(CHUNK_WINDOWS + n_columns, dtype=np.uint64)
        for start in range(0, len(anchor_offsets), CHUNK_WINDOWS):
            end = min(start + CHUNK_WINDOWS, len(anchor_offsets))
            chunk = slice(start, end + n_columns - 1)
            min_hashes = (
                uint64_view[chunk] * MIX_MULTIPLIER_1 ^ anchor_suffixes[chunk]
            ) * GOLDEN_RATIO_64
            # Pack the position into the low bits to break ties and recover it from the minimum.
            min_hashes = min_hashes >> 16 << 16 | positions[: len(min_hashes)]
            n_covered = 1
            while n_covered < n_columns:
                step = min(n_covered, n_columns - n_covered)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                n_covered += step
            anchor_offsets[start:end] = min_hashes - positions[: len(min_hashes)]
        return anchor_offsets

    def _hash_anchors(self, positions: np.ndarray) -> np.ndarray:
        uint64_view = sliding_uint64_view(self.buffer)
        last_offset = self.search.anchor_bytes - 8
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, last_offset, 8), last_offset):
            hashes = mix64(hashes + uint64_view[positions + offset])
        return hashes

    def result(self, anchor_counts: np.ndarray) -> pa.Table:
        """Build shuffle packets for pieces with a non-unique anchor, deduplicating them locally."""
        candidate_runs = np.flatnonzero(anchor_counts > 1)
        packets = []
        for runs in np.split(
            candidate_runs, range(CHUNK_PIECES, len(candidate_runs), CHUNK_PIECES)
        ):
            pieces = self._pieces(runs)
            is_duplicate = _repeated_piece_mask(pieces)
            spans = _merge_spans(pieces.compress(is_duplicate))
            pieces = pieces.compress(~is_duplicate)
            if self.search.crowd:
                _salt_skewed_groups(
                    pieces, anchor_counts[runs[~is_duplicate]], self.search.crowd
                )
            doc_hashes = spans["tag"].astype(np.uint64)
            for records, hashes in ((pieces, pieces["group"]), (spans, doc_hashes)):
                blocks = assign_buckets(hashes, self.route.n_destinations)
                packets.append(self.route.send(records, blocks, sender=self.tag[0]))
        return pa.concat_tables(packets)

    def _pieces(self, runs: np.ndarray) -> np.ndarray:
        search = self.search
        run_starts = self.firsts[runs]
        segment = np.searchsorted(self.offsets, run_starts, "right") - 1
        start = self.start[segment] + run_starts - self.offsets[segment]
        size = self.n_windows[runs].astype(np.int32) + search.window_bytes - 1
        start_cols = search.n_columns - 1 - self.leads[runs]
        columns = np.arange(search.width, dtype=np.int32)
        data = np.frombuffer(self.buffer, np.uint8)
        text = sliding_window_view(data, search.width)[run_starts - start_cols]
        text *= (start_cols[:, None] <= columns) & (
            columns < (start_cols + size)[:, None]
        )
        return build_records(
            search.piece,
            rank=self.rank[segment],
            tag=self.tag[segment],
            start=start,
            end=start + size,
            group=self.keys[runs],
            split=False,
            column=start_cols,
            text=text,
        )


def _repeated_piece_mask(pieces: np.ndarray) -> np.ndarray:
    """Flag pieces equal to the previous piece with the same anchor, start column and length.

    The input must be in corpus order.
    """
    sort_keys = pieces["end"] - pieces["start"], pieces["column"], pieces["group"]
    order = np.lexsort(sort_keys)
    candidates = np.flatnonzero(~run_start_mask(*(key[order] for key in sort_keys)))
    current = order[candidates]
    previous = order[candidates - 1]
    is_duplicate = np.zeros(len(pieces), bool)
    is_duplicate[current] = (pieces["text"][current] == pieces["text"][previous]).all(
        axis=1
    )
    return is_duplicate


def _salt_skewed_groups(
    pieces: np.ndarray, anchor_counts: np.ndarray, crowd: int
) -> None:
    """Salt skewed group keys in place.

    The number of salts is capped at the square root of the anchor count, since more would only
    move the skew to the second pass.
    """
    n_salts = np.ceil(np.minimum(anchor_counts / crowd, np.sqrt(anchor_counts))).astype(
        np.uint64
    )
    salt = mix64((pieces["tag"] + pieces["start"]).astype(np.uint64)) % n_salts
    pieces["group"] += salt * GOLDEN_RATIO_64
    pieces["split"] = n_salts > 1


def _merge_spans(pieces: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent pieces, given in corpus order, into maximal spans."""
    rank, tag, start, end = (pieces[name] for name in SPAN.names)
    is_first = run_start_mask(rank, tag) | (start > np.roll(end, 1))
    is_last = np.roll(is_first, -1)
    return build_records(
        SPAN,
        rank=rank[is_first],
        tag=tag[is_first],
        start=start[is_first],
        end=end[is_last],
    )


def _remove_spans(
    texts: list[bytes], spans: pa.ListArray, whole_characters: bool
) -> tuple:
    """Merge each text's overlapping or adjacent spans and remove them. Spans must be sorted."""
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(lengths + 1)
    rows = lengths_to_parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    start, end = (
        bound.to_numpy() + offsets[rows] for bound in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = (
            np.frombuffer(b" ".join([*texts, b""]), np.uint8) & 0xC0 == 0x80
        )
        for _ in range(3):
            start -= is_continuation[start] & (start > offsets[rows])
            end += is_continuation[end]
    end = np.maximum.accumulate(end)
    is_first = run_start_mask(rows) | (start > np.roll(end, 1))
    rows = rows[is_first]
    start = start[is_first] - offsets[rows]
    end = end[np.roll(is_first, -1)] - offsets[rows]

    parts_by_row: list[list[bytes]] = [[] for _ in texts]
    cursors = [0] * len(texts)
    for row, span_start, span_end in zip(rows.tolist(), start.tolist(), end.tolist()):
        parts_by_row[row].append(texts[row][cursors[row] : span_start])
        cursors[row] = span_end
    deduplicated = [
        b"".join([*parts, text[cursor:]])
        for text, parts, cursor in zip(texts, parts_by_row, cursors)
    ]
    n_removed = lengths - [len(text) for text in deduplicated]
    return (
        lengths,
        n_removed,
        build_struct_lists(rows, len(texts), start=start, end=end),
        deduplicated,
    )
