"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

Each document is split into overlapping reference blocks and is itself factorized against the blocks
of all earlier documents. A block that shares no window with a document cannot produce a long
factor. An index from window hash to the first block containing that window therefore identifies the
blocks each document needs, and only those are joined to it.

Parsing is greedy: a factor starts at the first window that matches a block and extends for as long
as the words match. A greedy factor can end in the middle of another match, so parsing resumes with
the windows that span its end. Hashes only find candidates; factors are verified word by word.

Each task resolves duplicates among its own documents before the shuffle (a map-side combine). Even
a passage in a third of the corpus then costs one index entry per task, and no block is a hot key.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    inline,
    sort_array,
    struct,
)

from reeltally.llm.arrays import (
    assign_buckets,
    find_sorted,
    mix64,
    lengths_to_parent_indices,
    run_start_mask,
    build_struct_lists,
)
from reeltally.llm.documents import (
    doc_rank,
    map_text_batches,
    slice_by_size,
    unique_column_name,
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
from reeltally.llm.words import PRESERVE_CASE, TokenizedTexts
from reeltally.sources.scratch import materialize

# Number of windows that start in each reference block.
BLOCK_WINDOWS = 64
# Bytes of text per map-side combine and per index bucket.
COMBINED_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20

ENTRY = np.dtype([("window", "u8"), ("doc", "i8"), ("block", "i4")])
REFERENCE = np.dtype([("doc", "i8"), ("source", "i8"), ("block", "i4")])

RESULT = (
    "n_words long, n_removed long, kept_text string, "
    "factors array<struct<start: long, length: long, source_id: long, source_start: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, keep_layout: bool = True
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept_text`` and ``factors`` (matches by word position).

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of
    ``min_words`` consecutive words that also occur in the original text of a document with a
    smaller id. The remaining words keep their whitespace if ``keep_layout`` is true and are
    otherwise joined by single spaces.

    Null text is treated as empty. Duplicates within a document are retained, and rows that share an
    id are not deduplicated against each other. Rows with a null id cannot be ordered, so they are
    neither deduplicated nor used as sources.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    references = materialize(_find_source_blocks(docs, min_words))
    required_blocks = references.groupBy("source").agg(
        collect_set("block").alias("wanted")
    )
    extracted = map_text_batches(
        partial(_extract_blocks, min_words=min_words),
        "blocks array<struct<block: int, words: binary>>",
        to_utf8_bytes(),
        col("wanted"),
    )
    blocks = (
        docs.select("doc_id", "text")
        .join(required_blocks, doc_rank() == col("source"))
        .select("source", inline(extracted["blocks"]))
    )
    join_key = unique_column_name(docs, "owner")
    dictionary_col = unique_column_name(docs, "dictionary")
    dictionaries = (
        references.join(blocks, ["source", "block"])
        .groupBy(col("doc").alias(join_key))
        .agg(
            sort_array(collect_list(struct("source", "block", "words"))).alias(
                dictionary_col
            )
        )
    )
    parse = partial(_parse, min_words=min_words, keep_layout=keep_layout)
    joined = docs.join(dictionaries, doc_rank() == col(join_key), "left")
    parsed = with_struct_fields(
        joined, map_text_batches(parse, RESULT, to_utf8_bytes(), col(dictionary_col))
    )
    return parsed.drop(join_key, dictionary_col)


def _find_source_blocks(docs: DataFrame, min_words: int) -> DataFrame:
    """Return (doc, source, block) rows that link each duplicate window to an earlier block."""
    n_buckets = PartitionSizer(docs).n_parts(BUCKET_BYTES)
    router = ShuffleRouter(n_buckets)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), COMBINED_BYTES
            ):
                first_entries, references = _find_first_occurrences(
                    _build_window_entries(batch[rows], min_words)
                )
                doc_hashes = mix64(references["doc"].astype(np.uint64))
                sender = batch["doc"][rows.start].as_py()
                for records, hashes in (
                    (first_entries, first_entries["window"]),
                    (references, doc_hashes),
                ):
                    yield from router.send(
                        records, assign_buckets(hashes, n_buckets), sender
                    ).to_batches()

    def resolve_references(packets: pa.Table) -> pa.Table:
        _, references = _find_first_occurrences(unpack_records(packets, ENTRY))
        references = np.concatenate((references, unpack_records(packets, REFERENCE)))
        return pa.table(
            {name: np.ascontiguousarray(references[name]) for name in REFERENCE.names}
        )

    packets = (
        docs.filter(col("doc_id").isNotNull())
        .select(doc_rank().alias("doc"), to_utf8_bytes().alias("text"))
        # A retried task must combine the same documents regardless of input order.
        .sortWithinPartitions("doc", "text")
        .mapInArrow(index_partition, PACKETS)
    )
    buckets = router.deliver(packets, ENTRY, REFERENCE)
    return buckets.applyInArrow(
        resolve_references, "doc long, source long, block int"
    ).distinct()


def _build_window_entries(batch: pa.RecordBatch, min_words: int) -> np.ndarray:
    doc_ids = batch["doc"].to_numpy()
    texts = batch["text"].to_pylist()
    chunks = []
    for rows in slice_by_size([len(text) for text in texts]):
        text_indices, positions, hashes = TokenizedTexts(
            texts[rows], PRESERVE_CASE
        ).windows(min_words)
        chunks.append(
            build_records(
                ENTRY,
                window=hashes,
                doc=doc_ids[rows][text_indices],
                block=positions // BLOCK_WINDOWS,
            )
        )
    return np.concatenate(chunks)


def _find_first_occurrences(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first entry, and references to it from later documents containing it."""
    windows = np.sort(entries["window"])
    duplicates = windows[~run_start_mask(windows)]
    matched, window = find_sorted(
        duplicates[run_start_mask(duplicates)], entries["window"]
    )
    doc = entries["doc"][matched]
    block = entries["block"][matched]
    order = np.lexsort((block, doc, window))
    first_indices = order[run_start_mask(window[order])]

    is_first = np.ones(len(entries), bool)
    is_first[np.delete(matched, first_indices)] = False
    source = doc[first_indices][window]
    block = block[first_indices][window]
    needs_ref = (source < doc) & run_start_mask(doc, source, block)
    references = build_records(
        REFERENCE, doc=doc[needs_ref], source=source[needs_ref], block=block[needs_ref]
    )
    return entries.compress(is_first), references


def _extract_blocks(
    texts: list[bytes], wanted: pa.ListArray, min_words: int
) -> list[pa.ListArray]:
    words = TokenizedTexts(texts, PRESERVE_CASE)
    text_indices = lengths_to_parent_indices(wanted.value_lengths().to_numpy())
    block_ids = wanted.flatten().to_numpy()
    # When rows share an id, some may be too short to contain the block.
    in_bounds = block_ids * BLOCK_WINDOWS + min_words <= words.counts[text_indices]
    text_indices = text_indices[in_bounds]
    block_ids = block_ids[in_bounds]
    block_starts = words.offsets[text_indices] + block_ids * BLOCK_WINDOWS
    block_ends = np.minimum(
        block_starts + BLOCK_WINDOWS + min_words - 1, words.offsets[text_indices + 1]
    )
    block_texts = [
        words.buffer[start:stop]
        for start, stop in zip(words.starts[block_starts], words.ends[block_ends - 1])
    ]
    return [
        build_struct_lists(
            text_indices,
            len(texts),
            block=block_ids,
            words=pa.array(block_texts, pa.binary()),
        )
    ]


class Factor(NamedTuple):
    """A match of ``length`` words between a text at ``start`` and a block at ``offset``."""

    text: int
    start: int
    length: int
    block: int
    offset: int


def factorize_greedily(
    words: TokenizedTexts,
    blocks: TokenizedTexts,
    block_to_text: np.ndarray,
    min_words: int,
) -> Iterator[Factor]:
    """Factorize each text against its assigned blocks, yielding factors of at least ``min_words``.

    Together the factors cover every window that the text shares with one of its blocks.
    """
    seeds = blocks.windows(min_words)
    probes = words.windows(min_words)
    keys = seeds.hash + block_to_text[seeds.text].astype(np.uint64)
    key_order = np.argsort(keys, kind="stable")
    hits, key_positions = find_sorted(
        keys[key_order], probes.hash + probes.text.astype(np.uint64)
    )
    cursor = 0
    while cursor < len(hits):
        probe = hits[cursor]
        seed = key_order[key_positions[cursor]]
        text_index = probes.text[probe]
        start = probes.position[probe]
        block = seeds.text[seed]
        offset = seeds.position[seed]
        source_words = blocks.between(
            blocks.offsets[block] + offset, blocks.offsets[block + 1]
        )
        first_word = words.offsets[text_index] + start
        target_words = words.between(
            first_word,
            min(first_word + len(source_words), words.offsets[text_index + 1]),
        )
        length = next(
            (i for i, word in enumerate(target_words) if word != source_words[i]),
            len(target_words),
        )
        if length >= min_words:
            yield Factor(text_index, start, length, block, offset)
        next_probe = probe + max(length - min_words + 1, 1)
        cursor = np.searchsorted(hits, next_probe)


def _parse(
    texts: list[bytes], dictionaries: pa.ListArray, min_words: int, keep_layout: bool
) -> tuple:
    words = TokenizedTexts(texts, PRESERVE_CASE)
    sources, block_ids, block_texts = dictionaries.flatten().flatten()
    block_to_text = lengths_to_parent_indices(
        dictionaries.value_lengths().fill_null(0).to_numpy()
    )
    blocks = TokenizedTexts(block_texts.to_pylist(), PRESERVE_CASE)
    factors = list(factorize_greedily(words, blocks, block_to_text, min_words))

    deduped_texts, n_removed = list(texts), np.zeros(len(texts), np.int64)
    for row, row_factors in groupby(factors, attrgetter("text")):
        deduped_texts[row], n_removed[row] = _remove_factors(
            texts[row], words, list(row_factors)
        )
    if not keep_layout:
        deduped_texts = [b" ".join(text.split()) for text in deduped_texts]

    factor_matrix = np.array(factors, np.int64).reshape(-1, len(Factor._fields))
    row, start, length, block, offset = factor_matrix.T
    source_start = block_ids.to_numpy()[block] * BLOCK_WINDOWS + offset
    source_id = sources.to_numpy()[block]
    factor_lists = build_struct_lists(
        row,
        len(texts),
        start=start,
        length=length,
        source_id=source_id,
        source_start=source_start,
    )
    return (
        words.counts,
        n_removed,
        pa.array(deduped_texts, pa.binary()).view(pa.string()),
        factor_lists,
    )


def _remove_factors(
    text: bytes, words: TokenizedTexts, factors: list[Factor]
) -> tuple[bytes, int]:
    """Remove factors and their trailing whitespace; return the text and the removed word count."""
    row = factors[0].text
    starts = (
        words.starts[words.offsets[row] : words.offsets[row + 1]]
        - words.text_starts[row]
    )
    byte_offsets = np.concatenate(([0], starts[1:], [len(text)]))
    segments, cursor, n_removed = [], 0, 0
    for factor in factors:
        start = max(factor.start, cursor)
        end = factor.start + factor.length
        segments.append(text[byte_offsets[cursor] : byte_offsets[start]])
        n_removed += end - start
        cursor = end
    return b"".join([*segments, text[byte_offsets[cursor] :]]), n_removed
