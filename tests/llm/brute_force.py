"""Brute-force Python reference implementations of the operators, for small corpora only."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Rows = list[tuple[int | None, str | None]]


def encode_text(text: str | None) -> bytes:
    return (text or "").encode()


def windows(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def contamination(docs: Rows, items: Rows, width: int = 13) -> list[tuple]:
    """Return (doc_id, n_words, matched word positions, matched item IDs) for each document."""

    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_text(text).lower()
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return result


def find_connected_components(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (minimum ID in component, degree) for each row, given edges between row indices."""
    components = [{node} for node in range(len(ids))]
    degrees = Counter()
    for src, dst in edges:
        degrees.update((src, dst))
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        (
            min(
                (ids[member] for member in component if ids[member] is not None),
                default=None,
            ),
            degrees[node],
        )
        for node, component in enumerate(components)
    ]


def cluster_by_jaccard(
    docs: Rows, threshold_percent: int = 75, width: int = 5
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) for each document."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    edges = []
    for row_idx, (_, text) in enumerate(docs):
        words = encode_text(text).lower().split()
        shingle_sets.append(
            set(windows(words, min(width, len(words)))) if words else set()
        )
        overlaps = Counter(
            other_idx
            for shingle in shingle_sets[row_idx]
            for other_idx in inverted_index[shingle]
        )
        for other_idx, n_shared in overlaps.items():
            if 100 * n_shared >= threshold_percent * (
                len(shingle_sets[row_idx]) + len(shingle_sets[other_idx]) - n_shared
            ):
                edges.append((other_idx, row_idx))
        for shingle in shingle_sets[row_idx]:
            inverted_index[shingle].append(row_idx)
    ids = [doc_id for doc_id, _ in docs]
    return [
        (doc_id, len(shingles), *rest)
        for doc_id, shingles, rest in zip(
            ids, shingle_sets, find_connected_components(ids, edges)
        )
    ]


def find_cosine_similar_pairs(
    vectors: np.ndarray, min_cosine: float = 0.95
) -> list[tuple[int, int]]:
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return list(
        map(
            tuple,
            np.argwhere(np.triu(normalized @ normalized.T >= min_cosine, 1)).tolist(),
        )
    )


def repeated_passages(docs: Rows, width: int = 13) -> list[tuple]:
    """Return (doc_id, n_words, n_removed, remaining words joined by spaces) for each document."""
    first_doc_by_ngram, result = {}, []
    for doc_id, text in sorted(docs, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = encode_text(text).split(), set()
        for start, ngram in enumerate(
            windows(words, width) if doc_id is not None else []
        ):
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed_positions.update(range(start, start + width))
        deduplicated = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append(
            (doc_id, len(words), len(removed_positions), deduplicated.decode())
        )
    return result


def repeated_bytes(docs: Rows, width: int = 100) -> list[tuple]:
    """Return (doc_id, n_bytes, n_removed, n_spans, remaining bytes) for each document."""
    seen, result = set(), []
    for doc_id, text in sorted(docs, key=lambda row: (row[0] is None, row[0])):
        data = encode_text(text)
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = True
            seen.add(data[start : start + width])
        n_spans = int((np.diff(duplicate_mask.astype(int), prepend=0) == 1).sum())
        deduplicated = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        result.append(
            (doc_id, len(data), int(duplicate_mask.sum()), n_spans, deduplicated)
        )
    return result
