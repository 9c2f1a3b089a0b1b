"""Vectorised word tokenization and n-gram hashing for batches of texts."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from reeltally.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

_ALL_BYTES = bytes(range(256))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Tokenization modes, as byte translation tables that map every separator to a space.
PRESERVE_CASE = re.sub(rb"[\x09-\x0D]", b" ", _ALL_BYTES)
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_UNPUNCTUATED = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", _ALL_BYTES.lower()
)


class Windows(NamedTuple):
    """Word n-grams, ordered by text and position."""

    text: np.ndarray
    position: np.ndarray
    hash: np.ndarray


class TokenizedTexts:
    """Tokenized UTF-8 texts. Text ``i`` has the word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.buffer, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash_words()

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``end`` (exclusive)."""
        return self.buffer[self.starts[start] : self.ends[end - 1]].split()

    def beginnings(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into an integer."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def windows(self, width: int, short_texts: bool = False) -> Windows:
        """Return all n-grams of ``width`` words.

        With ``short_texts``, a non-empty text with fewer words yields one zero-padded n-gram.
        """
        counts = np.maximum(self.counts - width + 1, 0)
        short_idx = np.flatnonzero((counts == 0) & (self.counts > 0) & short_texts)
        counts[short_idx] = 1
        text_idx = lengths_to_parent_indices(counts)
        position = concat_ranges(0, counts)
        hashes = _hash_windows(self.hashes, width)[self.offsets[text_idx] + position]
        if len(short_idx):
            word_offsets = np.arange(width)
            word_hashes = self.hashes.take(
                self.offsets[short_idx, None] + word_offsets, mode="clip"
            )
            padded = word_hashes * (word_offsets < self.counts[short_idx, None])
            hashes[lengths_to_offsets(counts)[short_idx]] = _hash_windows(
                padded.ravel(), width
            )[::width]
        return Windows(text_idx, position, hashes)

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return sliding_uint64_view(self.buffer)[starts] & _PREFIX_BYTE_MASKS[sizes]

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing its 8-byte chunks, each mixed with its position."""
        sizes = self.ends - self.starts
        hashes = mix64(self.beginnings(8) - sizes.astype(np.uint64) * GOLDEN_RATIO_64)
        long_idx = np.flatnonzero(sizes > 8)
        n_chunks = (sizes[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_chunks)
        chunk_idx = concat_ranges(1, n_chunks)
        values = self._read(
            self.starts[word_idx] + 8 * chunk_idx,
            np.minimum(sizes[word_idx] - 8 * chunk_idx, 8),
        )
        chunk_hashes = mix64(values + chunk_idx.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_chunks)[:-1]
        )
        return hashes


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding past the end."""
    window_hashes = hashes.copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-offset] += hashes[offset:]
    return mix64(window_hashes)
