"""Trie-based byte-pair encoding (BPE), and the matching decoder.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix, so a word's
encoding can be reconstructed from the last token of each of its prefixes. Each task builds a trie
of its distinct words and traverses it depth first, computing the last token at each node, so shared
prefixes are encoded only once. Arrow then maps each word's tokens back to its occurrences.

No shuffle is required. Only the vocabulary is sent to the tasks.
"""

import math
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from reeltally.llm.arrays import lengths_to_offsets
from reeltally.llm.bpe_vocabulary import Vocabulary
from reeltally.llm.documents import map_text_batches, to_utf8_bytes, with_struct_fields

ID_TYPE = np.dtype("<u4")

# Size limits for the per-task caches reused across batches. They only affect performance.
WORD_CACHE_MAX_BYTES = 4 << 20
PAIR_CACHE_MAX_SIZE = 500_000


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, with IDs packed as little-endian uint32 values.

    IDs match the ``tokenizers`` library with no special tokens added; a special token that
    appears literally in the text is mapped to its ID. With ``round_trip``, the same tasks also
    add ``decoded``, as `decode` would.

    Each row is encoded independently and without truncation, regardless of its ID. Null and empty
    texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = BpeCodec(vocabulary)

    def encode_batch(texts: list[bytes]) -> list:
        ids = codec.encode(texts)
        counts = [len(packed) // ID_TYPE.itemsize for packed in ids]
        return [counts, ids, codec.decode(ids)] if round_trip else [counts, ids]

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return with_struct_fields(
        docs,
        map_text_batches(encode_batch, schema, to_utf8_bytes(make_valid_utf8("text"))),
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    Null decodes to an empty string, unknown IDs are skipped and invalid UTF-8 becomes U+FFFD.
    """
    codec = BpeCodec(vocabulary)
    ids = coalesce("token_ids", lit(b""))
    return with_struct_fields(
        encoded_df,
        map_text_batches(lambda batch: [codec.decode(batch)], "decoded string", ids),
    )


class TrieBranch(NamedTuple):
    """A trie path from the node at depth ``fork`` to the terminal node of ``word``."""

    fork: int
    word: bytes


def build_trie(words: Iterable[bytes]) -> list[TrieBranch]:
    """Build a trie, represented as a list of branches in depth-first order.

    Words are sorted, and each branches off after its longest common prefix with the previous word.
    """
    branches, prev_word = [], b""
    for word in sorted(words):
        depth = 0
        for prev_byte, byte in zip(prev_word, word):
            if prev_byte != byte:
                break
            depth += 1
        branches.append(TrieBranch(depth, word))
        prev_word = word
    return branches


class BpeCodec:
    """Encodes and decodes batches of text within a single task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())
        self._sizes = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self._merged = {
            (left, right): token for left, right, token in vocabulary.merges
        }
        self._right_part = {token: right for _, right, token in vocabulary.merges}
        self._rank = {
            token: rank for rank, (_, _, token) in enumerate(vocabulary.merges)
        }
        self._known_words: dict[bytes, bytes] = {}
        self._known_bytes = 0
        self._known_pairs: dict[int, int] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        word_offsets = np.append(self.vocabulary.word_starts(texts), text_offsets[-1])
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(b"".join(texts))]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encodings = pa.array(self._encode_words(distinct_words), pa.large_binary())
        return _concat_slices(
            encodings.take(words.indices), np.searchsorted(word_offsets, text_offsets)
        )

    def decode(self, packed_ids: list[bytes]) -> list[str]:
        ids = np.frombuffer(b"".join(packed_ids), ID_TYPE).clip(
            max=len(self._spellings) - 1
        )
        offsets = lengths_to_offsets(
            [len(packed) // ID_TYPE.itemsize for packed in packed_ids]
        )
        texts = _concat_slices(self._spellings.take(ids), offsets)
        return [text.decode(errors="replace") for text in texts]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        word_cache = self._known_words
        if self._known_bytes > WORD_CACHE_MAX_BYTES:
            word_cache.clear()
            self._known_bytes = 0
        if len(self._known_pairs) > PAIR_CACHE_MAX_SIZE:
            self._known_pairs.clear()
        for special_token, token_id in self.vocabulary.special_ids.items():
            word_cache[special_token.encode()] = struct.pack("<I", token_id)
        uncached_words = [word for word in words if word not in word_cache]
        word_cache.update(self._walk(build_trie(uncached_words)))
        self._known_bytes += sum(map(len, uncached_words))
        return [word_cache[word] for word in words]

    def _walk(self, trie: list[TrieBranch]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each word with its packed IDs. ``last_tokens[d]`` is the last token at depth d."""
        byte_ids = self.vocabulary.byte_ids
        token_lengths = self._sizes
        pair_cache = self._known_pairs
        last_tokens = [-1]
        for depth, word in trie:
            del last_tokens[depth + 1 :]
            for byte in word[depth:]:
                depth += 1
                token = byte_ids[byte]
                while prefix_len := depth - token_lengths[token]:
                    pair_key = last_tokens[prefix_len] * len(token_lengths) + token
                    if (merged := pair_cache.get(pair_key)) is None:
                        merged = pair_cache[pair_key] = self._grow(
                            last_tokens[prefix_len], token
                        )
                    if merged == token:
                        break
                    token = merged
                last_tokens.append(token)
            ids = []
            while depth:
                ids.append(last_tokens[depth])
                depth -= token_lengths[last_tokens[depth]]
            yield word, struct.pack(f"<{len(ids)}I", *reversed(ids))

    def _grow(self, prev_token: int, token: int) -> int:
        """Return the first merge of ``token`` with the preceding text, or ``token`` if there is none.

        Encoded alone, that text ends in ``prev_token``. As merges apply, its last token moves up
        the right spine of the merge tree of ``prev_token``, starting from the last byte. Each
        such suffix can merge with ``token`` only before it is merged into its parent.
        """
        result = token
        suffix = prev_token
        parent_rank = math.inf
        while suffix is not None:
            merged = self._merged.get((suffix, token))
            if merged is not None and self._rank[merged] < parent_rank:
                result = merged
            parent_rank = self._rank.get(suffix)
            suffix = self._right_part.get(suffix)
        return result


def _concat_slices(values: pa.LargeBinaryArray, bounds: np.ndarray) -> list[bytes]:
    """Concatenate the values between each pair of consecutive bounds."""
    _, offsets, data = values.buffers()
    buffers = [None, pa.py_buffer(np.frombuffer(offsets, np.int64)[bounds]), data]
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).to_pylist()
