"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

import json
import os
import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
from tokenizers import Regex, normalizers

from reeltally.llm.arrays import lengths_to_offsets, run_start_mask

DEFAULT_FILE = "byte_bpe_50k.json"

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)
# Suffixes that are split off as separate words, including their leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that map to their own code point in vocabulary files. The rest map to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by ID, merges in priority order, and the pre-tokenization rules."""

    spellings: list[bytes]
    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    special_ids: dict[str, int]
    character_classes: np.ndarray

    def word_starts(self, texts: list[bytes]) -> np.ndarray:
        """Pre-tokenize valid UTF-8 texts and return each word's byte offset in their concatenation.

        A word is a special token, a contraction, a run of letters, numbers or other symbols with
        an optional leading space, or a run of whitespace. Merges never cross word boundaries.
        """
        parts = self._cut_at_special_tokens([text.decode() for text in texts])
        offsets = lengths_to_offsets([len(part) for part in parts])
        code_points = np.frombuffer(
            "".join([*parts, "\0\0\0"]).encode("utf-32-le"), np.uint32
        )
        classes = self.character_classes.take(code_points)
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[offsets] = True
        is_word_start = run_start_mask(classes) | is_boundary

        is_whitespace = classes == WHITE_SPACE
        is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
        is_word_start[:-1] |= is_last_whitespace
        is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, char in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(char)) & ~is_boundary[matches + i]
                ]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True

        for start, part in zip(offsets, parts):
            if part in self.special_ids:
                is_word_start[start + 1 : start + len(part)] = False
        utf8_bytes = np.frombuffer(b"".join(texts), np.uint8)
        return np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[
            np.flatnonzero(is_word_start[: offsets[-1]])
        ]

    def _cut_at_special_tokens(self, texts: list[str]) -> list[str]:
        if not self.special_ids:
            return texts
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        return [part for text in texts for part in pattern.split(text)]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to the 50k vocabulary in ``$TOKENIZER_DIR``.

    Executors do not need access to the file. Raises ValueError unless it is plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    if not _is_plain_byte_level(tokenizer):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_to_char = {byte: chr(byte) for byte in PRINTABLE_BYTES}
    byte_to_char |= {byte: chr(0x100 + index) for index, byte in enumerate(unprintable)}
    byte_decoder = {ord(char): byte for byte, char in byte_to_char.items()}

    token_to_id = tokenizer["model"]["vocab"]
    special_ids = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    id_to_bytes = {
        token_id: text.translate(byte_decoder).encode("latin-1")
        for text, token_id in token_to_id.items()
    }
    id_to_bytes |= {token_id: text.encode() for text, token_id in special_ids.items()}
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    byte_ids = [token_to_id[byte_to_char[byte]] for byte in range(256)]

    seen_ids = set(byte_ids)
    for left, right, merged in merges:
        if left not in seen_ids or right not in seen_ids or merged in seen_ids:
            raise ValueError(
                f"in {path}, each merge must make a new token from earlier ones"
            )
        seen_ids.add(merged)
    token_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return Vocabulary(
        token_bytes, byte_ids, merges, special_ids, _build_character_classes()
    )


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not tokenizer["normalizer"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[name] for token in tokenizer["added_tokens"] for name in token_options
        )
    )


@cache
def _build_character_classes() -> np.ndarray:
    """Map each code point to its class, using the same Unicode version as ``tokenizers``."""
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (WHITE_SPACE, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(class_chars.encode("utf-32-le"), np.uint32)] = char_class
    return classes
