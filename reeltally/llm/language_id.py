"""Compression-based language identification.

Each language's model is a Zstandard raw-content dictionary built from excerpts in that language. A
text compresses best with the dictionary that shares most of its words and spelling. Prediction
runs in a single pass without a shuffle.
"""

import re
from collections.abc import Mapping
from statistics import median_high

import numpy as np
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    struct,
    substring,
    xxhash64,
)

from reeltally.llm.documents import map_text_batches, to_utf8_bytes, with_struct_fields

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Compress texts in chunks of this size. In one long frame, matches would mostly come from the text
# itself rather than the dictionary, shrinking the margins between languages.
FRAME_BYTES = 8192
# Zstandard stores a frame uncompressed unless the savings exceed its header overhead, so very short
# texts would tie across languages. Padding that compresses equally in every language avoids this.
PADDING = bytes(64)
# A language is well sampled if its sample reaches this size and this fraction of the largest one.
MIN_FILL_BYTES = 8192
MIN_FILL_RATIO = 1 / 16

_ASCII_NON_LETTERS_TO_SPACES = re.sub(rb"[^a-z\x80-\xFF]", b" ", bytes(range(256)))


def fit_dictionaries(
    labelled_docs: DataFrame,
    excerpts_per_language: int = 512,
    excerpt_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from the middle excerpts of a sample of distinct texts.

    The three limits bound the data collected to the driver and sent to tasks; exceeding
    ``max_languages`` raises ValueError. Sampling uses a hash of the text, so ids, row order and
    duplicates do not affect it. Rows with no language or no letters are ignored; if none remain,
    the result is empty.

    A larger dictionary compresses any text better, so all are truncated to the median size of the
    well-sampled languages. Rarer languages keep their whole sample and are excluded from the
    median, however many there are. If no language is well sampled, nothing is truncated.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    texts = valid_docs.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    text_counts = texts.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n_texts")
    )
    text_counts = text_counts.limit(max_languages + 1).toArrow()
    if len(text_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")

    offset = greatest(lit(0), (length("text") - excerpt_chars) / 2).cast("int")
    excerpts = (
        texts.join(
            broadcast(labelled_docs.sparkSession.createDataFrame(text_counts)), "lang"
        )
        .withColumn("place", col("draw") * col("n_texts"))
        .filter(col("place") <= excerpts_per_language)
        .select(
            "lang", "place", to_utf8_bytes(substring("text", offset + 1, excerpt_chars))
        )
        .distinct()
        .orderBy("place", "lang")
        .limit(len(text_counts) * excerpts_per_language)
    )
    by_language: dict[str, list[bytes]] = {}
    for language, _, excerpt in excerpts.collect():
        by_language.setdefault(language, []).append(excerpt)
    contents = {
        language: _normalize_text(b" ".join(parts))
        for language, parts in by_language.items()
    }
    max_size = max(map(len, contents.values()), default=0)
    threshold = max(MIN_FILL_BYTES, MIN_FILL_RATIO * max_size)
    dict_size = median_high(
        [n for n in map(len, contents.values()) if n >= threshold] or [max_size]
    )
    return {language: content[:dict_size] for language, content in contents.items()}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.005,
    level: int = 5,
) -> DataFrame:
    """Add ``lang_pred``, ``margin`` and ``rejected``, based only on each row's full text.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by name.
    ``margin``, from 0 to 1, is the fraction of bytes saved over the runner-up. With only one
    language, the baseline is compression without a dictionary. Rows below ``min_margin`` are
    rejected.

    Text that is null or has no letters is labelled ``und`` with margin 0 and rejected. The same
    applies to every text if there are no dictionaries.
    """
    classifier = _LanguageClassifier(dictionaries, level)

    def classify_batch(texts: list[bytes]) -> tuple:
        languages, margins = zip(*map(classifier.classify, texts))
        rejected = [
            name is None or margin < min_margin
            for name, margin in zip(languages, margins)
        ]
        return (
            [UNDETERMINED if name is None else name for name in languages],
            margins,
            rejected,
        )

    schema = "lang_pred string, margin double, rejected boolean"
    return with_struct_fields(
        docs, map_text_batches(classify_batch, schema, to_utf8_bytes())
    )


def drop_rejected(
    docs: DataFrame, dictionaries: Mapping[str, bytes], **options
) -> DataFrame:
    """Drop the rows that `identify_language` rejects, leaving the columns unchanged."""
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), dictionaries, **options
    )
    return predictions.filter(~col("rejected")).select("row.*")


def _normalize_text(text: bytes) -> bytes:
    """Lowercase text and replace each run of ASCII non-letters with a single space."""
    lowered = text.decode(errors="replace").lower().encode()
    return b" ".join(
        [b"", *lowered.translate(_ASCII_NON_LETTERS_TO_SPACES).split(), b""]
    )


class _LanguageClassifier:
    """Classifies text by its compressed size with each language's dictionary.

    Compressors are not serializable, so each task creates them lazily on first use.
    """

    def __init__(self, dictionaries: Mapping[str, bytes], level: int) -> None:
        self.languages = sorted(dictionaries)
        self.contents = [dictionaries[language] for language in self.languages]
        if len(self.contents) == 1:
            self.contents.append(b"")
        self.level = level
        self.compressors: list[zstandard.ZstdCompressor] = []

    def classify(self, text: bytes) -> tuple[str | None, float]:
        normalized = _normalize_text(text)
        if not self.languages or not regex.search(LETTER_PATTERN, normalized.decode()):
            return None, 0.0
        sizes = self._compressed_sizes(normalized)
        best_index = int(np.argmin(sizes[: len(self.languages)]))
        best_size = sizes.pop(best_index)
        return self.languages[best_index], max(0.0, 1 - best_size / min(sizes))

    def _compressed_sizes(self, text: bytes) -> list[int]:
        self.compressors = self.compressors or [*map(self._compressor, self.contents)]
        frames = [
            text[i : i + FRAME_BYTES] + PADDING
            for i in range(0, len(text), FRAME_BYTES)
        ]
        return [
            sum(len(compressor.compress(frame)) for frame in frames)
            for compressor in self.compressors
        ]

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        # Pin the parameters; by default Zstandard would vary them with each dictionary's size.
        params = zstandard.ZstdCompressionParameters.from_level(
            self.level,
            source_size=FRAME_BYTES,
            dict_size=max(map(len, self.contents)),
            min_match=4,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
