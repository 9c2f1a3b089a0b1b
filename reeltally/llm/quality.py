"""A quality classifier for graded ratings, using ordinal regression on hashed text features.

All grades share one weight per feature, and ordered thresholds map the summed weights to grades.
This gives each document an expected grade and the probability of reaching a target grade.

The features are a text's words, word prefixes and a few binned text statistics. Features are
binary, so one slur has the same weight in a long text as in a short one.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from reeltally.llm.arrays import (
    GOLDEN_RATIO_64,
    find_sorted,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
)
from reeltally.llm.documents import map_text_batches, to_utf8_bytes, with_struct_fields
from reeltally.llm.ordinal_regression import fit_cumulative_link, sigmoid
from reeltally.llm.words import LOWER_CASE_UNPUNCTUATED, TokenizedTexts
from reeltally.sources.scratch import Workspace

# Prefix lengths, in bytes, used to approximate word stems.
STEM_BYTES = (4, 5, 6, 7)

# Bin edges for the text statistics.
WORD_COUNT_EDGES = (1, 10, 20, 35, 50, 100)
WORD_BYTES_EDGES = (3, 4, 5, 6, 7, 8, 10)
DISTINCT_RATIO_EDGES = (0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
CHARACTER_RATIO_EDGES = (0.07, 0.1, 0.15, 0.3)
CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, string.punctuation)


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters: sorted grades, the thresholds between them, sorted features and weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return ``P(grade >= g)`` for each text and each grade ``g``."""
        text_indices, features = _extract_features(texts)
        matched, feature_indices = find_sorted(self.features, features)
        text_indices, feature_indices = _deduplicate_pairs(
            text_indices[matched], feature_indices
        )
        scores = np.bincount(text_indices, self.weights[feature_indices], len(texts))
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 1_000,
    penalty: float = 1.0,
) -> QualityModel | None:
    """Fit a quality model on ``ratings`` (doc_id, grade), where higher integer grades are better.

    Trains on at most ``max_examples`` rated documents, sampled by a hash of their id. Spark
    extracts their features and selects the ``max_features`` most associated with the grade, so
    these two arguments bound the data collected to the driver. ``penalty`` is the L1 strength.

    Ratings with a null or no matching document are ignored. A document with several ratings gets
    the lowest, and an id with several texts counts once. Returns None if there are no examples.
    """
    sample = (
        ratings.filter(col("grade").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    rated_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = map_text_batches(
        _extract_feature_lists, "features array<long>", to_utf8_bytes()
    )["features"]
    with Workspace(docs.sparkSession) as workspace:
        examples = workspace.store(
            rated_docs.groupBy("doc_id", "grade")
            .agg(F.max("text").alias("text"))
            .select("doc_id", "grade", features.alias("features"))
        )
        grade_counts = dict(examples.groupBy("grade").count().collect())
        if not grade_counts:
            return None
        selected_features = _select_features(examples, grade_counts, max_features)
        filtered_features = array_intersect("features", lit(selected_features)).alias(
            "features"
        )
        table = (
            examples.select("doc_id", "grade", filtered_features)
            .toArrow()
            .sort_by("doc_id")
        )

    feature_lists = table["features"].combine_chunks()
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    rows = lengths_to_parent_indices(feature_lists.value_lengths().to_numpy())
    columns = np.searchsorted(selected_features, feature_lists.flatten().to_numpy())
    weights, thresholds = fit_cumulative_link(
        rows, columns, levels, len(selected_features), penalty
    )
    is_nonzero = weights != 0
    return QualityModel(
        grades,
        thresholds,
        selected_features[is_nonzero].astype(np.uint32),
        weights[is_nonzero],
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    wanted_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of at least ``wanted_grade``) and ``keep``.

    Each row is scored independently and in full, regardless of its id; null text is treated as
    empty. ``keep`` is true for non-blank rows whose tail probability is at least
    ``min_probability``. Without a model, both scores are null and all non-blank rows are kept.
    """

    def score_batch(texts: list[bytes]) -> tuple:
        has_text = np.array([bool(text.strip()) for text in texts])
        if model is None:
            return [None] * len(texts), [None] * len(texts), has_text
        tail_probs = model.tail_probabilities(texts)
        target_probs = tail_probs[:, model.grades >= wanted_grade].max(
            axis=1, initial=0.0
        )
        expected_grades = tail_probs @ np.diff(model.grades, prepend=0)
        return (
            expected_grades,
            target_probs,
            has_text & (target_probs >= min_probability),
        )

    schema = "expected_grade double, tail_probability double, keep boolean"
    return with_struct_fields(
        docs, map_text_batches(score_batch, schema, to_utf8_bytes())
    )


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], limit: int
) -> np.ndarray:
    """Return the top ``limit`` features by G-test, sorted by feature hash.

    The test compares the grades of examples that have a feature with the overall distribution.
    """
    n_examples = sum(grade_counts.values())
    doc_freq = F.count("*")
    g_score = lit(0.0)
    for grade, count in sorted(grade_counts.items()):
        observed = count_if(col("grade") == grade)
        g_score += when(
            observed > 0, observed * log(observed / (doc_freq * count / n_examples))
        ).otherwise(0)
    top_features = (
        examples.select("grade", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(g_score.alias("evidence"))
        .orderBy(desc("evidence"), "feature")
        .limit(limit)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _extract_feature_lists(texts: list[bytes]) -> list[list[np.ndarray]]:
    text_indices, features = _deduplicate_pairs(*_extract_features(texts))
    return [np.split(features, np.searchsorted(text_indices, np.arange(1, len(texts))))]


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and 32-bit feature hashes, including duplicates."""
    words = TokenizedTexts(texts, LOWER_CASE_UNPUNCTUATED)
    word_to_text = lengths_to_parent_indices(words.counts)
    word_lengths = words.ends - words.starts
    text_indices = [word_to_text]
    hashes = [words.hashes]
    prefixes = words.beginnings(8)
    for prefix_length in STEM_BYTES:
        long_enough = np.flatnonzero(word_lengths >= prefix_length)
        text_indices.append(word_to_text[long_enough])
        hashes.append(
            (prefixes[long_enough] & (1 << 8 * prefix_length) - 1) * GOLDEN_RATIO_64
        )
    for stat_id, (values, bin_edges) in enumerate(
        _compute_text_statistics(texts, words), 1
    ):
        text_indices.append(np.arange(len(texts)))
        hashes.append(
            mix64((np.digitize(values, bin_edges) + (stat_id << 8)).astype(np.uint64))
        )
    return np.concatenate(text_indices), (np.concatenate(hashes) >> 32).astype(
        np.uint32
    )


def _compute_text_statistics(
    texts: list[bytes], words: TokenizedTexts
) -> list[tuple[np.ndarray, tuple]]:
    """Return the per-text values and the bin edges of each statistic."""
    n_words = np.maximum(words.counts, 1)
    word_bytes = np.diff(lengths_to_offsets(words.ends - words.starts)[words.offsets])
    text_indices, _ = _deduplicate_pairs(
        lengths_to_parent_indices(words.counts), words.hashes >> 32
    )
    lines_by_text = [text.split(b"\n") for text in texts]
    statistics = [
        (words.counts, WORD_COUNT_EDGES),
        (word_bytes / n_words, WORD_BYTES_EDGES),
        (
            np.bincount(text_indices, minlength=len(texts)) / n_words,
            DISTINCT_RATIO_EDGES,
        ),
        (
            np.array([len(set(lines)) / len(lines) for lines in lines_by_text]),
            DISTINCT_RATIO_EDGES,
        ),
    ]
    n_bytes = np.array([len(text) for text in texts])
    for char_class in map(str.encode, CHARACTER_CLASSES):
        n_other_bytes = np.array(
            [len(text.translate(None, char_class)) for text in texts]
        )
        statistics.append(
            ((n_bytes - n_other_bytes) / np.maximum(n_bytes, 1), CHARACTER_RATIO_EDGES)
        )
    return statistics


def _deduplicate_pairs(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (text index, 32-bit value) pairs."""
    pairs = np.sort(text_indices << 32 | values.astype(np.int64))
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
