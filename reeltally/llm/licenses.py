"""License detection by the Dice coefficient over word bigrams, using only Spark SQL functions.

A license is usually a small part of a document, so segments are compared as well as the full text:
every sentence, line and paragraph, every run of license-like lines, and every template-length
window that starts at one of the template's bigrams. A segment with ``a`` bigrams can reach a Dice
coefficient ``t`` with a template of ``b`` bigrams only if they share at least ``t / (2 - t)`` times
the larger of ``a`` and ``b``. That bound prunes most documents by their words, most segments by
their bigrams and most templates by their size, with no false negatives.

The templates are literals in the query plan, so the scan is a single pass with no join or shuffle.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reeltally.llm.documents import with_struct_fields
from reeltally.llm.license_texts import TEMPLATES

MAX_TEMPLATE_CHARS = 4_000_000

WORD_PATTERN = r"[\p{L}\p{N}]+"
PARAGRAPH_BREAK = r"\n\s*\n"
SENTENCE_BREAK = r"\n|[.!?]\s"
# Text normalization: drop articles and replace the British spelling.
STOP_WORDS = ("a", "an", "the")
SPELLING_VARIANTS = ("licenc", "licens")

TEMPLATES_TYPE = "array<struct<license: string, bigrams: array<string>, length: int>>"
MATCHES_TYPE = "array<struct<license: string, dice: double>>"
WINDOWS_TYPE = "array<struct<start: int, end: int, license: string, dice: double>>"
# Prevents floating-point rounding from tightening the pruning bound.
EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add ``licenses`` (sorted matching identifiers) and the best match's ``license`` and ``dice``.

    ``templates`` are (identifier, text) pairs. Case, punctuation and articles are ignored. Each
    text segment matches its most similar template if the score is at least ``min_dice``; ties go to
    the first identifier in sort order. A window matches its own template unless a better window
    overlaps most of it, which avoids false positives from near-identical licenses.

    Each row is scanned independently and in full, regardless of its id. If nothing matches, as for
    a null or empty text, the list is empty and the other two columns are null.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
        )
    catalog = _TemplateCatalog(docs.sparkSession, templates, min_dice)
    matches = when(catalog.may_match(col("text")), catalog.matches(col("text")))

    def summarize(doc_matches: Column) -> Column:
        best = _best_match(doc_matches)
        return struct(
            sort_array(array_distinct(doc_matches["license"])).alias("licenses"),
            best["license"].alias("license"),
            best["dice"].alias("dice"),
        )

    return with_struct_fields(
        docs, _evaluate_once(matches.otherwise(array().cast(MATCHES_TYPE)), summarize)
    )


class _TemplateCatalog:
    """Holds template bigrams as literals and builds the expressions that match text to them."""

    def __init__(
        self, spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
    ) -> None:
        texts = _nested_literal([text for _, text in templates], "array<string>")
        single_row_df = spark.range(1, numPartitions=1)
        sequences = single_row_df.select(transform(texts, _bigram_sequence)).first()[0]
        bigram_sets = [list(dict.fromkeys(sequence)) for sequence in sequences]
        records = [
            {"license": identifier, "bigrams": bigrams, "length": len(sequence)}
            for (identifier, _), bigrams, sequence in zip(
                templates, bigram_sets, sequences
            )
        ]
        self.min_dice = min_dice
        self.min_share = min_dice / (2 - min_dice) - EPSILON
        self.templates = _nested_literal(records, TEMPLATES_TYPE)
        self.all_bigrams = _nested_literal(
            sorted(set().union(*bigram_sets)), "array<string>"
        )
        key_pairs = sorted(set().union(*map(self._key_pairs, bigram_sets)))
        self.key_pairs = _nested_literal(key_pairs, "array<array<string>>")
        self.keywords = _nested_literal(
            sorted(set().union(*key_pairs)), "array<string>"
        )

    def _key_pairs(self, bigrams: list[str]) -> set[tuple[str, ...]]:
        """Return a template's longest bigrams as word pairs, enough that any match contains one."""
        max_missing = len(bigrams) - math.ceil(self.min_share * len(bigrams))
        longest = sorted(bigrams, key=len, reverse=True)[: max_missing + 1]
        return {tuple(bigram.split(" ")) for bigram in longest}

    def may_match(self, text: Column) -> Column:
        """Check whether the text contains both words of any key pair.

        This prefilter is far cheaper than computing the text's bigrams.
        """

        def has_key_pair(words: Column) -> Column:
            return exists(
                self.key_pairs,
                lambda pair: array_contains(words, pair[0])
                & array_contains(words, pair[1]),
            )

        return _evaluate_once(
            array_intersect(_tokenize(text), self.keywords), has_key_pair
        )

    def matches(self, text: Column) -> Column:
        """Return the best match for each text segment that has one."""
        segments = concat(
            array(text),
            split(text, PARAGRAPH_BREAK),
            split(text, "\n"),
            split(text, SENTENCE_BREAK),
            self._runs_of_legal_lines(text),
        )
        candidates = F.filter(
            array_distinct(segments), lambda segment: self.may_match(segment)
        )
        best = transform(
            candidates,
            lambda segment: _evaluate_once(
                _distinct_bigrams(segment), self._best_template
            ),
        )
        windows = _evaluate_once(_bigram_sequence(text), self._matching_windows)
        return concat(array_compact(best), _suppress_overlapping_matches(windows))

    def _matching_windows(self, sequence: Column) -> Column:
        """Return the windows of a bigram sequence that match their template."""

        def search(known_bigrams: Column) -> Column:
            def is_candidate(template: Column) -> Column:
                n_shared = F.size(array_intersect(template["bigrams"], known_bigrams))
                return (n_shared > 0) & (
                    n_shared >= self.min_share * F.size(template["bigrams"])
                )

            def search_at(positions: Column) -> Column:
                candidates = F.filter(self.templates, is_candidate)
                return transform(
                    candidates,
                    lambda template: self._windows(template, sequence, positions),
                )

            positions = transform(
                sequence,
                lambda bigram, i: when(array_contains(known_bigrams, bigram), i),
            )
            return flatten(_evaluate_once(array_compact(positions), search_at))

        return _evaluate_once(array_intersect(self.all_bigrams, sequence), search)

    def _windows(self, template: Column, sequence: Column, positions: Column) -> Column:
        """Return one template's matching windows, shifting back any that would overrun the text."""
        length = least(template["length"], F.size(sequence))

        def score_window(start: Column) -> Column:
            # Read by index, since a slice may copy the whole text's sequence first.
            indices = F.sequence(start, start + length - 1)
            bigrams = array_distinct(transform(indices, lambda i: sequence[i]))
            return struct(
                start.alias("start"),
                (start + length).alias("end"),
                template["license"].alias("license"),
                _evaluate_once(
                    bigrams, lambda x: _dice_coefficient(x, template["bigrams"])
                ).alias("dice"),
            )

        hit_positions = F.filter(
            positions, lambda i: array_contains(template["bigrams"], sequence[i])
        )
        starts = transform(hit_positions, lambda i: least(i, F.size(sequence) - length))
        windows = transform(array_distinct(starts), score_window)
        return F.filter(windows, lambda window: window["dice"] >= self.min_dice)

    def _runs_of_legal_lines(self, text: Column) -> Column:
        """Return runs of consecutive lines with at least half of each line's bigrams in templates."""

        def is_license_like(bigrams: Column) -> Column:
            return 2 * self._n_known(bigrams) >= F.size(bigrams)

        lines = transform(
            split(text, "\n"),
            lambda line: when(
                _evaluate_once(_distinct_bigrams(line), is_license_like), line
            ).otherwise("\n"),
        )
        return split(array_join(lines, " "), "\n")

    def _n_known(self, bigrams: Column) -> Column:
        return F.size(array_intersect(self.all_bigrams, bigrams))

    def _best_template(self, bigrams: Column) -> Column:
        size = F.size(bigrams)

        def has_compatible_size(template: Column) -> Column:
            return F.size(template["bigrams"]).between(
                size * self.min_share, size / self.min_share
            )

        def score_template(template: Column) -> Column:
            dice = _dice_coefficient(bigrams, template["bigrams"])
            return struct(template["license"].alias("license"), dice.alias("dice"))

        scored = transform(
            F.filter(self.templates, has_compatible_size), score_template
        )
        best = _best_match(
            F.filter(scored, lambda match: match["dice"] >= self.min_dice)
        )
        return when(
            (size > 0) & (self._n_known(bigrams) >= size * self.min_share), best
        )


def _tokenize(text: Column) -> Column:
    normalized = replace(lower(text), *map(lit, SPELLING_VARIANTS))
    return regexp_extract_all(normalized, lit(WORD_PATTERN), 0)


def _bigram_sequence(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return transform(
            next_words, lambda word, i: concat_ws(" ", get(words, i), word)
        )

    words = F.filter(_tokenize(text), lambda word: ~word.isin(*STOP_WORDS))
    return _evaluate_once(words, to_bigrams)


def _distinct_bigrams(text: Column) -> Column:
    return array_distinct(_bigram_sequence(text))


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * F.size(array_intersect(left, right)) / (F.size(left) + F.size(right))


def _suppress_overlapping_matches(windows: Column) -> Column:
    """Return matches for windows not mostly overlapped by a better one, using a single sweep."""

    def sort_key(window: Column) -> Column:
        keys = {"rank": -window["dice"], "license": window["license"], "window": window}
        return struct(*(key.alias(name) for name, key in keys.items()))

    def suppresses(window: Column, other: Column) -> Column:
        overlap = least(window["end"], other["end"]) - greatest(
            window["start"], other["start"]
        )
        return (2 * overlap > other["end"] - other["start"]) & (
            sort_key(window) < sort_key(other)
        )

    def to_match(window: Column) -> Column:
        return struct(window["license"].alias("license"), window["dice"].alias("dice"))

    def add_matches(state: Column, closed: Column) -> Column:
        return array_union(state["found"], transform(closed, to_match))

    def update_state(state: Column, new: Column) -> Column:
        closed = F.filter(state["open"], lambda old: old["end"] <= new["start"])
        still_open = F.filter(
            state["open"],
            lambda old: (old["end"] > new["start"]) & ~suppresses(new, old),
        )
        next_state = struct(
            add_matches(state, closed).alias("found"),
            concat(still_open, array(new)).alias("open"),
        )
        return when(
            exists(state["open"], lambda old: suppresses(old, new)), state
        ).otherwise(next_state)

    initial_state = struct(
        array().cast(MATCHES_TYPE).alias("found"),
        array().cast(WINDOWS_TYPE).alias("open"),
    )
    return aggregate(
        sort_array(windows),
        initial_state,
        update_state,
        lambda state: add_matches(state, state["open"]),
    )


def _best_match(matches: Column) -> Column:
    def sort_key(match: Column) -> Column:
        return struct((-match["dice"]).alias("rank"), match.alias("match"))

    return array_min(transform(matches, sort_key))["match"]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def _nested_literal(value: list, schema: str) -> Column:
    """Build a nested literal in one call instead of one call per element."""
    return from_json(lit(json.dumps(value)), schema)
