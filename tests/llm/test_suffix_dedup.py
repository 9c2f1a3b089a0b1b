import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from reeltally.llm.suffix_dedup import remove_repeated_bytes
from reeltally.llm.suffix_order import longest_previous_factors
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    apply_random_edits,
    create_dataframe,
    generate_overlapping_corpus,
    generate_text,
    with_conflicting_columns,
)


def summary(deduped_df):
    return deduped_df.select("doc_id", "n_bytes", "n_removed", size("spans"), "kept")


@settings(deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 80), st.integers(1, 6))
def test_factors_are_longest_matches_with_previous_rows(seed, n_rows, n_columns):
    rng = np.random.default_rng(seed)
    groups = rng.integers(0, 2, n_rows)
    starts = rng.integers(0, n_columns, n_rows)
    ends = rng.integers(n_columns, 13, n_rows)
    columns = np.arange(12)
    text = rng.choice(
        np.array([0, 1, 200], np.uint8), (n_rows, 12), p=[0.15, 0.7, 0.15]
    )
    text *= (starts[:, None] <= columns) & (columns < ends[:, None])
    factors = longest_previous_factors(text, groups, starts, ends, n_columns)
    for column in range(n_columns):
        suffixes = [
            bytes(row[column:end]) * int(start <= column)
            for row, start, end in zip(text, starts, ends)
        ]
        for row, suffix in enumerate(suffixes):
            prev_suffixes = (
                suffixes[prev_row]
                for prev_row in range(row)
                if groups[prev_row] == groups[row]
            )
            max_prefix_length = max(
                (
                    len(commonprefix([suffix, prev_suffix]))
                    for prev_suffix in prev_suffixes
                ),
                default=0,
            )
            assert factors[row, column] == max_prefix_length


@pytest.mark.parametrize(("min_bytes", "crowd"), [(100, 4096), (100, 3), (20, 5)])
def test_edge_cases_match_brute_force_regardless_of_anchor_splitting(
    spark, min_bytes, crowd
):
    docs = generate_overlapping_corpus(crowd)
    docs += [
        (None, docs[0][1]),
        (9_000, "\0" * 300),
        (9_001, "ab" * 50),
        (9_002, "ab" * 50 + "a"),
    ]
    deduped_df = remove_repeated_bytes(
        with_conflicting_columns(create_dataframe(spark, docs)), min_bytes, crowd=crowd
    )
    assert_rows_equal(summary(deduped_df), brute_force.repeated_bytes(docs, min_bytes))


def test_very_long_texts_match_brute_force(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000, "cc")
    docs = [
        (1, long_text),
        (2, "shifted " + apply_random_edits(rng, long_text, 200)),
        (3, "x" * 1_000_000),
    ]
    assert_rows_equal(
        summary(remove_repeated_bytes(create_dataframe(spark, docs))),
        brute_force.repeated_bytes(docs),
    )


def test_match_requires_full_window_within_one_document(spark):
    text = generate_text(random.Random(2), 40)[:150]
    docs = [
        (1, text[:75]),
        (2, text[75:]),
        (3, text),
        (4, text[:99]),
        (5, f"<{text[:100]}>"),
    ]
    deduped_df = remove_repeated_bytes(create_dataframe(spark, docs)).filter(
        "n_removed > 0"
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "spans", "kept"),
        [(5, [{"start": 1, "end": 101}], b"<>")],
    )


def test_documents_are_keyed_by_id_and_text(spark):
    first_text, second_text = (
        generate_text(random.Random(seed), 40)[:120] for seed in (3, 4)
    )
    docs = [
        (1, first_text),
        (1, first_text),
        (2, first_text),
        (2, first_text),
        (3, f"{second_text}!"),
        (3, f"{second_text}?"),
    ]
    deduped_df = remove_repeated_bytes(create_dataframe(spark, docs)).select(
        "doc_id", "n_removed"
    )
    assert_rows_equal(
        deduped_df, [(1, 0), (1, 0), (2, 120), (2, 120), (3, 0), (3, 120)]
    )


def test_whole_characters_option_removes_partially_matched_characters(spark):
    # In UTF-8, é and © share their last byte, and ä and ö share their first byte.
    shared_text = generate_text(random.Random(5), 40)
    docs_df = create_dataframe(
        spark, [(1, f"é{shared_text}ä"), (2, f"<©{shared_text}ö>")]
    )
    for whole_characters, expected_bytes in ((False, b"<\xc2\xb6>"), (True, b"<>")):
        deduped_df = remove_repeated_bytes(docs_df, whole_characters=whole_characters)
        assert_rows_equal(
            deduped_df.filter("doc_id = 2").select("kept"), [(expected_bytes,)]
        )


def test_handles_empty_and_duplicate_free_tables(spark):
    for docs in ([], [(1, None), (2, generate_text(random.Random(6), 50))]):
        assert_rows_equal(
            summary(remove_repeated_bytes(create_dataframe(spark, docs))),
            brute_force.repeated_bytes(docs),
        )
