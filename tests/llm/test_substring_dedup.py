import random

import pytest

from reeltally.llm.substring_dedup import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    apply_random_edits,
    create_dataframe,
    generate_overlapping_corpus,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


@pytest.mark.parametrize("min_words", [2, 13])
def test_long_edge_case_and_duplicate_rows_match_brute_force(spark, min_words):
    rng = random.Random(1)
    docs = generate_overlapping_corpus(min_words)
    long_text = generate_text(rng, 10_000 * min_words)
    docs += [
        (None, docs[0][1]),
        (None, docs[1][1]),
        (docs[90][0], docs[3][1]),
        *docs[:20],
    ]
    docs += [
        (9_000, long_text),
        (9_001, apply_random_edits(rng, long_text, 50)),
        (9_002, "x" * 2_000_000),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(create_dataframe(spark, docs)),
        min_words,
        keep_layout=False,
    )
    assert_rows_equal(
        deduped_df.select(*RESULT_COLUMNS),
        brute_force.repeated_passages(docs, min_words),
    )


def test_finds_match_crossing_greedy_factor_boundary(spark):
    docs = [
        (1, "a b c d e"),
        (2, "x d e f y"),
        (3, "Z\na b c d e f\n\tg  h"),
        (4, "k l m k l m"),
    ]
    deduped_df = remove_repeated_passages(
        create_dataframe(spark, docs), min_words=3
    ).filter("doc_id > 2")
    expected_factors = [
        {"start": 1, "length": 5, "source_id": 1, "source_start": 0},
        {"start": 4, "length": 3, "source_id": 2, "source_start": 1},
    ]
    assert_rows_equal(
        deduped_df.select("kept_text", "factors"),
        [("Z\ng  h", expected_factors), ("k l m k l m", [])],
    )


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    docs = [
        (
            doc_id,
            f"{generate_text(rng, 15)} {passage * (doc_id % 3 == 1)} {generate_text(rng, 15)}",
        )
        for doc_id in range(3_000)
    ]
    deduped_df = remove_repeated_passages(
        create_dataframe(spark, docs), keep_layout=False
    )
    assert_rows_equal(
        deduped_df.select(*RESULT_COLUMNS), brute_force.repeated_passages(docs)
    )


def test_handles_empty_table_and_null_text(spark):
    assert_rows_equal(remove_repeated_passages(create_dataframe(spark, [])), [])
    assert_rows_equal(
        remove_repeated_passages(create_dataframe(spark, [(1, None)])).select(
            *RESULT_COLUMNS
        ),
        [(1, 0, 0, "")],
    )
