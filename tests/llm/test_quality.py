import random

import numpy as np
import pytest

from reeltally.llm.ordinal_regression import fit_cumulative_link
from reeltally.llm.quality import fit_quality_model, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id long, grade int"
GRADES = (1, 3, 5)


def generate_graded_text(rng, grade, n_words=120):
    """Generate text for a quality grade.

    Grade 1 ends in a made-up insult with a random suffix, grade 3 is uppercase with
    exclamation marks, and grade 5 is unmodified.
    """
    text = generate_text(rng, n_words)
    insult = f"zorblat{generate_text(rng, 1)}"
    return {1: f"{text} {insult}", 3: text.upper().replace(" ", "!! "), 5: text}[grade]


def generate_docs_and_ratings(seed, n_docs):
    rng = random.Random(seed)
    grades = rng.choices(GRADES, weights=(1, 1, 4), k=n_docs)
    return [
        (doc_id, generate_graded_text(rng, grade))
        for doc_id, grade in enumerate(grades)
    ], list(enumerate(grades))


@pytest.fixture(scope="module")
def model(spark):
    docs, ratings = generate_docs_and_ratings(1, 600)
    docs += [(None, "no id"), (700, None), *docs[:9]]
    ratings += [(None, 5), (3, None), (700, 3), (800, 1), *ratings[:9]]
    training_dfs = with_conflicting_columns(
        create_dataframe(spark, docs)
    ), with_conflicting_columns(create_dataframe(spark, ratings, RATINGS_SCHEMA))
    return fit_quality_model(*training_dfs, max_examples=500)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.random((20_000, 4)) < 0.3
    weights = [1.5, -2, 0, 0.5]
    thresholds = [-1, 0.2, 2]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(*np.nonzero(features), levels, 4, penalty=1.0)
    assert np.concatenate(fitted_params) == pytest.approx(weights + thresholds, abs=0.1)


def test_predicts_grades_of_unseen_documents(spark, model):
    docs, ratings = generate_docs_and_ratings(2, 300)
    scores = (
        score_quality(create_dataframe(spark, docs), model, wanted_grade=5)
        .toArrow()
        .sort_by("doc_id")
    )
    grades = np.array(ratings)[:, 1]
    assert tuple(model.grades) == GRADES and model.thresholds[0] < model.thresholds[1]
    assert np.mean(scores["keep"].to_numpy() == (grades == 5)) >= 0.98
    assert np.abs(scores["expected_grade"].to_numpy() - grades).mean() < 0.3


def test_scores_long_edge_case_and_duplicate_rows_independently(spark, model):
    long_text = generate_graded_text(random.Random(3), 1, 200_000)
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    rows = score_quality(
        with_conflicting_columns(create_dataframe(spark, docs)), model, wanted_grade=5
    ).collect()
    assert len(rows) == len(docs)
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1 for row in rows
    )
    assert not any(row.keep for row in rows if row.doc_id in (None, 0, 1, 2))
    assert len({row.expected_grade for row in rows if row.doc_id is None}) == 1


def test_conflicting_ratings_use_lowest_and_single_grade_has_probability_one(spark):
    docs_df = create_dataframe(spark, [(1, "some text")])
    model = fit_quality_model(
        docs_df, create_dataframe(spark, [(1, 2), (1, 4)], RATINGS_SCHEMA)
    )
    assert_rows_equal(
        score_quality(docs_df, model, wanted_grade=2),
        [(1, "some text", 2.0, 1.0, True)],
    )
    assert_rows_equal(
        score_quality(docs_df, model, wanted_grade=3),
        [(1, "some text", 2.0, 0.0, False)],
    )


def test_empty_tables(spark, model):
    docs_df = create_dataframe(spark, [(1, "some text")])
    assert (
        fit_quality_model(docs_df, create_dataframe(spark, [], RATINGS_SCHEMA)) is None
    )
    assert_rows_equal(
        score_quality(docs_df, None, 5), [(1, "some text", None, None, True)]
    )
    assert_rows_equal(score_quality(create_dataframe(spark, []), model, 5), [])
