import random

import pytest

from reeltally.llm.language_id import drop_rejected, fit_dictionaries, identify_language
from tests.llm.corpora import (
    SYLLABLES,
    assert_rows_equal,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
PREDICTION_COLUMNS = ("lang_pred", "margin", "rejected")


def generate_labelled_docs(seed, n_docs, n_words):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=(8, 1, 1), k=n_docs)
    return [
        (doc_id, generate_text(rng, n_words, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [(None, None, "xx"), (1, "12 34", "xx"), (2, "no label", None)]
    return fit_dictionaries(
        with_conflicting_columns(
            create_dataframe(
                spark,
                generate_labelled_docs(1, 300, 80) + invalid_rows,
                LABELLED_DOCS_SCHEMA,
            )
        )
    )


def test_identifies_language_of_unseen_short_long_and_duplicate_texts(
    spark, dictionaries
):
    docs = generate_labelled_docs(2, 200, 25) + generate_labelled_docs(3, 2, 200_000)
    uppercase_docs = [
        (None, text.upper().replace(" ", "!! "), lang) for _, text, lang in docs[:30]
    ]
    docs += uppercase_docs + docs[:5]
    predictions_df = identify_language(
        with_conflicting_columns(create_dataframe(spark, docs, LABELLED_DOCS_SCHEMA)),
        dictionaries,
    )
    expected = [(doc_id, lang, False) for doc_id, _, lang in docs]
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred", "rejected"), expected
    )


def test_three_word_texts_are_identified_and_not_rejected(spark, dictionaries):
    predictions_df = identify_language(
        create_dataframe(
            spark, generate_labelled_docs(5, 300, 3), LABELLED_DOCS_SCHEMA
        ),
        dictionaries,
    )
    assert (
        predictions_df.filter("lang_pred = lang AND NOT rejected").count() >= 0.98 * 300
    )


def test_fit_dictionaries_ignores_ids_duplicates_and_invalid_rows(spark, dictionaries):
    rows = [
        (None, text, lang)
        for _, text, lang in reversed(generate_labelled_docs(1, 300, 80))
    ]
    assert (
        fit_dictionaries(
            create_dataframe(spark, rows + rows[:1] * 500, LABELLED_DOCS_SCHEMA)
        )
        == dictionaries
    )


@pytest.mark.parametrize("n_texts", [15, 300])
def test_rare_labels_do_not_shrink_other_dictionaries(spark, n_texts):
    rows = generate_labelled_docs(1, n_texts, 80)
    rare_rows = [(None, f"stray {letter * 4}", f"x{letter}") for letter in "abcde"]
    baseline = fit_dictionaries(create_dataframe(spark, rows, LABELLED_DOCS_SCHEMA))
    with_rare_labels = fit_dictionaries(
        create_dataframe(spark, rows + rare_rows, LABELLED_DOCS_SCHEMA)
    )
    assert with_rare_labels == baseline | {
        lang: f" {text} ".encode() for _, text, lang in rare_rows
    }


def test_fit_dictionaries_enforces_sample_limits(spark):
    docs_df = create_dataframe(
        spark, generate_labelled_docs(1, 300, 80), LABELLED_DOCS_SCHEMA
    )
    small_dictionaries = fit_dictionaries(
        docs_df, excerpts_per_language=3, excerpt_chars=20
    )
    assert (
        sum(
            len(content.decode(errors="ignore"))
            for content in small_dictionaries.values()
        )
        <= 3 * 3 * 22
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_dictionaries(docs_df, max_languages=2)


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    docs_df = create_dataframe(spark, [(1, None), (2, ""), (3, " 12 ?! 🙂")])
    assert_rows_equal(
        identify_language(docs_df, dictionaries).select(*PREDICTION_COLUMNS),
        [("und", 0.0, True)] * 3,
    )


def test_unknown_language_is_rejected_with_zero_margin(spark, dictionaries):
    docs = [
        (1, "Это совсем другой язык"),
        (2, None),
        (None, generate_text(random.Random(4), 30)),
    ]
    docs_df = with_conflicting_columns(create_dataframe(spark, docs))
    assert_rows_equal(
        identify_language(docs_df, dictionaries)
        .filter("doc_id = 1")
        .select(*PREDICTION_COLUMNS),
        [("aa", 0.0, True)],
    )
    for known_dictionaries in (dictionaries, {"aa": dictionaries["aa"]}):
        accepted_df = drop_rejected(docs_df, known_dictionaries)
        assert accepted_df.columns == docs_df.columns
        assert_rows_equal(
            accepted_df.select("doc_id", "text", "rejected"), [(*docs[2], "extra")]
        )


def test_empty_tables(spark, dictionaries):
    assert fit_dictionaries(create_dataframe(spark, [], LABELLED_DOCS_SCHEMA)) == {}
    assert_rows_equal(identify_language(create_dataframe(spark, []), dictionaries), [])
    assert_rows_equal(
        identify_language(create_dataframe(spark, [(1, "text")]), {}).select(
            *PREDICTION_COLUMNS
        ),
        [("und", 0.0, True)],
    )
