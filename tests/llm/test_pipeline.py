import random

import pytest

import corpus_pipeline
from reeltally.llm import bpe
from reeltally.llm.bpe_vocabulary import load_vocabulary
from reeltally.sources.scratch import materialize
from tests.llm.corpora import (
    SYLLABLES,
    assert_rows_equal,
    apply_random_edits,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"
BENCHMARK_ITEM_TEXT = generate_text(random.Random(1), 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    create_dataframe(
        spark, [(1, BENCHMARK_ITEM_TEXT)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def make_document_row(doc_id, text, lang="aa"):
    return doc_id, text, lang, None if text is None else len(text)


def test_each_stage_affects_only_its_target_rows(spark, data_dir):
    rng = random.Random(2)
    clean_rows = [
        make_document_row(doc_id, generate_text(rng, 150, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 15)
    ]
    clean_rows += [
        make_document_row(None, generate_text(rng, 80), None),
        make_document_row(50, generate_text(rng, 200_000)),
    ]
    source_text = clean_rows[0][1]
    unique_text = generate_text(rng, 200)
    unknown_language_rows = [
        make_document_row(60, None),
        make_document_row(61, ""),
        make_document_row(62, "Это другой язык", None),
    ]
    duplicate_rows = [
        make_document_row(70, source_text),
        make_document_row(71, apply_random_edits(rng, source_text, 2)),
        clean_rows[1],
    ]
    overlapping_rows = [
        make_document_row(80, f"{unique_text}[{source_text[:400]}]"),
        make_document_row(81, source_text[100:350]),
    ]
    trimmed_rows = [make_document_row(80, f"{unique_text}[]")]
    contaminated_rows = [
        make_document_row(90, f"{generate_text(rng, 100)} {BENCHMARK_ITEM_TEXT}")
    ]
    input_rows = (
        clean_rows
        + unknown_language_rows
        + duplicate_rows
        + overlapping_rows
        + contaminated_rows
    )
    expected_by_stage = [
        clean_rows + duplicate_rows + overlapping_rows + contaminated_rows,
        clean_rows + overlapping_rows + contaminated_rows,
        clean_rows + trimmed_rows + contaminated_rows,
        clean_rows + trimmed_rows,
    ]

    docs_df = with_conflicting_columns(
        create_dataframe(spark, input_rows, DOCUMENTS_SCHEMA)
    )
    input_dtypes = docs_df.dtypes
    extra_values = ("extra",) * (len(docs_df.columns) - 4)
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        assert_rows_equal(docs_df, [row + extra_values for row in expected])
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert tokens_df.filter("lossless").count() == len(expected)

    create_dataframe(spark, input_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    decoded_df = bpe.decode(corpus_pipeline.run(spark, data_dir), load_vocabulary())
    assert_rows_equal(
        decoded_df.select("doc_id", "decoded"), [row[:2] for row in expected]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_only_language_id_drops_rows_without_text(spark, data_dir, name, stage):
    docs_df = create_dataframe(
        spark,
        [make_document_row(None, None, None), make_document_row(1, "")],
        DOCUMENTS_SCHEMA,
    )
    expected = [] if name == "language_id" else [(None,), (1,)]
    assert_rows_equal(stage(spark, docs_df, data_dir).select("doc_id"), expected)


def test_empty_table(spark, data_dir):
    create_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), [])
