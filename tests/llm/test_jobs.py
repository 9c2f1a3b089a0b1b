"""Test the jobs on realistic tables against reference SQL, brute-force results or labels."""

import html
import random
import re
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col

from reeltally.llm import jobs, jobs_sql, tables
from reeltally.llm.quality import fit_quality_model, score_quality
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import assert_rows_equal, create_dataframe, generate_text


def stored(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.decontamination, jobs_sql.DECONTAMINATION_SQL),
        (jobs.jaccard_join, jobs_sql.JACCARD_JOIN_SQL),
        (jobs.substring_dedup, jobs_sql.SUBSTRING_DEDUP_SQL),
    ],
    ids=["decontamination", "jaccard_join", "substring_dedup"],
)
def test_job_matches_reference_sql(spark, given_dir, job, sql):
    with duckdb.connect() as db:
        for table in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {table} AS FROM '{given_dir}/{table}.parquet'")
        assert_same_rows(job(spark, given_dir), db.sql(sql).to_arrow_table())


def test_jaccard_join_counts_all_links_in_large_cluster(spark, tmp_path):
    text = generate_text(random.Random(1), 80)
    docs = [
        *((doc_id, f"{text} {doc_id}") for doc_id in range(400)),
        (400, "on its own"),
    ]
    create_dataframe(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = jobs.jaccard_join(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert_rows_equal(
        result_df, [*((doc_id, 0, 399) for doc_id in range(400)), (400, 400, 0)]
    )


def test_suffix_dedup_matches_brute_force(spark, given_dir):
    expected = brute_force.repeated_bytes(
        stored(given_dir, "documents", "doc_id", "text")
    )
    digests = [
        (*counts, sha256(kept_bytes).hexdigest()) for *counts, kept_bytes in expected
    ]
    assert_rows_equal(jobs.suffix_dedup(spark, given_dir), digests)


def test_bpe_round_trip_is_lossless(spark, given_dir):
    docs = stored(given_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, sha256(brute_force.encode_text(text)).hexdigest())
        for doc_id, text in docs
    ]
    assert_rows_equal(
        jobs.bpe_round_trip(spark, given_dir).select("doc_id", "decoded_sha256"),
        expected,
    )


def test_html_extraction_returns_article_text(spark, given_dir):
    expected = []
    for page_id, url, page in stored(given_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(jobs.html_extraction(spark, given_dir), expected)


def test_language_id_is_accurate_on_held_out_documents(spark, given_dir):
    predictions_df = jobs.language_id(spark, given_dir).join(
        tables.read(spark, given_dir, "documents"), "doc_id"
    )
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    assert predictions_df.filter("held_out").agg(avg(is_correct)).first()[0] >= 0.99


def test_quality_model_keeps_good_and_rejects_bad_held_out_documents(spark, given_dir):
    docs_df = tables.read(spark, given_dir, "documents")
    ratings_df = jobs.labels_to_grades(tables.read(spark, given_dir, "labels"))
    model = fit_quality_model(docs_df, ratings_df.filter("doc_id % 4 > 0"))
    scored_df = score_quality(docs_df, model, jobs.GOOD).join(
        ratings_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("grade").agg(avg(col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates[jobs.GOOD] >= 0.95
        and max(keep_rates[jobs.TOXIC], keep_rates[jobs.LOW_QUALITY]) <= 0.2
    )


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (jobs.quality_classifier, "documents", "doc_id"),
        (jobs.license_scan, "documents", "doc_id"),
        (jobs.embedding_dedup, "embeddings", "vec_id"),
    ],
)
def test_job_returns_one_row_per_input_row(spark, given_dir, job, table, key):
    assert_rows_equal(job(spark, given_dir).select(key), stored(given_dir, table, key))
