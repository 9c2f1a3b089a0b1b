"""Test the relay stages that only very large corpora need, using low limits to trigger them."""

import pytest
from pyspark.sql.functions import size

from reeltally.llm import corpus_counts, packets, substring_dedup, suffix_dedup
from reeltally.llm.jaccard_join import jaccard_components
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    generate_overlapping_corpus,
)

DOCS = generate_overlapping_corpus(7)


@pytest.fixture(autouse=True)
def many_small_parts(monkeypatch):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(corpus_counts, "SHARD_BYTES", 3_000)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 3_000)
    monkeypatch.setattr(substring_dedup, "COMBINED_BYTES", 3_000)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 3_000)


def test_jaccard_components_with_relay_match_brute_force(spark):
    result_df = jaccard_components(create_dataframe(spark, DOCS)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(
        result_df, [row[:3] for row in brute_force.cluster_by_jaccard(DOCS)]
    )


def test_substring_dedup_with_relay_matches_brute_force(spark, plans):
    deduped_df = substring_dedup.remove_repeated_passages(
        create_dataframe(spark, DOCS), keep_layout=False
    )
    result_df = deduped_df.select("doc_id", "n_words", "n_removed", "kept_text")
    assert_rows_equal(result_df, brute_force.repeated_passages(DOCS))
    assert max(plan.count("FlatMapGroupsInArrow") for plan in plans) == 3


def test_suffix_dedup_with_relay_matches_brute_force(spark):
    deduped_df = suffix_dedup.remove_repeated_bytes(create_dataframe(spark, DOCS))
    result_df = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", size("spans"), "kept"
    )
    assert_rows_equal(result_df, brute_force.repeated_bytes(DOCS))
