import random

import pytest
from pyspark.sql.functions import count, count_if

from reeltally.llm import components, jaccard_join
from reeltally.llm.components import connected_components
from reeltally.llm.jaccard_join import drop_near_duplicates, jaccard_components
from reeltally.sources.scratch import Workspace
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    apply_random_edits,
    create_dataframe,
    generate_overlapping_corpus,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def test_long_edge_case_and_duplicate_rows_match_brute_force(spark):
    rng = random.Random(1)
    docs = generate_overlapping_corpus(1)
    long_text = generate_text(rng, 150_000)
    docs += [(None, docs[0][1]), (None, "alone"), (docs[1][0], docs[2][1]), *docs[:5]]
    docs += [(9_000, long_text), (9_001, apply_random_edits(rng, long_text, 100))]
    # A Jaccard similarity of 3/4 is exactly at the threshold, and 2/3 is below it.
    docs += [
        (9_002, "a b c d e f g"),
        (9_003, "A b c d e f g h"),
        (9_004, "a b c d e f"),
    ]
    result_df = jaccard_components(
        with_conflicting_columns(create_dataframe(spark, docs)), count_links=True
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), brute_force.cluster_by_jaccard(docs)
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_preserves_links_in_clusters_and_chains_spanning_many_groups(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard_join, "GROUP_NODES", 8)
    rng = random.Random(2)
    base_text = generate_text(rng, 100)
    chain_words = generate_text(rng, 900).split()
    texts = [
        apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(200)
    ] + [base_text] * 100
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 800, 10)]
    docs = list(zip(rng.sample(range(1_000), len(texts)), texts))
    columns = RESULT_COLUMNS[: 3 + count_links]
    result_df = jaccard_components(
        create_dataframe(spark, docs), count_links=count_links
    ).select(*columns)
    assert_rows_equal(
        result_df, [row[: len(columns)] for row in brute_force.cluster_by_jaccard(docs)]
    )


def test_cluster_comparisons_scale_linearly_with_group_count(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_NODES", 4)
    pair_counts = []
    original_compare_groups = jaccard_join._compare_groups

    def compare_groups_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare_groups(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_compare_groups", compare_groups_spy)
    base_text = generate_text(random.Random(3), 100)
    result_df = jaccard_components(
        create_dataframe(
            spark, [(doc_id, f"{base_text} {doc_id}") for doc_id in range(800)]
        )
    )
    assert_rows_equal(
        result_df.groupBy("component_id").agg(count_if("kept"), count("*")),
        [(0, 1, 800)],
    )
    assert sum(pair_counts) <= 2 * 800 / 4


def test_keeps_one_row_per_component_and_preserves_columns(spark, settings, capsys):
    text = generate_text(random.Random(4), 60)
    expected = [(2, text), (2, "other words"), (7, None), (8, None), (None, "no id")]
    input_df = with_conflicting_columns(
        create_dataframe(
            spark, [*expected, (2, text), (5, f"{text} more"), (None, text)]
        )
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deduplicated_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_empty_table(spark):
    assert_rows_equal(jaccard_components(create_dataframe(spark, [])), [])


@pytest.mark.parametrize("edges_per_task", [1, 1_000])
def test_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "CONTRACTED_EDGES", edges_per_task)
    path = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    edges_df = create_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in (*range(201, 300), 999)
    ]
    with Workspace(spark) as workspace:
        assert_rows_equal(connected_components(edges_df, workspace), expected)
