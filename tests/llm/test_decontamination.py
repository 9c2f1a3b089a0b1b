import random

from reeltally.llm import decontamination
from reeltally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    generate_overlapping_corpus,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids")


def assert_matches_brute_force(spark, docs, items, width=13):
    result_df = find_contamination(
        with_conflicting_columns(create_dataframe(spark, docs)),
        with_conflicting_columns(create_dataframe(spark, items, ITEMS_SCHEMA)),
        width,
    )
    assert_rows_equal(
        result_df.select(*RESULT_COLUMNS), brute_force.contamination(docs, items, width)
    )


def build_benchmark_items(docs):
    rng = random.Random(1)
    passages = (
        text.split()[3 : 3 + rng.choice((1, 2, 3, 7, 12, 13, 14, 40))]
        for _, text in docs[:40]
    )
    return [(item_id, ", ".join(passage)) for item_id, passage in enumerate(passages)]


def test_long_edge_case_and_duplicate_rows_match_brute_force(spark):
    docs = generate_overlapping_corpus(1)
    items = build_benchmark_items(docs)
    items += [
        (50, None),
        (51, ""),
        (52, "?!"),
        (None, docs[60][1]),
        (3, docs[61][1]),
        *items[:5],
    ]
    docs += [
        (None, docs[0][1]),
        (None, docs[1][1]),
        (docs[2][0], docs[3][1]),
        *docs[:5],
    ]
    docs.append(
        (9_000, f"{generate_text(random.Random(2), 200_000, 'cc')} {docs[0][1]}")
    )
    assert_matches_brute_force(spark, docs, items)


def test_saturated_prefilter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    docs = generate_overlapping_corpus(3, 60)
    assert_matches_brute_force(spark, docs, build_benchmark_items(docs), width=5)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = "a b c d e f g h i j k l m"
    docs = [
        (1, item.upper() + " x" * 247),
        (2, item + " x" * 248),
        (3, item[:-2]),
        (4, None),
    ]
    docs += [(None, item), (None, "clean"), (1, "clean")]
    input_df = with_conflicting_columns(create_dataframe(spark, docs))
    clean_df = drop_contaminated(
        input_df, create_dataframe(spark, [(7, item)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == input_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), docs[1:4] + docs[5:])


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "a b c")])
    assert_matches_brute_force(spark, [(1, "a b c")], [])
