import random
import re
from itertools import pairwise

import pytest

from reeltally.llm.license_texts import MIT_TEXT, TEMPLATES
from reeltally.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    apply_random_edits,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return list(pairwise(word for word in words if word not in ("a", "an", "the")))


def build_full_and_window_sets(doc_bigrams, template_bigrams):
    max_start = max(0, len(doc_bigrams) - len(template_bigrams))
    starts = {
        min(index, max_start)
        for index, bigram in enumerate(doc_bigrams)
        if bigram in template_bigrams
    }
    return [
        set(doc_bigrams),
        *(set(doc_bigrams[start : start + len(template_bigrams)]) for start in starts),
    ]


def find_best_template_match(text, min_dice):
    doc_bigrams = bigrams(text)
    candidates = [(name, bigrams(template)) for name, template in TEMPLATES]
    negated_dice, name = min(
        (
            -2
            * len(window & set(template_bigrams))
            / (len(window) + len(set(template_bigrams))),
            name,
        )
        for name, template_bigrams in candidates
        for window in build_full_and_window_sets(doc_bigrams, template_bigrams)
    )
    return (name, -negated_dice) if -negated_dice >= min_dice else (None, None)


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(1)
    # Synthetic corrupted license texts. Each is a single sentence, so only windowing splits it.
    normalized_texts = [" ".join(re.findall(r"\w+", text)) for _, text in TEMPLATES]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 1 + len(text) // 40))
        for text in normalized_texts
    ]
    texts += [text[rng.randrange(len(text) // 2) :] for text in normalized_texts]
    result_df = scan_licenses(
        create_dataframe(spark, list(enumerate(texts))), min_dice=min_dice
    )
    expected = [
        (doc_id, *find_best_template_match(text, min_dice))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(result_df.select("doc_id", "license", "dice"), expected)


def test_detects_licenses_embedded_in_other_text(spark):
    rng = random.Random(2)
    commented_license = "\n".join(f"# {line}\n#" for line in MIT_TEXT.splitlines())
    cases = [
        (
            f"{generate_text(rng, 300)}\n{commented_license}\n{generate_text(rng, 300)}",
            ["MIT"],
        ),
        (
            f"{generate_text(rng, 200_000)}. LICENCED under the CC BY-NC 4.0! {generate_text(rng, 9)}",
            ["CC-BY-NC-4.0"],
        ),
        (
            "Released under the ISC License.\nSPDX-License-Identifier: GPL-2.0",
            ["GPL-2.0", "ISC"],
        ),
        ("The licensed taxi parked under the bridge, in a reserved space.", []),
    ]
    result_df = scan_licenses(
        create_dataframe(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    expected = [
        (doc_id, names, min(names, default=None))
        for doc_id, (_, names) in enumerate(cases)
    ]
    assert_rows_equal(result_df.select("doc_id", "licenses", "license"), expected)


def test_detects_inline_licenses_without_matching_similar_templates(spark):
    rng = random.Random(3)

    def embed_in_line(*texts):
        return " ".join(
            " ".join([generate_text(rng, 300), *texts, generate_text(rng, 300)]).split()
        )

    cases = [(embed_in_line(text), [name]) for name, text in TEMPLATES]
    cases += [
        (embed_in_line(first_text, second_text), sorted({first_name, second_name}))
        for (first_name, first_text), (second_name, second_text) in pairwise(
            TEMPLATES[:14]
        )
    ]
    cases += [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("It is released under the ISC License and " * 3_000, ["ISC"]),
    ]
    result_df = scan_licenses(
        create_dataframe(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
        )
    )
    expected = [(doc_id, names, 1.0) for doc_id, (_, names) in enumerate(cases)]
    assert_rows_equal(result_df.select("doc_id", "licenses", "dice"), expected)


def test_handles_edge_cases_duplicates_and_tied_templates(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Free for all"),
        (1, "free, for all"),
        (1, "free, for all"),
    ]
    templates = [("second", "free for all"), ("first", "Free for all."), ("blank", "")]
    result_df = scan_licenses(
        with_conflicting_columns(create_dataframe(spark, docs)), templates
    )
    expected = [(doc_id, [], None, None) for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [(doc_id, ["first"], "first", 1.0) for doc_id in (None, 1, 1)]
    assert_rows_equal(
        result_df.select("doc_id", "licenses", "license", "dice"), expected
    )


def test_no_rows_or_no_templates(spark):
    assert_rows_equal(scan_licenses(create_dataframe(spark, [])), [])
    assert_rows_equal(
        scan_licenses(create_dataframe(spark, [(1, MIT_TEXT)]), []).select("licenses"),
        [([],)],
    )


def test_scan_plan_has_no_python_udfs_shuffles_or_joins(spark, given_dir, capsys):
    scan_licenses(spark.read.parquet(f"{given_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange|Join", capsys.readouterr().out)
