import os
import random
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from reeltally.llm import bpe
from reeltally.llm.bpe_vocabulary import DEFAULT_FILE, load_vocabulary
from tests.llm.corpora import (
    assert_rows_equal,
    create_dataframe,
    generate_overlapping_corpus,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\xa0\x1c\x85　'!1½éX日🙂",
    *"s t re ve m ll d aa the <|endoftext|> <| |>".split(),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(load_vocabulary())


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def encode_with_reference_tokenizer(tokenizer, texts):
    return [
        pack_token_ids(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_match_reference_tokenizer(library, codec, texts):
    ids = codec.encode([text.encode() for text in texts])
    assert ids == encode_with_reference_tokenizer(library, texts)
    assert codec.decode(ids) == texts


def test_single_and_concatenated_tokens_match_reference_tokenizer(library, codec):
    rng = random.Random(1)
    tokens = [
        token_bytes.decode(errors="ignore")
        for token_bytes in codec.vocabulary.spellings
    ]
    texts = tokens + [
        "".join(rng.choices(tokens, k=3)).replace(" ", "") for _ in range(20_000)
    ]
    texts += [
        f"a{chr(code_point)}1 " for code_point in range(0xE000, sys.maxunicode // 4, 13)
    ]
    assert codec.encode(
        [text.encode() for text in texts]
    ) == encode_with_reference_tokenizer(library, texts)


def test_trie_shares_common_prefixes():
    trie = bpe.build_trie([b"tea", b"to", b"team", b"ten", b"a"])
    assert trie == [(0, b"a"), (0, b"tea"), (3, b"team"), (2, b"ten"), (1, b"to")]


def test_round_trips_long_edge_case_and_duplicate_rows(spark, library, codec):
    docs = generate_overlapping_corpus(1, 40)
    docs += [
        (None, "no id"),
        *docs[:3],
        (1, generate_text(random.Random(2), 200_000)),
        (2, "ab" * 100_000),
    ]
    texts = [text or "" for _, text in docs]
    expected = zip(docs, encode_with_reference_tokenizer(library, texts), texts)
    encoded_df = bpe.encode(
        with_conflicting_columns(create_dataframe(spark, docs)), codec.vocabulary
    )
    assert_rows_equal(
        bpe.decode(encoded_df, codec.vocabulary).select(
            "doc_id", "n_tokens", "token_ids", "decoded"
        ),
        [(doc_id, len(ids) // 4, ids, text) for (doc_id, _), ids, text in expected],
    )


def test_replaces_malformed_input_without_raising(spark, library, codec):
    # Synthetic malformed inputs: a partial character, an out-of-vocabulary ID and invalid UTF-8.
    id_sequences = [[8582], [40, 999_999, 50_256], []]
    encoded_df = create_dataframe(
        spark,
        [*((pack_token_ids(ids),) for ids in id_sequences), (None,)],
        "token_ids binary",
    )
    expected = [
        (library.decode(ids, skip_special_tokens=False),) for ids in [*id_sequences, []]
    ]
    assert_rows_equal(
        bpe.decode(encoded_df, codec.vocabulary).select("decoded"), expected
    )
    invalid_utf8_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert_rows_equal(
        bpe.encode(invalid_utf8_df, codec.vocabulary, round_trip=True).select(
            "decoded"
        ),
        [("a�b",)],
    )


def test_empty_table(spark, codec):
    assert_rows_equal(
        bpe.encode(create_dataframe(spark, []), codec.vocabulary, round_trip=True), []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
