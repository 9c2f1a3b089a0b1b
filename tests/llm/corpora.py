"""Small synthetic test corpora. All text is generated from random syllables."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka ti mu so ne ra pi lo ha ye".split(),
    "bb": "sch ung ber keit lich ach pf ein zü ört".split(),
    "cc": "eau oi qué ment aux ille ç ier on tré".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\0\0\0",
    "日本語　のテキスト 🙂",
    "a\xa0b c",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block component_id count dictionary doc_key facts fields group kept key license n_words node "
    "owner rank rejected root row shard share size source spans start tag token token_ids wanted"
).split()


def words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, n_words, language))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    edited_words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(edited_words))
        edited_words[pos : pos + rng.randint(0, 1)] = words(rng, 1)
    return " ".join(edited_words)


def generate_overlapping_corpus(
    seed: int, size: int = 150
) -> list[tuple[int, str | None]]:
    """Generate unique, duplicate, near-duplicate, spliced and repetitive texts with random IDs."""
    rng = random.Random(seed)
    common_line = generate_text(rng, 16)
    texts = [generate_text(rng, 120, "bb")]
    while len(texts) < size:
        base_text, other_text = rng.choices(texts, k=2)
        offset = rng.randrange(len(base_text))
        variants = (
            generate_text(rng, rng.randint(1, 200), rng.choice(list(SYLLABLES))),
            base_text,
            base_text.upper().replace(" ", "\n\t", 3),
            apply_random_edits(rng, base_text, rng.randint(1, 6)),
            f"{generate_text(rng, 9)} {base_text[offset : offset + rng.randint(60, 400)]}{other_text[-150:]}",
            f"{generate_text(rng, 20)}\n{common_line}\n{generate_text(rng, 20)}",
            f"{generate_text(rng, rng.randint(1, 20))} " * rng.randint(2, 40),
        )
        texts.append(rng.choice(variants))
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-50, 10 * len(texts)), len(texts)), texts))


def create_dataframe(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = "doc_id long, text string"
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")}
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, ignoring row order."""
    table = actual.toArrow()
    actual_counts = Counter(
        map(repr, zip(*(column.to_pylist() for column in table.columns)))
    )
    expected_counts = Counter(repr(tuple(row)) for row in expected)
    unexpected, missing = (
        [row[:300] for row in rows][:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (unexpected, missing) == ([], [])
