"""Clean raw documents and tokenize them into a training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the full output of the previous
stage. All but the last preserve the input columns. Intermediate results are written as Parquet to
the shared checkpoint directory, so losing an executor never recomputes a completed stage.
Every stage accepts empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from reeltally.llm import bpe, tables
from reeltally.llm.bpe_vocabulary import load_vocabulary
from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.jaccard_join import drop_near_duplicates
from reeltally.llm.language_id import drop_rejected, fit_dictionaries
from reeltally.llm.suffix_dedup import remove_repeated_bytes
from reeltally.session import build_session
from reeltally.sources.scratch import Workspace, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on rows with a ``lang`` and drop texts with no confident match.

    Null texts and texts without letters are also dropped. The filter ignores a row's ID and ``lang``.
    """
    return drop_rejected(docs, fit_dictionaries(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each group.

    Null IDs sort last. Texts without words are all kept; otherwise, identical rows are kept once.
    """
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate substrings of 100+ bytes and update ``n_chars``.

    Documents reduced to whitespace are dropped. Rows with nothing removed, including those with
    null or empty text, are returned unchanged.
    """
    wrapped_df = docs.select(struct("*").alias("row"), "doc_id", "text")
    deduped_df = remove_repeated_bytes(wrapped_df, whole_characters=True)
    text = col("kept").cast("string")
    is_unchanged = col("n_removed") == 0
    updated_row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return (
        deduped_df.filter(is_unchanged | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table.

    Texts without words are kept. IDs are ignored.
    """
    return drop_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a ``lossless`` round-trip flag per row.

    Null text is treated as empty and produces no tokens.
    """
    encoded_df = bpe.encode(docs, load_vocabulary(), round_trip=True)
    is_lossless = col("decoded") == coalesce("text", lit(""))
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("suffix_dedup", cut_repeated_text),
    ("decontamination", drop_benchmark_text),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the result is kept on disk."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = tables.read(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
