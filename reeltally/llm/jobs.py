"""Jobs that run each corpus operator on its input table. Each job takes ``(spark, data_dir)``.

Results have one row per input row. Large outputs are replaced with SHA-256 digests so that runs
are cheap to compare; the operators themselves return the full texts, spans and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    when,
)

from reeltally.llm import bpe, tables
from reeltally.llm.bpe_vocabulary import load_vocabulary
from reeltally.llm.decontamination import find_contamination
from reeltally.llm.embedding_dedup import find_near_duplicate_vectors
from reeltally.llm.html_extraction import extract_main_text
from reeltally.llm.jaccard_join import jaccard_components
from reeltally.llm.language_id import fit_dictionaries, identify_language
from reeltally.llm.licenses import scan_licenses
from reeltally.llm.quality import fit_quality_model, score_quality
from reeltally.llm.substring_dedup import remove_repeated_passages
from reeltally.llm.suffix_dedup import remove_repeated_bytes

# Ordinal grades derived from a document's toxic and quality labels.
TOXIC, LOW_QUALITY, GOOD = range(3)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(item_ids).alias("items_sha256"),
        "contaminated",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of exact and near duplicates, and its connected component."""
    components = jaccard_components(
        tables.read(spark, data_dir, "documents"), count_links=True
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept", "n_links")


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Convert binary labels to grades. Toxic takes precedence; unlabelled rows get a null grade."""
    grade = (
        when(col("toxic") == 1, TOXIC)
        .when(col("quality") == 0, LOW_QUALITY)
        .when(col("quality") == 1, GOOD)
    )
    return labels.select("doc_id", grade.alias("grade"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade, probability of being good, and keep flag."""
    docs = tables.read(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, labels_to_grades(tables.read(spark, data_dir, "labels"))
    )
    scored = score_quality(docs, model, wanted_grade=GOOD)
    return scored.select("doc_id", "expected_grade", "tail_probability", "keep")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and cluster."""
    return find_near_duplicate_vectors(tables.read(spark, data_dir, "embeddings"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs = tables.read(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    return identify_language(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("margin").alias("score"),
        "rejected",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in earlier documents, and summarize the remaining text."""
    docs = tables.read(spark, data_dir, "documents")
    return remove_repeated_passages(docs, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, and summarize each document's remaining text."""
    return remove_repeated_bytes(tables.read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all licences detected in it."""
    scanned = scan_licenses(tables.read(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", "license", "dice", array_join("licenses", ",").alias("licenses")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = extract_main_text(tables.read(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = tables.read(spark, data_dir, "documents")
    return bpe.encode(docs, load_vocabulary(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        _sha256("token_ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
