"""Merge a batch of rows into a stored table, matching keys with exact, null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, struct, when

from reeltally.keys import GAME_KEY


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new rows and overwrite every column of matching rows, even with nulls.

    Keys must be unique on both sides. ``action`` marks each row as kept, inserted or replaced.
    """
    old, new = col("old"), col("new")
    joined = _join_stored_and_batch(stored.select(*batch.columns), batch, keys)
    return joined.select(
        coalesce(new, old).alias("row"),
        _merge_action(old.isNotNull(), new.isNotNull(), "replaced"),
    ).select("row.*", "action")


def insert_ignore(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate the batch by key and insert rows with new keys, leaving stored rows unchanged."""
    joined = _join_stored_and_batch(
        stored, batch.select(*stored.columns).dropDuplicates(list(keys)), keys
    )
    return joined.select(coalesce("old", "new").alias("row")).select("row.*")


def merge_catalog(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge by game, taking the earliest start, latest end and maximum of each ``has_`` flag.

    Null dates are ignored, so merges are order-independent and idempotent.
    """
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        batch.withColumn("is_stored", lit(False)), allowMissingColumns=True
    )
    flags = [name for name in combined.columns if name.startswith("has_")]
    return combined.groupBy(GAME_KEY).agg(
        F.min("date_from").alias("date_from"),
        F.max("date_to").alias("date_to"),
        *(coalesce(F.max(flag), lit(0)).alias(flag) for flag in flags),
        _merge_action(bool_or("is_stored"), ~bool_and("is_stored"), "merged"),
    )


def _join_stored_and_batch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join stored (``old``) and batch (``new``) rows as structs, null where absent."""
    old = stored.select(struct(*stored.columns).alias("old"))
    new = batch.select(struct(*batch.columns).alias("new"))
    return old.join(
        new, [col("old")[key].eqNullSafe(col("new")[key]) for key in keys], "full"
    )


def _merge_action(in_stored: Column, in_batch: Column, matched_action: str) -> Column:
    return (
        when(~in_batch, "kept")
        .when(~in_stored, "inserted")
        .otherwise(matched_action)
        .alias("action")
    )
