"""Skew-aware joins for raw tables in which one player may account for a large share of the rows.

Adaptive query execution detects skew by compressed size, and duplicate rows compress so well that
it misses them. These joins identify skewed players up front and salt only their rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)

from reeltally.functions.numbers import sum_or_zero
from reeltally.keys import BY_PLAYER, PLAYER_KEYS
from reeltally.operators.lookups import MAX_BROADCAST_BYTES, materialize_lookup

SAMPLE_FRACTION = 0.001
ROWS_PER_SALT = 10_000
MAX_SALTS = 20_000

# Players outside the top N by row count have too small a share of the rows to cause skew.
MAX_SALTED_PLAYERS = 10_000

# In-memory size of a field, excluding string data.
FIELD_BYTES = 8


def skew_join_by_player(
    rows: DataFrame,
    player_stats: DataFrame,
    extra_keys: Sequence[str] = (),
    how: str = "inner",
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join raw rows to aggregated ``player_stats``, salting skewed keys.

    Skewed players are identified from ``row_counts`` (any per-player aggregate with ``n_rows``) or
    else from a sample, which costs an extra scan. This affects only partitioning, not the result.
    Salts are derived from the input partition ID, so a retried task assigns the same salts.
    """
    join_keys = [*BY_PLAYER, *extra_keys]
    skewed_players = _find_skewed_players(row_counts or _estimate_row_counts(rows))
    if skewed_players.isEmpty():
        return rows.join(player_stats, join_keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_players, PLAYER_KEYS, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    n_salts = coalesce("salts", lit(1))
    salted_rows = add_salt(rows, spark_partition_id() % n_salts)
    replicated_stats = add_salt(player_stats, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_stats, [*join_keys, "salt"], how).drop("salt")


def broadcast_or_skew_join(
    rows: DataFrame,
    player_stats: DataFrame,
    extra_keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join by player, broadcasting ``player_stats`` if it fits and using a skew join otherwise.

    Intended for ``player_stats`` that has a flat schema, usually covers few players and is cheap
    to read. Broadcasting avoids sampling and shuffling ``rows``.
    """
    if _estimate_size_bytes(player_stats) > MAX_BROADCAST_BYTES:
        return skew_join_by_player(rows, player_stats, extra_keys, how)
    return rows.join(broadcast(player_stats), [*BY_PLAYER, *extra_keys], how)


def _estimate_size_bytes(rows: DataFrame) -> int:
    string_data = concat_ws(
        "", *(name for name, dtype in rows.dtypes if dtype == "string")
    )
    return rows.agg(
        sum_or_zero(octet_length(string_data) + FIELD_BYTES * len(rows.columns))
    ).first()[0]


def _estimate_row_counts(rows: DataFrame) -> DataFrame:
    sample = rows.select(*PLAYER_KEYS).sample(SAMPLE_FRACTION, seed=0)
    return sample.groupBy(*PLAYER_KEYS).agg(
        (count("*") / SAMPLE_FRACTION).alias("n_rows")
    )


def _find_skewed_players(row_counts: DataFrame) -> DataFrame:
    """Return a lookup table of skewed players and their number of salt buckets (``salts``)."""
    n_salts = least(F.sum("n_rows") / ROWS_PER_SALT, lit(MAX_SALTS))
    return materialize_lookup(
        row_counts.filter(col("n_rows") >= 2 * ROWS_PER_SALT)
        .groupBy(*PLAYER_KEYS)
        .agg(n_salts.cast("int").alias("salts"))
        .orderBy(desc("salts"))
        .limit(MAX_SALTED_PLAYERS)
    )
