"""Inspect source tables: value counts, deterministic samples and individual player histories."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from reeltally.keys import BY_PLAYER, GAME_KEY, PLAYER_KEYS
from reeltally.operators.lookups import materialize_lookup
from reeltally.operators.skew import broadcast_or_skew_join

COPIES_PER_CHUNK = 100_000


def first_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, regardless of input order.

    Spark applies the limit within each partition before the shuffle.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_num).filter(col("place") <= n).drop("place")


def value_counts(df: DataFrame, column: str, first: int | None = None) -> DataFrame:
    """Count rows per game and value of an integer column, ranked by value with nulls last."""
    value_window = Window.partitionBy(GAME_KEY).orderBy(asc_nulls_last("column_value"))
    counts = (
        df.groupBy(GAME_KEY, col(column).cast("long").alias("column_value"))
        .agg(count("*").alias("n"))
        .select(
            GAME_KEY,
            lit(column).alias("column_name"),
            row_number().over(value_window).alias("position"),
            "column_value",
            "n",
        )
    )
    return counts if first is None else counts.filter(col("position") <= first)


def player_histories(
    cohort_base: DataFrame, players: DataFrame, copies_per_chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Return the given players' cohort rows, with duplicates, numbered by cohort day and index.

    Duplicates are collapsed to counts before numbering, then exploded in chunks distributed
    across the cluster, so a heavily duplicated row does not cause task skew.
    """
    cell_keys = ["cohort_day", "day_index"]
    last_position = F.sum("copies").over(
        Window.partitionBy(*BY_PLAYER).orderBy(*cell_keys)
    )
    chunk_starts = sequence(
        col("last") - col("copies") + 1, col("last"), lit(copies_per_chunk)
    )
    chunk_positions = sequence(
        "start", least(col("start") + copies_per_chunk - 1, "last")
    )
    return (
        broadcast_or_skew_join(cohort_base, players.select(*PLAYER_KEYS).distinct())
        .groupBy(*PLAYER_KEYS, *cell_keys)
        .agg(count("*").alias("copies"))
        .withColumn("last", last_position)
        .withColumn("start", explode(chunk_starts))
        .repartition(
            cohort_base.sparkSession.sparkContext.defaultParallelism,
            *PLAYER_KEYS,
            "start",
        )
        .withColumn("position", explode(chunk_positions))
        .select(*PLAYER_KEYS, col("position").cast("int"), *cell_keys)
    )


def sparse_player_histories(
    cohort_base: DataFrame,
    min_rows: int = 2,
    max_rows: int = 5,
    players_per_game: int = 5,
) -> DataFrame:
    """Sample a few player histories per game that are short enough for manual inspection."""
    sparse_players = (
        cohort_base.groupBy(*PLAYER_KEYS)
        .count()
        .filter(col("count").between(min_rows, max_rows))
    )
    sampled_players = materialize_lookup(
        first_n_per_group(
            sparse_players.select(*PLAYER_KEYS),
            [GAME_KEY],
            ["player_id"],
            players_per_game,
        )
    )
    position = row_number().over(
        Window.partitionBy(*PLAYER_KEYS).orderBy("cohort_day", "day_index")
    )
    return cohort_base.join(sampled_players, PLAYER_KEYS, "left_semi").select(
        *PLAYER_KEYS, position.alias("position"), "cohort_day", "day_index"
    )


def sample_populated_flag_rows(flags: DataFrame, rows_per_game: int = 10) -> DataFrame:
    """Sample a few rows per game that have at least one non-null upstream return flag."""
    populated = flags.dropna(how="all", subset=["d1", "d7"])
    return first_n_per_group(
        populated, [GAME_KEY], ["player_id", "date", "d1", "d7"], rows_per_game
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its data type and value from a sample row."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    string_values = array(*(df[f"`{column}`"].cast("string") for column in df.columns))
    # A global aggregate always returns a row, so an empty table's columns are still listed.
    sample = (
        df.select(string_values.alias("values"))
        .limit(1)
        .agg(F.first("values").alias("values"))
    )
    column_profiles = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(index + 1).alias("position"),
            lit(data_type).alias("data_type"),
            get("values", index).alias("sample_value"),
        )
        for index, (column, data_type) in enumerate(df.dtypes)
    ]
    return sample.select(inline(array(*column_profiles)))
