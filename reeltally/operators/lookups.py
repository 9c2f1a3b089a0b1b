"""Join per-game lookups to large tables without shuffling those tables by game."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from reeltally.keys import GAME_KEY
from reeltally.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024**2
MAX_LISTED_GAMES = 1_000


def materialize_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a lookup table and add a broadcast hint if it is within the size limits.

    Larger lookups are materialized for a shuffle join. Lineage is truncated in both cases, so
    iterative callers can derive each lookup from the previous one.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return materialize(df)
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def of_games(
    games: DataFrame, keep: bool = True, max_in_list_size: int = MAX_LISTED_GAMES
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows for the given games, or drops them if ``keep=False``.

    Short lists use an IN filter for predicate pushdown and file pruning; long lists use a join.
    """
    game_rows = games.select(GAME_KEY).take(max_in_list_size + 1)
    if len(game_rows) <= max_in_list_size:
        is_listed = col(GAME_KEY).isin([game for (game,) in game_rows])
        return lambda df: df.filter(is_listed if keep else ~is_listed)
    game_lookup = materialize_lookup(games.select(GAME_KEY).distinct())
    join_type = "left_semi" if keep else "left_anti"
    return lambda df: df.join(game_lookup, GAME_KEY, join_type).select(*df.columns)


def game_end_dates(df: DataFrame) -> DataFrame:
    """Build a lookup of ``game_end``, each game's latest date in the source."""
    return materialize_lookup(df.groupBy(GAME_KEY).agg(F.max("date").alias("game_end")))
