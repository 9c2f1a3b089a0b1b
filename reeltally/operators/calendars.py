"""Player activity calendars: active-day bitsets, adjacent dates and date gap filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    get,
    lag,
    lead,
    posexplode,
    sequence,
    sort_array,
    unix_date,
    when,
)

from reeltally.functions import bitsets
from reeltally.keys import BY_PLAYER, GAME_KEY, PLAYER_KEYS
from reeltally.operators.lookups import materialize_lookup
from reeltally.operators.skew import skew_join_by_player
from reeltally.sources.scratch import materialize


def player_window(order_by: Column | str = "date") -> WindowSpec:
    """Return a window per player and game. Use on aggregated rows to bound the partition size."""
    return Window.partitionBy(*BY_PLAYER).orderBy(order_by)


def with_adjacent_dates(player_days: DataFrame) -> DataFrame:
    """Add the player's ``previous_date`` and ``next_date``. Expects one row per player-day."""
    date_window = player_window()
    return player_days.withColumns(
        {
            "previous_date": lag("date").over(date_window),
            "next_date": lead("date").over(date_window),
        }
    )


def build_day_bitsets(
    df: DataFrame, *aggregates: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Encode each player's active days as a ``bits`` bitset, with one row per 64-day ``word``."""
    day = unix_date("date")
    return df.groupBy(*BY_PLAYER, *also_by, bitsets.word_base(day).alias("word")).agg(
        bitsets.bitset_agg(day).alias("bits"), *aggregates
    )


def count_daily_players(
    df: DataFrame, output_col: str, also_by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact distinct player count per date and game as ``output_col``."""
    return (
        bitsets.explode_bitset(build_day_bitsets(df, also_by=also_by), "day")
        .groupBy(date_from_unix_date("day").alias("date"), GAME_KEY, *also_by)
        .agg(count("*").alias(output_col))
    )


def get_active_days(df: DataFrame) -> DataFrame:
    """Return distinct player-days with ``first_date``, ``previous_date`` and ``next_date``.

    Intended for analyses that need no measures: the window runs over bitset words instead of days.
    """
    word = col("word")
    bits = col("bits")
    day = col("day")
    word_window = player_window("word")
    min_day = bitsets.min_member(word, bits)
    max_day = bitsets.max_member(word, bits)
    day_bitsets = build_day_bitsets(df).withColumns(
        {
            "first_day": F.min(min_day).over(word_window),
            "day_before": lag(max_day).over(word_window),
            "day_after": lead(min_day).over(word_window),
        }
    )
    earlier_bits = bitsets.bits_below(bits, day)
    later_bits = bitsets.bits_above(bits, day)
    epoch_days = {
        "date": day,
        "first_date": col("first_day"),
        "previous_date": coalesce(bitsets.max_member(word, earlier_bits), "day_before"),
        "next_date": coalesce(bitsets.min_member(word, later_bits), "day_after"),
    }
    return bitsets.explode_bitset(day_bitsets, "day").select(
        *PLAYER_KEYS,
        *(
            date_from_unix_date(epoch_day).alias(name)
            for name, epoch_day in epoch_days.items()
        ),
    )


def with_activity_on(
    df: DataFrame, date: Column, source: DataFrame, output_col: str
) -> DataFrame:
    """Add a 0/1 flag for whether ``source`` has activity for the player and game on ``date``."""
    return _with_activity_flag(df, date, build_day_bitsets(source), output_col)


class ActivityCalendars:
    """Materialized :func:`build_day_bitsets` output for a source, with row counts in ``n_rows``.

    Game end dates, hot player keys and activity lookups are all derived from this table, which
    avoids rescanning the source.
    """

    def __init__(self, source: DataFrame) -> None:
        self.words = materialize(build_day_bitsets(source, count("*").alias("n_rows")))
        self.game_ends = materialize_lookup(
            self.words.groupBy(GAME_KEY).agg(latest_date().alias("game_end"))
        )

    def with_activity_on(
        self, df: DataFrame, date: Column, output_col: str
    ) -> DataFrame:
        """Add the :func:`with_activity_on` flag to rows that come from this source."""
        return _with_activity_flag(
            df, date, self.words, output_col, row_counts=self.words
        )


def latest_date(bits: Column | None = None) -> Column:
    """Aggregate day bitsets to their latest date. ``bits`` overrides the default bitset column."""
    last_day = bitsets.max_member(col("word"), col("bits") if bits is None else bits)
    return date_from_unix_date(F.max(last_day))


def _with_activity_flag(
    df: DataFrame,
    date: Column,
    day_bitsets: DataFrame,
    output_col: str,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    day = unix_date(date)
    keyed_df = df.withColumn("word", bitsets.word_base(day))
    return skew_join_by_player(
        keyed_df, day_bitsets, ["word"], "left", row_counts
    ).select(*df.columns, bitsets.has_bit("bits", day).cast("int").alias(output_col))


def fill_missing_dates(df: DataFrame, keys: Sequence[str] = (GAME_KEY,)) -> DataFrame:
    """Add rows for each key's missing dates through the game's last date, with null values."""
    game_end = F.max("date").over(Window.partitionBy(GAME_KEY))
    next_date = lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    value_cols = [name for name in df.columns if name not in (*keys, "date")]
    return (
        df.withColumn("until", coalesce(date_sub(next_date, 1), game_end))
        .withColumn("day", explode(sequence("date", "until")))
        .select(
            *keys,
            col("day").alias("date"),
            *(
                when(col("day") == col("date"), col(name)).alias(name)
                for name in value_cols
            ),
        )
    )


def collect_active_dates(df: DataFrame) -> DataFrame:
    """Collect each player's distinct ``dates`` into a sorted array, bounded by the date range."""
    return df.groupBy(*BY_PLAYER).agg(sort_array(collect_set("date")).alias("dates"))


def explode_active_dates(df: DataFrame) -> DataFrame:
    """Explode sorted ``dates`` into one row per date, with ``previous_date`` and ``next_date``."""
    position = col("place")
    return (
        df.select("*", posexplode("dates").alias("place", "date"))
        .withColumns(
            {
                "previous_date": get("dates", position - 1),
                "next_date": get("dates", position + 1),
            }
        )
        .drop("dates", "place")
    )
