"""Break down next-day retention by player type and date to explain differences between metrics.

These analyses need only player activity dates. Players on a game's last date are counted
as not returned rather than excluded.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, percentile

from reeltally.functions.bins import GAP_BINS, Bins
from reeltally.functions.dates import is_next_day
from reeltally.functions.numbers import group_total, percent, round_half_even
from reeltally.keys import GAME_KEY, GAME_DAY_KEYS
from reeltally.operators.entries import ENTRY_WINDOW, is_entry


def retention_by_player_type(entries: DataFrame) -> DataFrame:
    """Compare entry counts and retention for new players and those returning after inactivity."""
    return _aggregate_retention(entries, "player_type").select(
        GAME_KEY,
        "player_type",
        "entries",
        percent("entries", group_total("entries", GAME_KEY), 1).alias("share_pct"),
        "retained",
        "retention_pct",
    )


def retention_by_gap(entries: DataFrame, gap_bins: Bins = GAP_BINS) -> DataFrame:
    """Compute retention of returning players by length of inactivity."""
    binned = entries.withColumn("seg_order", gap_bins.order("gap_days"))
    return _aggregate_retention(
        binned.dropna(subset=["seg_order"]), "seg_order"
    ).select(
        GAME_KEY,
        gap_bins.label("seg_order").alias("gap_seg"),
        "seg_order",
        "entries",
        "retained",
        "retention_pct",
    )


def returns_by_date(
    active_days: DataFrame,
    keys: Sequence[str] = tuple(GAME_DAY_KEYS),
    window_days: int = ENTRY_WINDOW,
) -> DataFrame:
    """Count active players and next-day returns per date for all, entry and new players.

    ``active_days`` must contain complete player histories. Apply date filters to the result,
    since filtering the input would misclassify existing players as new.
    """
    returned_next_day = is_next_day("next_date", "date")
    segments = {
        "": lit(True),
        "entry_": is_entry(window_days),
        "new_": col("previous_date").isNull(),
    }
    return active_days.groupBy(*keys).agg(
        *(
            count_if(condition).alias(prefix + name)
            for prefix, in_segment in segments.items()
            for name, condition in (
                ("players", in_segment),
                ("returned", in_segment & returned_next_day),
            )
        )
    )


def day1_rates(
    daily_counts: DataFrame,
    keys: Sequence[str] = (GAME_KEY,),
    rounding: Callable[[Column, int], Column] = round_half_even,
) -> DataFrame:
    """Compute day-1 retention per date from the ``players`` and ``returned`` counts.

    ``mean_pct`` (unweighted) and ``total_players`` cover all input dates, so filter the input
    first to report on a specific period.
    """
    mean_pct = round_half_even(avg("day1_pct").over(Window.partitionBy(*keys)), 1)
    return (
        daily_counts.filter(col("players") > 0)
        .select(*keys, "date", "players", "returned")
        .withColumn("day1_pct", rounding(col("returned") * 100 / col("players"), 1))
        .withColumns(
            {"mean_pct": mean_pct, "total_players": group_total("players", *keys)}
        )
    )


def new_player_retention(daily_counts: DataFrame) -> DataFrame:
    """Compute new-player day-1 retention per date, with each game's min, median and max."""
    game_window = Window.partitionBy(GAME_KEY)
    return (
        daily_counts.filter(col("new_players") > 0)
        .select(*GAME_DAY_KEYS, "new_players", col("new_returned").alias("returned"))
        .withColumn("day1_pct", percent("returned", "new_players", 1))
        .withColumns(
            {
                "min_pct": F.min("day1_pct").over(game_window),
                "median_pct": percentile("day1_pct", 0.5).over(game_window),
                "max_pct": F.max("day1_pct").over(game_window),
            }
        )
    )


def retention_decomposition(daily_counts: DataFrame) -> DataFrame:
    """Split daily retention between entry players (inactive the prior week) and regular players."""
    regular_players = col("players") - col("entry_players")
    regular_returned = col("returned") - col("entry_returned")
    return daily_counts.select(
        *GAME_DAY_KEYS,
        "players",
        "entry_players",
        "entry_returned",
        regular_players.alias("regular_players"),
        regular_returned.alias("regular_returned"),
        percent("entry_players", "players", 1).alias("entry_share_pct"),
        percent("entry_returned", "entry_players", 1).alias("entry_pct"),
        percent(regular_returned, regular_players, 1).alias("regular_pct"),
    )


def _aggregate_retention(entries: DataFrame, group_col: str) -> DataFrame:
    retained = count_if(col("returned_next_day") == 1)
    return entries.groupBy(GAME_KEY, group_col).agg(
        count("*").alias("entries"),
        retained.alias("retained"),
        percent(retained, count("*"), 2).alias("retention_pct"),
    )
