"""Entry days (a player's first activity in a week) and their next-day retention.

The cohort source identifies entry days by its login count, which also covers days before the
extract. In the wide source they are derived from activity gaps, so every player active on the
source's first date counts as an entry.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    flatten,
    lit,
    size,
    when,
)

from reeltally.functions.dates import is_next_day
from reeltally.keys import BY_PLAYER, GAME_KEY, PLAYER_KEYS
from reeltally.operators.activity import player_days
from reeltally.operators.calendars import (
    ActivityCalendars,
    player_window,
    with_adjacent_dates,
)
from reeltally.operators.lookups import game_end_dates, of_games

# An entry day is the only active day in a trailing window of this many days, itself included.
ENTRY_WINDOW = 7


def is_entry(window_days: int = ENTRY_WINDOW) -> Column:
    """Return whether a player-day is an entry day. Requires a ``previous_date`` column."""
    return coalesce(datediff("date", "previous_date") >= window_days, lit(True))


def entries_by_gap(
    active_days: DataFrame, window_days: int = ENTRY_WINDOW
) -> DataFrame:
    """Select entry days from player-days with ``previous_date`` and ``next_date`` columns.

    ``player_type`` is ``new`` on a player's first date and ``returning`` after a gap of
    ``gap_days``. Next-day returns cannot be observed for a game's last date; see
    :func:`censor_last_date_outcomes`.
    """
    gap = datediff("date", "previous_date")
    return (
        active_days.filter(is_entry(window_days))
        .withColumns(
            {
                "player_type": when(gap.isNull(), "new").otherwise("returning"),
                "gap_days": gap,
                "returned_next_day": is_next_day("next_date", "date").cast("int"),
            }
        )
        .drop("previous_date", "next_date")
    )


def wide_entries(
    play: DataFrame, window_days: int = ENTRY_WINDOW, exact_spins: bool = False
) -> DataFrame:
    """Return the wide source's entry days with their spins, RTP and bet."""
    return entries_by_gap(
        with_adjacent_dates(player_days(play, exact_spins)), window_days
    )


def censor_last_date_outcomes(entries: DataFrame, source: DataFrame) -> DataFrame:
    """Set the outcome to null on each game's last date in ``source``, where it is unobservable."""
    return _censor_outcomes(entries, game_end_dates(source))


def entries_by_login_count(
    daily: DataFrame, calendars: ActivityCalendars | None = None
) -> DataFrame:
    """Return rows with a login count of 1, flagging whether the player was active the next day.

    The outcome is null on the game's last date. Pass ``calendars`` if already built for ``daily``.
    """
    calendars = calendars or ActivityCalendars(daily)
    entries = daily.filter(col("login_count_d7") == 1)
    flagged = calendars.with_activity_on(
        entries, date_add("date", 1), "returned_next_day"
    )
    return _censor_outcomes(flagged, calendars.game_ends)


def filter_known_outcomes(entries: DataFrame) -> DataFrame:
    return entries.filter(col("returned_next_day").isNotNull())


def cohort_source_outcomes(daily: DataFrame) -> DataFrame:
    """Return spins, RTP, stake and next-day outcome for uncensored cohort source entries."""
    return filter_known_outcomes(entries_by_login_count(daily)).select(
        GAME_KEY,
        col("spin_count").alias("spins"),
        "rtp",
        "avg_bet",
        "returned_next_day",
    )


def dashboard_outcomes(
    play: DataFrame,
    daily: DataFrame,
    calendars: ActivityCalendars,
    play_dates: DataFrame,
) -> DataFrame:
    """Return uncensored cohort source entries, falling back to the wide source for missing games.

    ``calendars`` must be built from ``daily``. ``play_dates`` can be any DataFrame with the same
    dates per game as ``play``.
    """
    columns = [GAME_KEY, "spins", "rtp", "returned_next_day"]
    preferred = entries_by_login_count(daily, calendars).withColumnRenamed(
        "spin_count", "spins"
    )
    filter_wide_only = of_games(calendars.game_ends, keep=False)
    fallback = censor_last_date_outcomes(
        wide_entries(filter_wide_only(play)), filter_wide_only(play_dates)
    )
    return filter_known_outcomes(
        preferred.select(*columns).union(fallback.select(*columns))
    )


def to_single_day_spells(play: DataFrame) -> DataFrame:
    """Convert each player-day to a one-day spell (activity interval) for :func:`merge_spells`."""
    return player_days(play, exact_spins=True).select(
        *PLAYER_KEYS,
        col("date").alias("start_date"),
        col("date").alias("end_date"),
        array("date").alias("dates"),
        col("spins").alias("total_spins"),
    )


def merge_spells(spells: DataFrame, window_days: int = ENTRY_WINDOW) -> DataFrame:
    """Merge a player's spells that overlap or are less than ``window_days`` days apart.

    Merging is associative, so spells from separate batches can be merged again later.
    """
    by_start = player_window("start_date")
    max_previous_end = F.max("end_date").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = coalesce(
        datediff("start_date", max_previous_end) >= window_days, lit(True)
    )
    return (
        spells.withColumn("opens", is_new_spell)
        .withColumn("spell", count_if("opens").over(by_start))
        .groupBy(*BY_PLAYER, "spell")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            array_distinct(flatten(collect_list("dates"))).alias("dates"),
            F.sum("total_spins").alias("total_spins"),
        )
        .drop("spell")
    )


def summarize_spells(spells: DataFrame) -> DataFrame:
    """Replace each spell's ``dates`` array with its active day count, ``play_days``."""
    play_days = size("dates").cast("long").alias("play_days")
    return spells.select(
        *PLAYER_KEYS, "start_date", "end_date", play_days, "total_spins"
    )


def _censor_outcomes(entries: DataFrame, game_ends: DataFrame) -> DataFrame:
    observed_outcome = when(col("date") < col("game_end"), col("returned_next_day"))
    return (
        entries.join(game_ends, GAME_KEY)
        .withColumn("returned_next_day", observed_outcome)
        .drop("game_end")
    )
