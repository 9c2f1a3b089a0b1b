"""Reconcile the wide source with the cohort source. Neither is treated as the source of truth.

Both sides are aggregated to one row per game and date before joining, so the joins and
per-game windows process few rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from reeltally.functions.numbers import (
    percent,
    round_half_even,
    round_half_up,
    sum_or_zero,
)
from reeltally.keys import COHORT_KEYS, GAME_KEY, GAME_DAY_KEYS, PLAYER_DAY_KEYS
from reeltally.operators.calendars import get_active_days, count_daily_players
from reeltally.operators.cohorts import count_cohort_day1_players
from reeltally.operators.returns import returns_by_date


def compare_retention(play: DataFrame, cohort_base: DataFrame) -> DataFrame:
    """Compare day-1 retention of the wide source's new players with the upstream cohorts.

    Only the overlapping date range is included. A source with no players on a day is zero-filled.
    """
    wide = returns_by_date(get_active_days(play)).select(
        GAME_KEY,
        col("date").alias("cohort_day"),
        col("new_players").alias("wide_new_players"),
        col("new_returned").alias("wide_returned"),
    )
    cohorts = count_cohort_day1_players(cohort_base).withColumnsRenamed(
        {"players": "cohort_players", "returned": "cohort_returned"}
    )
    new_players = col("wide_new_players")
    cohort_players = col("cohort_players")
    joined = wide.join(cohorts, COHORT_KEYS, "full")
    overlap = _filter_to_date_overlap(
        joined, "cohort_day", new_players.isNotNull(), cohort_players.isNotNull()
    )
    wide_pct = percent("wide_returned", new_players, 1)
    cohort_pct = round_half_up(
        try_divide(col("cohort_returned") * 100, cohort_players), 1
    )
    return (
        overlap.fillna(0)
        .filter((new_players > 0) | (cohort_players > 0))
        .select(
            *COHORT_KEYS,
            new_players,
            "wide_returned",
            coalesce(wide_pct, lit(0.0)).alias("wide_day1_pct"),
            cohort_players,
            "cohort_returned",
            coalesce(cohort_pct, lit(0.0)).alias("cohort_day1_pct"),
            round_half_even(try_divide(cohort_players, new_players), 2).alias("ratio"),
        )
    )


def summarize_comparison(comparison: DataFrame) -> DataFrame:
    """Aggregate per game. ``avg_`` rates include zero-filled days; ``own_`` rates exclude them."""

    def rounded_mean(value: Column | str, digits: int = 1) -> Column:
        return round_half_even(avg(value), digits)

    return comparison.groupBy(GAME_KEY).agg(
        count("*").alias("days"),
        F.sum("wide_new_players").alias("wide_new_players"),
        F.sum("cohort_players").alias("cohort_players"),
        rounded_mean("wide_day1_pct").alias("avg_wide_pct"),
        rounded_mean("cohort_day1_pct").alias("avg_cohort_pct"),
        rounded_mean(when(col("wide_new_players") > 0, col("wide_day1_pct"))).alias(
            "own_wide_pct"
        ),
        rounded_mean(when(col("cohort_players") > 0, col("cohort_day1_pct"))).alias(
            "own_cohort_pct"
        ),
        rounded_mean("ratio", 2).alias("avg_ratio"),
    )


def compare_dau(play: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare daily active players and day-1 retention for games present in both sources."""

    def aggregate_source(df: DataFrame, prefix: str) -> DataFrame:
        return returns_by_date(get_active_days(df)).select(
            *GAME_DAY_KEYS,
            col("players").alias(f"{prefix}_players"),
            col("returned").alias(f"{prefix}_returned"),
        )

    def metric_columns(prefix: str) -> list[Column | str]:
        players = f"{prefix}_players"
        returned = f"{prefix}_returned"
        return [
            players,
            returned,
            percent(returned, players, 1).alias(f"{prefix}_day1_pct"),
        ]

    wide_players = col("wide_players")
    daily_players = col("daily_players")
    game_window = Window.partitionBy(GAME_KEY)
    in_both = (count(wide_players).over(game_window) > 0) & (
        count(daily_players).over(game_window) > 0
    )
    difference = daily_players - wide_players
    return (
        aggregate_source(play, "wide")
        .join(aggregate_source(daily, "daily"), GAME_DAY_KEYS, "full")
        .withColumn("in_both", in_both)
        .filter("in_both")
        .fillna(0)
        .select(
            *GAME_DAY_KEYS,
            *metric_columns("wide"),
            *metric_columns("daily"),
            difference.alias("difference"),
            round_half_even(try_divide(daily_players, wide_players), 2).alias("ratio"),
            percent(difference, daily_players, 1).alias("difference_pct"),
        )
    )


def cohort_vs_dau(cohort_base: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare day-0 cohort row counts with daily distinct players. Missing counts stay null."""
    cohorts = (
        cohort_base.filter(col("day_index") == 0)
        .groupBy(GAME_KEY, col("cohort_day").alias("date"))
        .agg(count("*").alias("cohort_rows"))
    )
    return cohorts.join(
        count_daily_players(daily, "active_players"), GAME_DAY_KEYS, "full"
    )


def player_day_reconciliation(play: DataFrame, daily: DataFrame) -> DataFrame:
    """Classify player-days in the overlapping date range by source presence and spin count match.

    The sources are unioned and aggregated instead of joined, so matching needs only one shuffle.
    """
    wide_spins = col("wide_spins")
    daily_spins = col("daily_spins")

    def select_spins(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return df.select(
            *PLAYER_DAY_KEYS, coalesce(input_col, lit(0)).alias(output_col)
        )

    status = (
        when(daily_spins.isNull(), "wide_only")
        .when(wide_spins.isNull() & (daily_spins == 0), "daily_only_no_spins")
        .when(wide_spins.isNull(), "daily_only")
        .when(wide_spins == daily_spins, "equal_spins")
        .otherwise("different_spins")
    )
    counts = (
        select_spins(play, "daily_spin_cnt", "wide_spins")
        .unionByName(
            select_spins(daily, "spin_count", "daily_spins"), allowMissingColumns=True
        )
        .groupBy(*PLAYER_DAY_KEYS)
        .agg(
            F.sum(wide_spins).alias("wide_spins"),
            F.sum(daily_spins).alias("daily_spins"),
        )
        .groupBy(*GAME_DAY_KEYS, status.alias("status"))
        .agg(
            count("*").alias("players"),
            sum_or_zero(wide_spins).alias("wide_spins"),
            sum_or_zero(daily_spins).alias("daily_spins"),
        )
    )
    label = col("status")
    return _filter_to_date_overlap(
        counts, "date", ~label.startswith("daily_only"), label != "wide_only"
    )


def _filter_to_date_overlap(
    df: DataFrame, date_col: str, in_left: Column, in_right: Column
) -> DataFrame:
    """Keep each game's rows that fall within the date ranges of both sources."""
    game_window = Window.partitionBy(GAME_KEY)

    def within_range(in_source: Column) -> Column:
        dates = when(in_source, col(date_col))
        return col(date_col).between(
            F.min(dates).over(game_window), F.max(dates).over(game_window)
        )

    in_overlap = within_range(in_left) & within_range(in_right)
    return df.withColumn("shared", in_overlap).filter("shared").drop("shared")
