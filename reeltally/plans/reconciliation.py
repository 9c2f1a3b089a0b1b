"""Jobs that reconcile the two upstream sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltally.functions.dates import in_period
from reeltally.functions.numbers import round_half_up
from reeltally.keys import GAME_KEY
from reeltally.operators import cohorts, reconciliation, returns
from reeltally.operators.calendars import get_active_days
from reeltally.sources.inputs import (
    COHORT,
    WIDE,
    Location,
    OneGame,
    read_cohort_base,
    read_normal_play,
    read_player_daily,
)

# Default date range for comparing day-1 retention between the two sources.
STUDY_FROM = date(2025, 4, 8)
STUDY_TO = date(2025, 5, 8)


def new_player_day1_retention(
    spark: SparkSession,
    data_dir: Location,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Compute new-player day-1 retention from the wide source, with mean rate and player total.

    The mean and total cover only the date range, but new and returning players are identified
    from the full history.
    """
    by_date = returns.returns_by_date(
        get_active_days(read_normal_play(spark, data_dir))
    )
    new_player_cols = {"players": col("new_players"), "returned": col("new_returned")}
    period_df = by_date.filter(in_period("date", date_from, date_to))
    return returns.day1_rates(period_df.withColumns(new_player_cols))


def cohort_day1_retention(
    spark: SparkSession,
    data_dir: Location,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Compute day-1 retention from upstream cohorts, with mean rate and player total per game."""
    predicate = col("day_index").isin(0, 1) & in_period(
        "cohort_day", date_from, date_to
    )
    by_cohort = cohorts.count_cohort_day1_players(
        read_cohort_base(spark, data_dir).filter(predicate)
    )
    by_date = by_cohort.withColumnRenamed("cohort_day", "date")
    return returns.day1_rates(by_date, rounding=round_half_up)


def period_day1_retention(
    spark: SparkSession,
    data_dir: Location,
    date_from: date | None = STUDY_FROM,
    date_to: date | None = STUDY_TO,
    game_id: str | None = None,
) -> DataFrame:
    """Compute day-1 retention per source over a period, with its mean rate and player total."""
    location = data_dir if game_id is None else OneGame(data_dir, game_id)
    wide, cohort = (
        job(spark, location, date_from, date_to).withColumn("source", lit(kind))
        for kind, job in (
            (WIDE, new_player_day1_retention),
            (COHORT, cohort_day1_retention),
        )
    )
    return wide.unionByName(cohort).select(
        GAME_KEY,
        "source",
        col("date").alias("cohort_day"),
        "players",
        "returned",
        "day1_pct",
        col("total_players").alias("period_players"),
        col("mean_pct").alias("period_mean_pct"),
    )


def active_day1_retention(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute day-1 retention of all active players per source, including single-source games."""
    sources = {
        WIDE: read_normal_play(spark, data_dir),
        COHORT: read_player_daily(spark, data_dir),
    }
    wide, daily = (
        returns.returns_by_date(get_active_days(df)).withColumn("source", lit(kind))
        for kind, df in sources.items()
    )
    return returns.day1_rates(wide.unionByName(daily), [GAME_KEY, "source"])


def compare_retention(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare daily day-1 retention between wide-source new players and upstream cohorts."""
    play = read_normal_play(spark, data_dir)
    cohort_base = read_cohort_base(spark, data_dir)
    return reconciliation.compare_retention(play, cohort_base)


def compare_retention_summary(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Summarize the sources' differences in day-1 retention and cohort size, one row per game."""
    return reconciliation.summarize_comparison(compare_retention(spark, data_dir))


def compare_dau(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare daily active players and next-day return counts between the two sources."""
    play = read_normal_play(spark, data_dir)
    daily = read_player_daily(spark, data_dir)
    return reconciliation.compare_dau(play, daily)


def cohort_vs_dau(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare day-0 row counts with DAU to check whether cohorts include all active players."""
    cohort_base = read_cohort_base(spark, data_dir)
    daily = read_player_daily(spark, data_dir)
    return reconciliation.cohort_vs_dau(cohort_base, daily)


def player_day_reconciliation(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Reconcile player-days across sources, flagging mismatches due to logins without spins."""
    play = read_normal_play(spark, data_dir)
    daily = read_player_daily(spark, data_dir)
    return reconciliation.player_day_reconciliation(play, daily)
