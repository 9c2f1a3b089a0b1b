"""Engagement segmentation jobs, based on per-player totals from the wide source."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import churn, segments
from reeltally.plans.refresh import store_table
from reeltally.sources.inputs import Location, read_normal_play, read_player_daily


def _load_player_totals(spark: SparkSession, data_dir: Location) -> DataFrame:
    return segments.player_totals(read_normal_play(spark, data_dir))


def player_totals(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return play days, total spins, total bet and segment per game and player."""
    totals = segments.player_totals(read_normal_play(spark, data_dir), exact_spins=True)
    return segments.with_segments(totals)


def segment_cross(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write ``segment_cross``: each segment's share of its game's players and total bet."""
    return store_table(spark, data_dir, output_dir, "segment_cross")


def segment_crosstab(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Cross-tabulate play days by spins: player count and share, bet share and bet per player."""
    return segments.segment_crosstab(_load_player_totals(spark, data_dir))


def key_segments(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the segments that account for more than 1% of a game's total bet."""
    return segments.key_segments(_load_player_totals(spark, data_dir))


def engagement_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Profile the distribution of play days and spins per player to help choose segment bounds."""
    return segments.engagement_profile(_load_player_totals(spark, data_dir))


def play_days_histogram(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count players by number of play days, keeping the 15 lowest play-day values per game."""
    return segments.play_days_histogram(_load_player_totals(spark, data_dir))


def segment_churn(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute churn and churned players' bet per segment, joining the wide and cohort sources."""
    status = churn.churn_status(read_player_daily(spark, data_dir))
    return segments.segment_churn(_load_player_totals(spark, data_dir), status)


def bet_concentration(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the share of each game's total bet from its top 1%, 5%, 10% and 50% of players."""
    return segments.bet_concentration(read_normal_play(spark, data_dir))
