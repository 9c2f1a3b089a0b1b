"""Jobs that fit a model and return its estimates or predictions."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import classifiers, clusters, effects, forecast, lifetime
from reeltally.operators import entries, segments
from reeltally.sources.inputs import Location, read_normal_play, read_player_daily


def next_day_return_model(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Predict the next-day return probability for each entry day in the last two weeks."""
    return classifiers.predict_next_day_return(read_player_daily(spark, data_dir))


def churn_risk_model(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the predicted churn risk and observed churn of recently active players."""
    return classifiers.predict_churn_risk(read_player_daily(spark, data_dir))


def next_day_return_odds(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate per game how entry-day play volume and winning relate to the odds of returning."""
    return effects.fit_return_odds(
        entries.cohort_source_outcomes(read_player_daily(spark, data_dir))
    )


def rtp_effect_on_return(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the covariate-adjusted change in next-day retention per 10-point RTP increase."""
    return effects.estimate_rtp_effect(
        classifiers.build_entry_examples(read_player_daily(spark, data_dir))
    )


def expected_play_days(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate the remaining active days after a busted, losing or winning day."""
    return lifetime.estimate_remaining_play_days(read_player_daily(spark, data_dir))


def spin_cut_points(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Fit the cut points of the five spin segments by clustering each game's players."""
    return clusters.spin_cut_points(
        segments.player_totals(read_normal_play(spark, data_dir))
    )


def player_clusters(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Cluster players into five segments by play days, spins and bet."""
    return clusters.cluster_players(read_normal_play(spark, data_dir))


def dau_forecast(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Forecast each game's last week of daily active players from the preceding weeks."""
    return forecast.forecast_dau(read_player_daily(spark, data_dir))
