"""Churn analysis jobs, all based on the cohort source's daily rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reeltally.keys import PLAYER_KEYS
from reeltally.operators import churn, sketches
from reeltally.plans.refresh import store_table
from reeltally.sources.inputs import Location, read_player_daily


def churn_status(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Label each game's players as churned or active."""
    status = churn.churn_status(read_player_daily(spark, data_dir))
    return status.select(*PLAYER_KEYS, "last_date", "total_days", "is_churned")


def churn_overview(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write ``churn_overview``: churned and active player counts per game."""
    return store_table(spark, data_dir, output_dir, "churn_overview")


def daily_player_flows(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Break down each game's daily change in active players into new, reactivated and churned."""
    return churn.compute_player_flows(read_player_daily(spark, data_dir))


def churn_exit_type(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write ``churn_exit_type``: last pre-cutoff play days by exit type, from busted to profit."""
    return store_table(spark, data_dir, output_dir, "churn_exit_type")


def churn_last_days(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write ``churn_last_days``: win ratios and balances on the last three pre-cutoff play days."""
    return store_table(spark, data_dir, output_dir, "churn_last_days")


def churned_only_exit_types(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare the exit types of churned and returning players."""
    return churn.compare_exit_types_by_outcome(
        churn.exit_summary(read_player_daily(spark, data_dir), days=1)
    )


def last_day_snapshot(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each player's last-day balances and activity, both before and since the cutoff."""
    return churn.last_day_snapshot(read_player_daily(spark, data_dir))


def churn_balance_study(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare last-day balances before and since the cutoff to see if churners ran out of money."""
    return churn.summarize_last_day_balances(last_day_snapshot(spark, data_dir))


def churned_only_balance_study(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Run the balance study on disjoint groups, so returning players count only as active."""
    churn_label = when(col("is_churned"), "churned").otherwise("active")
    final_rows = churn.final_day_rows(read_player_daily(spark, data_dir))
    return churn.summarize_last_day_balances(final_rows.withColumn("side", churn_label))


def churn_wait_check(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare churn and return rates at five inactivity thresholds to assess the 7-day default."""
    return churn.compare_inactivity_thresholds(read_player_daily(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate percentiles of final balances for churned and active players."""
    final_rows = churn.final_day_rows(read_player_daily(spark, data_dir))
    return sketches.approx_balance_quantiles(final_rows)


def churn_migration(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count churned players by the other games they went on to play."""
    return churn.churn_migration(churn.churn_status(read_player_daily(spark, data_dir)))


def player_survival(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute the survival curve of player lifetimes for each game."""
    return churn.compute_survival_curve(
        churn.churn_status(read_player_daily(spark, data_dir))
    )
