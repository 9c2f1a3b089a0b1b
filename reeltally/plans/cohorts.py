"""Cohort retention jobs."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import cohorts, sketches
from reeltally.plans.refresh import store_table
from reeltally.sources.inputs import (
    Location,
    read_cohort_base,
    read_normal_play,
    read_player_daily,
)
from reeltally.sources.schemas import COHORT_BASE
from reeltally.sources.scratch import resolve_output_path
from reeltally.sources.versions import replace_table


def cohort_matrix(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write ``cohort_matrix``: retention of each day's active players for up to 30 days."""
    return store_table(spark, data_dir, output_dir, "cohort_matrix")


def approx_cohort_matrix(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Estimate cohort retention over the dashboard's maximum horizon of 69 days."""
    return sketches.approx_cohort_matrix(read_cohort_base(spark, data_dir))


def new_player_cohort_matrix(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute day-N and rolling (day N or later) retention for new players only."""
    return cohorts.build_new_player_matrix(read_player_daily(spark, data_dir))


def cohort_base_from_wide(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write memberships derived from the wide source, so any game can have a cohort matrix."""
    memberships = COHORT_BASE.conform(
        cohorts.derive_memberships(read_normal_play(spark, data_dir))
    )
    return replace_table(
        memberships, resolve_output_path(spark, output_dir, "cohort_base_from_wide")
    )


def cohort_matrix_from_wide(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Build the wide source's retention matrix without writing or shuffling membership rows."""
    return cohorts.build_retention_matrix(
        cohorts.derive_memberships(read_normal_play(spark, data_dir))
    )


def retention_curve(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each game's retention for days 0 to 30, using cohorts that have reached each day."""
    return cohorts.compute_retention_curve(
        cohorts.cohort_matrix(read_cohort_base(spark, data_dir))
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute lifetime value from the cumulative bet and house win of daily new-player cohorts."""
    return cohorts.compute_lifetime_value(read_player_daily(spark, data_dir))
