"""Data quality audit and inspection jobs for the upstream tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from reeltally.keys import GAME_KEY
from reeltally.operators import audits, entries, inspection
from reeltally.sources.inputs import (
    Location,
    read_raw_table,
    read_cohort_base,
    read_normal_play,
    read_player_daily,
    read_table,
)
from reeltally.sources.schemas import (
    COHORT_BASE,
    MECHANISM_STATS,
    PLAYER_DAILY,
    RETENTION_FLAGS,
    TRACED_PLAYERS,
)
from reeltally.sources.scratch import resolve_output_path
from reeltally.sources.versions import VersionedFolder


def source_quality_gate(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Validate the daily rows, quarantine invalid ones, and count rows per game and verdict.

    A single write produces the ``zone=accepted`` and ``zone=quarantine`` partitions. ``verdict``
    is also a partition column, so the data files contain the input rows unchanged.
    """
    zone = when(col("verdict") == audits.STATUS_OK, "accepted").otherwise("quarantine")
    daily_df = read_table(spark, data_dir, PLAYER_DAILY)
    validated_df = audits.with_verdicts(daily_df).withColumn("zone", zone)
    path = resolve_output_path(spark, output_dir, "checked_daily")
    with VersionedFolder(spark, path).publish() as version_dir:
        validated_df.write.partitionBy("zone", "verdict").parquet(version_dir)
    stored_df = spark.read.schema(validated_df.schema).parquet(version_dir)
    return stored_df.groupBy(GAME_KEY, "verdict").agg(count("*").alias("n_rows"))


def stay_confusion(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Build a confusion matrix of the upstream ``stay`` flag and observed entry-day outcomes."""
    return audits.build_stay_confusion_matrix(
        entries.entries_by_login_count(read_player_daily(spark, data_dir))
    )


def stay_spot_check(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Sample five entry days per game and ``stay`` value, with the player's next-day activity."""
    return audits.sample_entries_by_stay(read_player_daily(spark, data_dir))


def login_stay_crosstab(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count rows by weekly login count and ``stay``, for players with at most three logins."""
    return audits.build_login_stay_crosstab(read_player_daily(spark, data_dir))


def login_count_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare the upstream weekly login count, which defines entry days, with observed activity."""
    return audits.login_count_audit(read_player_daily(spark, data_dir))


def retention_flag_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare the upstream day-1 and day-7 flags with the activity in the wide source."""
    flags_df = read_table(spark, data_dir, RETENTION_FLAGS)
    return audits.retention_flag_audit(flags_df, read_normal_play(spark, data_dir))


def cohort_base_audit(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Reconcile the upstream cohort memberships with those derived from daily activity."""
    return audits.cohort_base_audit(
        read_cohort_base(spark, data_dir), read_player_daily(spark, data_dir)
    )


def column_distribution(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute value counts for the upstream columns that the retention metrics depend on."""
    daily_df = read_player_daily(spark, data_dir)
    return (
        inspection.value_counts(daily_df, "login_count_d7", first=20)
        .union(inspection.value_counts(daily_df, "stay"))
        .union(
            inspection.value_counts(
                read_cohort_base(spark, data_dir), "day_index", first=30
            )
        )
    )


def player_history(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return all cohort memberships of the players listed in ``traced_players``."""
    traced_players_df = read_table(spark, data_dir, TRACED_PLAYERS)
    return inspection.player_histories(
        read_cohort_base(spark, data_dir), traced_players_df
    )


def sparse_player_histories(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Sample five short player histories per game to show how cohort rows are derived."""
    return inspection.sparse_player_histories(read_cohort_base(spark, data_dir))


def populated_retention_rows(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Sample ten upstream retention rows per game that have a non-null day-1 or day-7 flag."""
    return inspection.sample_populated_flag_rows(
        read_table(spark, data_dir, RETENTION_FLAGS)
    )


def profile_tables(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the actual schema of each source table's files, with a sample row."""
    tables = (MECHANISM_STATS, PLAYER_DAILY, COHORT_BASE, RETENTION_FLAGS)
    return inspection.profile_tables(
        {table.name: read_raw_table(spark, data_dir, table) for table in tables}
    )
