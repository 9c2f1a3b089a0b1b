"""Jobs for daily activity and betting metrics, and for the game and domain catalogs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltally.keys import DOMAIN_DAY_KEYS, GAME_KEY
from reeltally.operators import activity, alerts, merges, sketches
from reeltally.plans.refresh import store_table, store_tables
from reeltally.sources.inputs import (
    COHORT,
    WIDE,
    Location,
    Sources,
    read_cohort_base,
    read_mechanism_stats,
    read_normal_play,
    read_player_daily,
)
from reeltally.sources.scratch import empty_dataframe, resolve_output_path
from reeltally.sources.versions import (
    VersionedFolder,
    read_current,
    replace_table,
    update_table,
)


def player_days(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Aggregate the wide source to one row per player and day for its retention analyses."""
    return activity.player_days(read_normal_play(spark, data_dir), exact_spins=True)


def daily_metrics(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write ``dau_daily`` and ``rtp_daily``: players, RTP and bets per date, game and domain."""
    sources = Sources.read(spark, data_dir)
    tables = store_tables(spark, sources, output_dir, "dau_daily", "rtp_daily")
    return activity.join_players_with_betting(*tables)


def cohort_source_daily_metrics(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute daily metrics from the cohort source, even for games that have a wide source."""
    return activity.daily_metrics(
        activity.daily_to_play_schema(read_player_daily(spark, data_dir))
    )


def daily_metric_alerts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Flag anomalies in each game's daily players, bet and RTP against the previous four weeks."""
    return alerts.detect_metric_anomalies(_read_play_or_daily(spark, data_dir))


def game_catalog(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write ``games``: each game's date range and the analyses available for it."""
    return store_table(spark, data_dir, output_dir, "games")


def domain_catalog(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write ``domains``: the sites on which each game was played, across both sources."""
    return store_table(spark, data_dir, output_dir, "domains")


def game_catalog_merge(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write the wide source's game catalog, then merge the cohort source's catalog into it."""
    path = resolve_output_path(spark, output_dir, "game_ranges")
    replace_table(
        activity.build_wide_catalog(read_mechanism_stats(spark, data_dir)), path
    )
    cohort_catalog = activity.build_cohort_catalog(read_cohort_base(spark, data_dir))
    return update_table(
        spark, path, lambda existing: merges.merge_catalog(existing, cohort_catalog)
    )


def domain_insert_ignore(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write the wide source's domains, then insert those found only in the cohort source."""
    keys = [GAME_KEY, "domain"]

    def get_distinct_domains(df: DataFrame, origin: str) -> DataFrame:
        return df.select(*keys).distinct().withColumn("origin", lit(origin))

    path = resolve_output_path(spark, output_dir, "domain_origins")
    replace_table(get_distinct_domains(read_normal_play(spark, data_dir), WIDE), path)
    cohort_domains = get_distinct_domains(read_player_daily(spark, data_dir), COHORT)
    return update_table(
        spark,
        path,
        lambda existing: merges.insert_ignore(existing, cohort_domains, keys),
    )


def upsert_daily_metrics(play: DataFrame, path: str) -> DataFrame:
    """Upsert an extract's daily metrics and return the updated table.

    The extract must be complete for its dates, because its metrics overwrite the existing rows.
    """
    spark = play.sparkSession
    metrics = activity.daily_metrics(play)
    is_initial_load = not VersionedFolder(spark, path).exists()
    existing = (
        empty_dataframe(spark, metrics.schema)
        if is_initial_load
        else read_current(spark, path)
    )
    return replace_table(merges.upsert(existing, metrics, DOMAIN_DAY_KEYS), path)


def rolling_active_players(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute exact daily, weekly and monthly active players and stickiness per game."""
    return activity.count_rolling_active_players(_read_play_or_daily(spark, data_dir))


def approx_active_players(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write player sketches per date, game and domain, then estimate active players from them."""
    daily_sketches = sketches.player_sketches(read_normal_play(spark, data_dir))
    stored_sketches = replace_table(
        daily_sketches, resolve_output_path(spark, output_dir, "player_sketches")
    )
    return sketches.estimate_active_players(stored_sketches)


def weighted_rtp_rollup(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare bet-weighted RTP with the dashboard's unweighted mean by game, domain and overall."""
    return activity.weighted_rtp_rollup(read_normal_play(spark, data_dir))


def late_row_restatement(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare published and restated daily metrics for dates with late-arriving rows."""
    return activity.late_row_restatement(read_normal_play(spark, data_dir))


def _read_play_or_daily(spark: SparkSession, data_dir: Location) -> DataFrame:
    play = read_normal_play(spark, data_dir)
    daily = read_player_daily(spark, data_dir)
    return activity.select_source_per_game(
        play, activity.daily_to_play_schema(daily), play
    )
