"""Jobs that compute entry days and first-day retention (FDR)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reeltally.keys import GAME_KEY, PLAYER_DAY_KEYS
from reeltally.operators import calendars, entries, first_day, returns
from reeltally.plans.refresh import store_table
from reeltally.sources.inputs import Location, read_normal_play, read_player_daily
from reeltally.sources.parallel import run_concurrently
from reeltally.sources.reports import read_csv, write_csv, write_json
from reeltally.sources.schemas import BIGINT, DOUBLE, STRING, columns
from reeltally.sources.scratch import materialize, resolve_output_path
from reeltally.sources.versions import VersionedFolder

# Names and schemas of the two saved studies, and the columns renamed in their CSV headers.
SPIN_STUDY = "first_day_spin"
RTP_STUDY = "first_day_rtp"
CSV_SCHEMAS = {
    SPIN_STUDY: columns(
        game_id=STRING,
        spin_seg=STRING,
        group=STRING,
        count=BIGINT,
        avg_rtp=DOUBLE,
        pct_within_seg=DOUBLE,
        pct_within_group=DOUBLE,
    ),
    RTP_STUDY: columns(
        game_id=STRING, rtp_seg=STRING, group=STRING, count=BIGINT, pct=DOUBLE
    ),
}
CSV_HEADINGS = {"outcome": "group", "entries": "count"}
DISTRIBUTIONS = {
    SPIN_STUDY: first_day.spin_distribution,
    RTP_STUDY: first_day.rtp_distribution,
}


def entries_by_gap(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Derive new and returning players' entry days from activity gaps, with next-day outcomes."""
    play_df = read_normal_play(spark, data_dir)
    entries_df = entries.wide_entries(play_df, exact_spins=True)
    return entries.censor_last_date_outcomes(entries_df, play_df).drop("total_bet")


def entries_uncensored(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the saved studies' entry days. Entries on a game's last date count as not retained."""
    entries_df = entries.wide_entries(
        read_normal_play(spark, data_dir), exact_spins=True
    )
    return entries_df.select(
        *PLAYER_DAY_KEYS, "spins", "rtp", "total_bet", "returned_next_day"
    )


def entries_by_login_count(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Derive entry days from the upstream login count, with their observed next-day outcomes."""
    return entries.entries_by_login_count(read_player_daily(spark, data_dir)).select(
        *PLAYER_DAY_KEYS,
        "spin_count",
        "rtp",
        "win_ratio",
        "avg_bet",
        "stay",
        "returned_next_day"
    )


def fdr_overview(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Store ``fdr_overview``: the first-day retention rate and play metrics for each outcome."""
    return store_table(spark, data_dir, output_dir, "fdr_overview")


def fdr_segments(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Store ``fdr_segments``: first-day retention by the entry day's spins and by its RTP."""
    return store_table(spark, data_dir, output_dir, "fdr_segments")


def fdr_coverage(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Count entry days with a known next-day outcome and those censored by the extract's end."""
    return first_day.outcome_coverage(
        entries.entries_by_login_count(read_player_daily(spark, data_dir))
    )


def fdr_by_domain(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute first-day retention by domain from the cohort source."""
    entries_df = entries.entries_by_login_count(read_player_daily(spark, data_dir))
    return first_day.retention_by_domain(entries.filter_known_outcomes(entries_df))


def fdr_outcome_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Summarize spins, RTP and stakes of the cohort source's entry days by retention outcome."""
    outcomes_df = entries.cohort_source_outcomes(read_player_daily(spark, data_dir))
    return first_day.stake_profile(outcomes_df)


def fdr_report_json(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON report per game on the cohort source's first-day retention and its bins."""
    outcomes_df = materialize(
        entries.cohort_source_outcomes(read_player_daily(spark, data_dir))
    )
    reports_df = first_day.study_report(
        first_day.overview(outcomes_df), first_day.segments(outcomes_df)
    )
    return write_json(reports_df, resolve_output_path(spark, output_dir, "fdr_report"))


def first_day_outcome_profile(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Summarize spins, RTP and bets of the wide source's entry days by retention outcome."""
    return first_day.volume_profile(
        entries.wide_entries(read_normal_play(spark, data_dir))
    )


def first_day_spin_csv(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write the wide source's entry counts by spin bin and outcome to CSV, and read them back."""
    path = resolve_output_path(spark, output_dir, SPIN_STUDY)
    _save_study(_bin_counts(spark, data_dir), SPIN_STUDY, path)
    return _load_study(spark, CSV_SCHEMAS[SPIN_STUDY], path)


def first_day_rtp_csv(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write the wide source's entry counts by RTP bin and outcome to CSV, and read them back."""
    path = resolve_output_path(spark, output_dir, RTP_STUDY)
    # Replace spins with a literal so that the source column is pruned from the scan.
    entries_df = entries.wide_entries(read_normal_play(spark, data_dir)).withColumn(
        "spins", lit(0)
    )
    _save_study(first_day.bin_counts(entries_df), RTP_STUDY, path)
    return _load_study(spark, CSV_SCHEMAS[RTP_STUDY], path)


def first_day_outcome_pivot(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Pivot both studies on retention outcome, returning one row per bin."""
    counts = materialize(_bin_counts(spark, data_dir))
    return first_day.pivot_outcomes(
        *(distribution_fn(counts) for distribution_fn in DISTRIBUTIONS.values())
    )


def first_day_summary_json(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON retention report per game from the two saved studies.

    If ``output_dir`` contains complete versions of both, they are reused even if stale. Otherwise
    both are computed and saved first.
    """
    paths = {
        study: resolve_output_path(spark, output_dir, study) for study in CSV_SCHEMAS
    }
    if not all(VersionedFolder(spark, path).exists() for path in paths.values()):
        counts = materialize(_bin_counts(spark, data_dir))
        run_concurrently(
            spark,
            [
                partial(_save_study, counts, *study_and_path)
                for study_and_path in paths.items()
            ],
        )
    study_dfs = [
        _load_study(spark, CSV_SCHEMAS[study], path) for study, path in paths.items()
    ]
    reports_df = first_day.retention_summary(first_day.pivot_outcomes(*study_dfs))
    return write_json(
        reports_df, resolve_output_path(spark, output_dir, "first_day_summary")
    )


def retention_by_player_type(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compare first-day retention between new and returning players."""
    return returns.retention_by_player_type(
        entries.entries_by_gap(_read_active_days(spark, data_dir))
    )


def retention_by_gap(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute next-day retention of returning players by length of inactivity."""
    return returns.retention_by_gap(
        entries.entries_by_gap(_read_active_days(spark, data_dir))
    )


def new_player_daily_retention(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute day-1 retention of each day's new players, with its range and median per game."""
    return returns.new_player_retention(
        returns.returns_by_date(_read_active_days(spark, data_dir))
    )


def retention_decomposition(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute next-day retention per date, split between entry players and regular players."""
    return returns.retention_decomposition(
        returns.returns_by_date(_read_active_days(spark, data_dir))
    )


def _read_active_days(spark: SparkSession, data_dir: Location) -> DataFrame:
    return calendars.get_active_days(read_normal_play(spark, data_dir))


def _bin_counts(spark: SparkSession, data_dir: Location) -> DataFrame:
    return first_day.bin_counts(entries.wide_entries(read_normal_play(spark, data_dir)))


def _save_study(counts: DataFrame, study: str, path: str) -> None:
    distribution_df = DISTRIBUTIONS[study](counts).withColumnsRenamed(CSV_HEADINGS)
    write_csv(
        distribution_df.select(*CSV_SCHEMAS[study].names).sortWithinPartitions(
            GAME_KEY
        ),
        path,
    )


def _load_study(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    header_to_column = {header: name for name, header in CSV_HEADINGS.items()}
    return read_csv(spark, path, schema).withColumnsRenamed(header_to_column)
