"""Build the dashboard's eleven summary tables, for all games or only for those that changed."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltally.keys import GAME_KEY
from reeltally.operators import (
    activity,
    churn,
    cohorts,
    entries,
    first_day,
    outlines,
    segments,
)
from reeltally.operators.calendars import ActivityCalendars
from reeltally.operators.lookups import game_end_dates, materialize_lookup, of_games
from reeltally.sources.extracts import filter_registered_games
from reeltally.sources.inputs import Location, Sources, read_table
from reeltally.sources.mart import STORED_TABLES, Mart
from reeltally.sources.parallel import TableBuilder, build_and_store, once
from reeltally.sources.schemas import GAME_SOURCES, INTAKE
from reeltally.sources.scratch import materialize, resolve_output_path
from reeltally.sources.versions import replace_table


class SourceAggregates:
    """Source aggregations from which the summary tables are derived.

    Each reads only the data its own tables need, which is cheapest when building a few tables.
    """

    def __init__(self, sources: Sources) -> None:
        self.sources = sources
        # Raw or pre-aggregated rows that cover the sources' games, dates and domains.
        self.outline = sources
        self.calendars = once(lambda: ActivityCalendars(sources.player_daily))
        self.wide_betting = once(
            lambda: materialize(activity.daily_betting(sources.play))
        )

    def games(self) -> DataFrame:
        return activity.build_game_catalog(
            self.outline.mechanism_stats,
            self.outline.player_daily,
            self.outline.cohort_base,
        )

    def domains(self) -> DataFrame:
        return activity.build_domain_catalog(
            self.outline.play, self.outline.player_daily
        )

    def daily_players(self) -> DataFrame:
        fallback = activity.daily_to_play_schema(self.sources.player_daily)
        play = activity.select_source_per_game(
            self.sources.play, fallback, self.wide_betting()
        )
        return activity.daily_players(play)

    def daily_betting(self) -> DataFrame:
        wide = self.wide_betting()
        return activity.select_source_per_game(wide, self.cohort_betting(), wide)

    def cohort_betting(self) -> DataFrame:
        return activity.daily_betting(
            activity.daily_to_play_schema(self.sources.player_daily)
        )

    def cohort_matrix(self) -> DataFrame:
        return cohorts.cohort_matrix(self.sources.cohort_base)

    def player_totals(self) -> DataFrame:
        return segments.player_totals(self.sources.play)

    def last_seen(self) -> DataFrame:
        return churn.last_seen(self.sources.player_daily)

    def game_ends(self) -> DataFrame:
        return game_end_dates(self.sources.player_daily)

    def exit_summary(self) -> DataFrame:
        return churn.exit_summary(self.sources.player_daily, game_ends=self.game_ends())

    def entry_outcomes(self) -> DataFrame:
        play = self.sources.play
        daily = self.sources.player_daily
        return entries.dashboard_outcomes(
            play, daily, self.calendars(), self.outline.play
        )

    def intake(self) -> DataFrame:
        with_counts = self.sources.transform(
            lambda rows: rows.withColumn("n_rows", lit(1))
        )
        return outlines.intake(with_counts)


class SharedSourceAggregates(SourceAggregates):
    """Aggregations for building all tables, reusing source summaries and activity calendars."""

    def __init__(self, sources: Sources) -> None:
        super().__init__(sources)
        self.outline = outlines.summarize_sources(sources)
        self.wide_betting = lambda: self.outline.play

    def cohort_betting(self) -> DataFrame:
        return self.outline.player_daily

    def cohort_matrix(self) -> DataFrame:
        return cohorts.with_retention_rates(self.outline.cohort_base)

    def last_seen(self) -> DataFrame:
        return churn.churn_status_from_calendars(self.calendars())

    def game_ends(self) -> DataFrame:
        return self.calendars().game_ends

    def intake(self) -> DataFrame:
        return outlines.intake(self.outline)


@dataclass(frozen=True)
class BuildSpec:
    """A :class:`SourceAggregates` method name and the transforms that derive tables from it.

    An aggregate shared by several tables is materialized first.
    """

    source: str
    tables: Mapping[str, Callable[[DataFrame], DataFrame]]

    def build(
        self, aggregates: SourceAggregates, names: Collection[str]
    ) -> dict[str, DataFrame]:
        requested = [name for name in self.tables if name in names]
        df = getattr(aggregates, self.source)()
        if len(requested) > 1:
            df = materialize(df)
        return {
            name: STORED_TABLES[name].conform(self.tables[name](df))
            for name in requested
        }


def _identity(rows: DataFrame) -> DataFrame:
    return rows


RECIPES = (
    BuildSpec("games", {"games": _identity}),
    BuildSpec("domains", {"domains": _identity}),
    BuildSpec("daily_players", {"dau_daily": _identity}),
    BuildSpec("daily_betting", {"rtp_daily": _identity}),
    BuildSpec("cohort_matrix", {"cohort_matrix": _identity}),
    BuildSpec("player_totals", {"segment_cross": segments.segment_cross}),
    BuildSpec("last_seen", {"churn_overview": churn.churn_overview}),
    BuildSpec(
        "exit_summary",
        {"churn_exit_type": churn.exit_types, "churn_last_days": churn.last_days_trend},
    ),
    BuildSpec(
        "entry_outcomes",
        {"fdr_overview": first_day.overview, "fdr_segments": first_day.segments},
    ),
    BuildSpec("intake", {INTAKE.name: _identity}),
)


def create_table_builders(
    aggregates: SourceAggregates, names: Collection[str] = tuple(STORED_TABLES)
) -> list[TableBuilder]:
    """Return independent builders that together produce the named tables."""
    return [
        partial(spec.build, aggregates, names)
        for spec in RECIPES
        if any(name in names for name in spec.tables)
    ]


def store_tables(
    spark: SparkSession, sources: Sources, output_dir: str | None, *names: str
) -> list[DataFrame]:
    """Build the named summary tables, write each separately and return the stored tables."""

    def write_table(name: str, rows: DataFrame) -> DataFrame:
        return replace_table(rows, resolve_output_path(spark, output_dir, name))

    stored = build_and_store(
        spark, create_table_builders(SourceAggregates(sources), names), write_table
    )
    return [stored[name] for name in names]


def store_table(
    spark: SparkSession, data_dir: Location, output_dir: str | None, name: str
) -> DataFrame:
    """Build one summary table from all games in ``data_dir`` and return the stored table."""
    return store_tables(spark, Sources.read(spark, data_dir), output_dir, name)[0]


def read_registered_sources(spark: SparkSession, data_dir: Location) -> Sources:
    """Read each source table, filtered to the games registered for it in ``game_sources``."""
    return filter_registered_games(
        Sources.read(spark, data_dir), read_table(spark, data_dir, GAME_SOURCES)
    )


def refresh(mart: Mart, sources: Sources) -> None:
    """Run a full refresh, replacing every table in the mart."""
    mart.publish(create_table_builders(SharedSourceAggregates(sources)))


def refresh_changed_games(mart: Mart, sources: Sources, since: datetime) -> DataFrame:
    """Rebuild the games with rows loaded at or after ``since``.

    Change detection reads only files that contain such rows. Cohort memberships have no load
    timestamp and cannot trigger a rebuild here; :func:`refresh_stale_games` detects those too.

    Returns the post-refresh row counts per game and table, with a ``refreshed`` flag.
    """
    wide, daily = (
        df.filter(col("loaded_at") >= lit(since)).select(GAME_KEY)
        for df in (sources.mechanism_stats, sources.player_daily)
    )
    return _rebuild_games(mart, sources, wide.union(daily).distinct())


def refresh_stale_games(mart: Mart, sources: Sources) -> DataFrame:
    """Rebuild the games whose row counts or latest load times differ from the mart's records.

    This also detects new cohort memberships, deleted rows and games added to or removed from the
    registry, but not in-place updates. Returns the same output as :func:`refresh_changed_games`.
    """
    stale = outlines.find_changed_games(
        mart.table(INTAKE.name), SourceAggregates(sources).intake()
    )
    return _rebuild_games(mart, sources, stale)


def _rebuild_games(mart: Mart, sources: Sources, games: DataFrame) -> DataFrame:
    """Rebuild each game in full, since one late row can shift the cutoff and change any metric."""
    games = materialize_lookup(games)
    if not games.isEmpty():
        mart.publish(
            create_table_builders(
                SharedSourceAggregates(sources.of_games(of_games(games)))
            ),
            games=games,
        )
    refreshed = games.withColumn("refreshed", lit(True))
    return (
        mart.row_counts_by_game()
        .join(refreshed, GAME_KEY, "left")
        .fillna(False, "refreshed")
    )


def mart_refresh(
    spark: SparkSession, data_dir: Location, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all eleven summary tables from the registered sources and count their rows."""
    mart = Mart(spark, resolve_output_path(spark, output_dir, "mart"))
    refresh(mart, read_registered_sources(spark, data_dir))
    return mart.row_counts()
