"""Streaming aggregates. Spark's state store tracks players; stored tables hold running totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    current_timestamp,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from reeltally.keys import (
    BY_PLAYER,
    COHORT_CELL_KEYS,
    DOMAIN_DAY_KEYS,
    GAME_KEY,
    GAME_DAY_KEYS,
    PLAYER_DAY_KEYS,
)
from reeltally.operators.calendars import explode_active_dates
from reeltally.operators.cohorts import STORED_HORIZON, with_retention_rates
from reeltally.operators.returns import returns_by_date
from reeltally.sources.inputs import filter_normal_play
from reeltally.sources.schemas import (
    BIGINT,
    COHORT_BASE,
    DATE,
    DOUBLE,
    INT,
    MECHANISM_STATS,
    PLAYER_DAILY,
    STRING,
    columns,
)
from reeltally.streaming.base import (
    BATCH_TIME,
    StreamingTotalsTable,
    deduplicate_rows,
    is_new_in_batch,
    deduplicate_keys,
    with_batch_time,
)


class LiveDailyMetrics(StreamingTotalsTable):
    """Active player counts and betting metrics per date, game and domain.

    Every row contributes to the sums, but each player is counted only once per group.
    """

    feeds = (MECHANISM_STATS,)
    keys = DOMAIN_DAY_KEYS
    schema = columns(
        date=DATE,
        game_id=STRING,
        domain=STRING,
        player_count=BIGINT,
        total_bet=DOUBLE,
        total_spins=BIGINT,
        rtp_sum=DOUBLE,
        rtp_count=BIGINT,
        stake_sum=DOUBLE,
        stake_count=BIGINT,
    )

    def changes(self, mechanism_stats: DataFrame) -> DataFrame:
        normal_play_df = filter_normal_play(mechanism_stats)
        player_counts_df = deduplicate_keys(
            normal_play_df, [*DOMAIN_DAY_KEYS, "player_id"]
        ).select(*DOMAIN_DAY_KEYS, lit(1).alias("player_count"))
        bet_metrics_df = normal_play_df.select(
            *DOMAIN_DAY_KEYS,
            col("daily_total_bet").alias("total_bet"),
            col("daily_spin_cnt").alias("total_spins"),
            col("daily_rtp").alias("rtp_sum"),
            isnotnull("daily_rtp").cast("int").alias("rtp_count"),
            col("daily_avg_bet").alias("stake_sum"),
            isnotnull("daily_avg_bet").cast("int").alias("stake_count"),
        )
        return player_counts_df.unionByName(bet_metrics_df, allowMissingColumns=True)

    def read(self) -> DataFrame:
        return self.stored.read().select(
            *DOMAIN_DAY_KEYS,
            "player_count",
            try_divide("rtp_sum", "rtp_count").alias("avg_rtp"),
            "total_bet",
            try_divide("stake_sum", "stake_count").alias("avg_bet"),
            "total_spins",
        )


class LiveCohortMatrix(StreamingTotalsTable):
    """Cohort matrix. Only sizes are stored, so a late day-0 row corrects all its cohort's rates."""

    feeds = (COHORT_BASE,)
    keys = COHORT_CELL_KEYS
    schema = columns(game_id=STRING, cohort_day=DATE, day_index=INT, cohort_size=BIGINT)

    def changes(self, cohort_base: DataFrame) -> DataFrame:
        members_df = cohort_base.filter(col("day_index") <= STORED_HORIZON)
        new_members_df = deduplicate_keys(members_df, [*COHORT_CELL_KEYS, "player_id"])
        return new_members_df.select(*COHORT_CELL_KEYS, lit(1).alias("cohort_size"))

    def read(self) -> DataFrame:
        return with_retention_rates(self.stored.read())


class LiveEntryRetention(StreamingTotalsTable):
    """Entry counts and next-day retention per date.

    Late data can invalidate an entry or change its type or outcome. For each player in a
    micro-batch, the counts from their previous activity calendar are therefore retracted and the
    updated counts are added. Each date is stored once per player, so state size is bounded by the
    number of dates rather than the number of batches.
    """

    feeds = (MECHANISM_STATS,)
    keys = GAME_DAY_KEYS
    schema = columns(
        game_id=STRING, date=DATE, entries=BIGINT, new_entries=BIGINT, retained=BIGINT
    )

    def changes(self, mechanism_stats: DataFrame) -> DataFrame:
        player_activity_df = (
            with_batch_time(
                deduplicate_rows(
                    filter_normal_play(mechanism_stats).select(*PLAYER_DAY_KEYS)
                )
            )
            .groupBy(*BY_PLAYER)
            .agg(collect_set(struct("date", BATCH_TIME)).alias("seen"))
            .withColumn("now", current_timestamp())
        )
        snapshots = {
            "before": F.filter("seen", lambda record: record[BATCH_TIME] != col("now")),
            "after": col("seen"),
        }
        calendar_cols = [
            sort_array(array_distinct(snapshot["date"])).alias(name)
            for name, snapshot in snapshots.items()
        ]
        return player_activity_df.select(GAME_KEY, *calendar_cols)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        calendars_df = batch_df.unpivot(
            GAME_KEY, ["before", "after"], "moment", "dates"
        )
        sign = when(col("moment") == "after", 1).otherwise(-1)
        return returns_by_date(
            explode_active_dates(calendars_df), [*GAME_DAY_KEYS, "moment"]
        ).select(
            *GAME_DAY_KEYS,
            (sign * col("entry_players")).alias("entries"),
            (sign * col("new_players")).alias("new_entries"),
            (sign * col("entry_returned")).alias("retained"),
        )

    def read(self) -> DataFrame:
        """Return dates with entries. Other dates are stored to determine each game's last date."""
        outcome_known = col("date") < F.max("date").over(Window.partitionBy(GAME_KEY))
        counts_df = self.stored.read().withColumn(
            "retained", when(outcome_known, col("retained"))
        )
        return counts_df.filter(col("entries") > 0)


class LiveSourceMatch(StreamingTotalsTable):
    """Count of players present in both sources per game and date, regardless of arrival delay.

    Aggregating the union of both sources keeps one state row per player-day, whereas a
    stream-stream join would buffer every row and fan out on duplicates.
    """

    feeds = (MECHANISM_STATS, PLAYER_DAILY)
    keys = GAME_DAY_KEYS
    schema = columns(game_id=STRING, date=DATE, matched_players=BIGINT)

    def changes(self, mechanism_stats: DataFrame, player_daily: DataFrame) -> DataFrame:
        wide_df = filter_normal_play(mechanism_stats).select(
            *PLAYER_DAY_KEYS, lit(True).alias("is_wide")
        )
        combined_df = wide_df.unionByName(
            player_daily.select(*PLAYER_DAY_KEYS, lit(False).alias("is_wide"))
        )
        # Each flag is null until the player-day appears in the corresponding source.
        source_conditions = {"wide_new": col("is_wide"), "daily_new": ~col("is_wide")}
        flags = [
            is_new_in_batch(when(condition, col(BATCH_TIME))).alias(name)
            for name, condition in source_conditions.items()
        ]
        return (
            with_batch_time(combined_df)
            .groupBy(*PLAYER_DAY_KEYS)
            .agg(*flags)
            .dropna(subset=list(source_conditions))
            .filter(col("wide_new") | col("daily_new"))
            .select(*GAME_DAY_KEYS, lit(1).alias("matched_players"))
        )
