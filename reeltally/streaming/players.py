"""Streaming per-player tables.

These tables are as large as their sources, so they are not duplicated in Spark's state store. Each
micro-batch is reduced independently, then combined with existing rows by the table's merge logic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, struct
from pyspark.sql.types import ArrayType

from reeltally.keys import (
    BY_PLAYER,
    GAME_KEY,
    GAME_DAY_KEYS,
    PLAYER_KEYS,
    PLAYER_DAY_KEYS,
)
from reeltally.operators.activity import get_latest_revisions
from reeltally.operators.churn import with_cutoff
from reeltally.operators.entries import (
    summarize_spells,
    merge_spells,
    to_single_day_spells,
)
from reeltally.operators.lookups import game_end_dates
from reeltally.sources.inputs import filter_normal_play
from reeltally.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    MECHANISM_STATS,
    PLAYER_DAILY,
    STRING,
    TIMESTAMP,
    columns,
)
from reeltally.streaming.base import StreamingTable

MAX_PARTS = 16


class LivePlayerDaily(StreamingTable):
    """Daily player records, deduplicated to the latest revision per player, date and domain."""

    feeds = (PLAYER_DAILY,)
    max_parts = MAX_PARTS
    scopes = (PLAYER_DAY_KEYS, GAME_DAY_KEYS)
    schema = columns(
        game_id=STRING,
        player_id=BIGINT,
        date=DATE,
        domain=STRING,
        spin_count=BIGINT,
        avg_bet=DOUBLE,
        rtp=DOUBLE,
        win_ratio=DOUBLE,
        exit_balance=DOUBLE,
        loaded_at=TIMESTAMP,
    )

    def changes(self, player_daily: DataFrame) -> DataFrame:
        return player_daily.select(*self.schema.names)

    def merge(self, df: DataFrame) -> DataFrame:
        return get_latest_revisions(df)


class LiveChurn(StreamingTable):
    """Churned players, with their last active date and minimum exit balance on that date.

    Every player's last active date is stored and the churn cutoff is applied at read time, so
    returning players drop out of the result and advancing the cutoff requires no rewrites.
    """

    feeds = (PLAYER_DAILY,)
    max_parts = MAX_PARTS
    scopes = (PLAYER_KEYS, [GAME_KEY])
    schema = columns(game_id=STRING, player_id=BIGINT, date=DATE, exit_balance=DOUBLE)

    def changes(self, player_daily: DataFrame) -> DataFrame:
        return player_daily.select(*self.schema.names)

    def merge(self, df: DataFrame) -> DataFrame:
        # Negate the balance so max() picks the lowest one while still preferring non-null values.
        latest = F.max(struct("date", (-col("exit_balance")).alias("negated")))
        return df.groupBy(*BY_PLAYER).agg(
            latest["date"].alias("date"), (-latest["negated"]).alias("exit_balance")
        )

    def read(self) -> DataFrame:
        return (
            with_cutoff(self.stored.read(), game_end_dates(self.stored.unmerged()))
            .filter(col("date") < col("cutoff"))
            .select(
                *PLAYER_KEYS,
                col("date").alias("last_date"),
                datediff("game_end", "date").alias("days_absent"),
                "exit_balance",
            )
        )


class LivePlaySpells(StreamingTable):
    """Play spells, from an entry day until a week of inactivity. Late data can merge two spells."""

    feeds = (MECHANISM_STATS,)
    max_parts = MAX_PARTS
    scopes = (PLAYER_KEYS, [GAME_KEY])
    schema = columns(
        game_id=STRING,
        player_id=BIGINT,
        start_date=DATE,
        end_date=DATE,
        dates=ArrayType(DATE),
        total_spins=BIGINT,
    )

    def changes(self, mechanism_stats: DataFrame) -> DataFrame:
        return filter_normal_play(mechanism_stats)

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return to_single_day_spells(batch_df)

    def merge(self, df: DataFrame) -> DataFrame:
        return merge_spells(df)

    def read(self) -> DataFrame:
        return summarize_spells(self.stored.read())
