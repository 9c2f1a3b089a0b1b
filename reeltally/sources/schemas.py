"""Schema definitions for all input and output tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, primary key and any database defaults."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    defaults: Mapping[str, int] = field(default_factory=dict)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.select(
            *(col(column.name).cast(column.dataType) for column in self.schema)
        )


# The wide source: play by mode, often several rows per player-day, and upstream retention flags.
MECHANISM_STATS = Table(
    "mechanism_stats",
    columns(
        game_id=STRING,
        player_id=BIGINT,
        date=DATE,
        domain=STRING,
        mode=STRING,
        daily_spin_cnt=BIGINT,
        daily_total_bet=DOUBLE,
        daily_avg_bet=DOUBLE,
        daily_rtp=DOUBLE,
        loaded_at=TIMESTAMP,
    ),
)
RETENTION_FLAGS = Table(
    "retention_flags",
    columns(game_id=STRING, player_id=BIGINT, date=DATE, d1=INT, d7=INT),
)

# The cohort source: daily rows across all modes with balances, and upstream cohort memberships.
PLAYER_DAILY = Table(
    "player_daily",
    columns(
        game_id=STRING,
        player_id=BIGINT,
        date=DATE,
        domain=STRING,
        spin_count=BIGINT,
        avg_bet=DOUBLE,
        rtp=DOUBLE,
        win_ratio=DOUBLE,
        entry_balance=DOUBLE,
        exit_balance=DOUBLE,
        free_game_count=BIGINT,
        bonus_game_count=BIGINT,
        login_count_d7=BIGINT,
        stay=INT,
        loaded_at=TIMESTAMP,
    ),
)
COHORT_BASE = Table(
    "cohort_base",
    columns(game_id=STRING, player_id=BIGINT, cohort_day=DATE, day_index=INT),
)

# Control tables: games to refresh, players to trace and dashboard requests.
GAME_SOURCES = Table(
    "game_sources", columns(game_id=STRING, source_kind=STRING, source_path=STRING)
)
TRACED_PLAYERS = Table("traced_players", columns(game_id=STRING, player_id=BIGINT))
DASHBOARD_REQUESTS = Table(
    "dashboard_requests",
    columns(
        request_id=BIGINT,
        endpoint=STRING,
        game_id=STRING,
        domain=STRING,
        date_from=STRING,
        date_to=STRING,
        max_day=STRING,
    ),
)

# The dashboard's eleven summary tables, in publication order.
MART_TABLES = {
    table.name: table
    for table in (
        Table(
            "games",
            columns(
                game_id=STRING,
                date_from=DATE,
                date_to=DATE,
                has_wide=INT,
                has_cohort=INT,
                has_fdr=INT,
            ),
            key=("game_id",),
            defaults={"has_wide": 0, "has_cohort": 0, "has_fdr": 0},
        ),
        Table(
            "domains", columns(game_id=STRING, domain=STRING), key=("game_id", "domain")
        ),
        Table(
            "dau_daily",
            columns(date=DATE, game_id=STRING, domain=STRING, player_count=BIGINT),
            key=("date", "game_id", "domain"),
        ),
        Table(
            "rtp_daily",
            columns(
                date=DATE,
                game_id=STRING,
                domain=STRING,
                avg_rtp=DOUBLE,
                total_bet=DOUBLE,
                avg_bet=DOUBLE,
                total_spins=BIGINT,
            ),
            key=("date", "game_id", "domain"),
        ),
        Table(
            "cohort_matrix",
            columns(
                game_id=STRING,
                cohort_day=DATE,
                day_index=INT,
                cohort_size=BIGINT,
                retention_rate=DOUBLE,
            ),
            key=("game_id", "cohort_day", "day_index"),
        ),
        Table(
            "segment_cross",
            columns(
                game_id=STRING,
                day_seg=STRING,
                spin_seg=STRING,
                player_count=BIGINT,
                player_pct=DOUBLE,
                total_bet=DOUBLE,
                bet_pct=DOUBLE,
                avg_bet_per_player=DOUBLE,
            ),
            key=("game_id", "day_seg", "spin_seg"),
        ),
        Table(
            "churn_overview",
            columns(
                game_id=STRING,
                total_players=BIGINT,
                churned_players=BIGINT,
                active_players=BIGINT,
                churn_rate=DOUBLE,
                churn_cutoff=DATE,
            ),
            key=("game_id",),
        ),
        Table(
            "churn_exit_type",
            columns(
                game_id=STRING,
                exit_type=STRING,
                label=STRING,
                player_count=BIGINT,
                pct=DOUBLE,
            ),
            key=("game_id", "exit_type"),
        ),
        Table(
            "churn_last_days",
            columns(
                game_id=STRING,
                day_rank=INT,
                n_players=BIGINT,
                avg_win_ratio=DOUBLE,
                avg_exit_balance=DOUBLE,
                pct_losing=DOUBLE,
            ),
            key=("game_id", "day_rank"),
        ),
        Table(
            "fdr_overview",
            columns(
                game_id=STRING,
                total_records=BIGINT,
                retained=BIGINT,
                not_retained=BIGINT,
                retention_pct=DOUBLE,
                avg_spin_ret=DOUBLE,
                avg_spin_not=DOUBLE,
                med_spin_ret=DOUBLE,
                med_spin_not=DOUBLE,
                avg_rtp_ret=DOUBLE,
                avg_rtp_not=DOUBLE,
            ),
            key=("game_id",),
        ),
        Table(
            "fdr_segments",
            columns(
                game_id=STRING,
                seg_type=STRING,
                seg_order=INT,
                seg_label=STRING,
                retained=BIGINT,
                not_retained=BIGINT,
                retention_pct=DOUBLE,
                avg_rtp_ret=DOUBLE,
                avg_rtp_not=DOUBLE,
            ),
            key=("game_id", "seg_type", "seg_label"),
        ),
    )
}

# Source metadata for each game's summary rows. It is stored in the mart but never exported.
INTAKE = Table(
    "intake",
    columns(game_id=STRING, table_name=STRING, n_rows=BIGINT, last_loaded_at=TIMESTAMP),
    key=("game_id", "table_name"),
)
