"""Schema-aware readers for the upstream tables.

``data_dir`` is either a directory containing ``<table>.parquet``, or ``catalog:<database>`` for
tables in the session's catalog. Catalog tables expose their layout to Spark, so bucketing them by
``player_id`` avoids shuffles by player. Wrap either form in :class:`OneGame` to read
only one game's rows.

Upstream writes NaN for a missing measure. Spark propagates NaN through sums and sorts it above
every number, so these readers convert it to null. All operators expect this normalization.
"""

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, nanvl

from reeltally.keys import GAME_KEY
from reeltally.sources.schemas import (
    COHORT_BASE,
    DOUBLE,
    MECHANISM_STATS,
    PLAYER_DAILY,
    Table,
)

# Analyses of the wide source include only real-money play in the base game.
NORMAL_MODE = "Normal"

WIDE = "wide"
COHORT = "cohort"

CATALOG_PREFIX = "catalog:"
SOURCE_TABLES = {
    table.name: table for table in (MECHANISM_STATS, PLAYER_DAILY, COHORT_BASE)
}


class OneGame(NamedTuple):
    """A source location whose tables are filtered to one game at scan time."""

    data_dir: str
    game_id: str


Location = str | OneGame


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: Location, table: Table) -> DataFrame:
    """Read a table with its stored schema instead of the declared one."""
    return _scan(spark.read, data_dir, table)


def read_table(spark: SparkSession, data_dir: Location, table: Table) -> DataFrame:
    """Read a table with its declared schema, without normalizing values."""
    return _scan(spark.read, data_dir, table, declared=True)


def _scan(
    reader: DataFrameReader, data_dir: Location, table: Table, declared: bool = False
) -> DataFrame:
    if isinstance(data_dir, OneGame):
        df = _scan(reader, data_dir.data_dir, table, declared)
        return df.filter(col(GAME_KEY) == data_dir.game_id)
    if data_dir.startswith(CATALOG_PREFIX):
        df = reader.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{table.name}")
        return table.conform(df) if declared else df
    return (reader.schema(table.schema) if declared else reader).parquet(
        table_path(data_dir, table)
    )


def nan_to_null(rows: DataFrame) -> DataFrame:
    null_value = lit(None)
    double_cols = [column.name for column in rows.schema if column.dataType == DOUBLE]
    return rows.withColumns({name: nanvl(name, null_value) for name in double_cols})


def filter_normal_play(mechanism_stats: DataFrame) -> DataFrame:
    """Filter the wide source to normal mode. The mode must match exactly."""
    return mechanism_stats.filter(col("mode") == NORMAL_MODE)


def read_mechanism_stats(spark: SparkSession, data_dir: Location) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, MECHANISM_STATS))


def read_normal_play(spark: SparkSession, data_dir: Location) -> DataFrame:
    return filter_normal_play(read_mechanism_stats(spark, data_dir))


def read_player_daily(spark: SparkSession, data_dir: Location) -> DataFrame:
    return nan_to_null(read_table(spark, data_dir, PLAYER_DAILY))


def read_cohort_base(spark: SparkSession, data_dir: Location) -> DataFrame:
    return read_table(spark, data_dir, COHORT_BASE)


class Sources:
    """The three source tables used to build the summary tables.

    Each is loaded lazily by name, so a job does not list files for tables it never reads.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    @classmethod
    def of(
        cls, mechanism_stats: DataFrame, player_daily: DataFrame, cohort_base: DataFrame
    ) -> "Sources":
        tables = dict(zip(SOURCE_TABLES, (mechanism_stats, player_daily, cohort_base)))
        return cls(lambda name: tables[name])

    @classmethod
    def read(cls, spark: SparkSession, data_dir: Location) -> "Sources":
        return cls(
            lambda name: nan_to_null(read_table(spark, data_dir, SOURCE_TABLES[name]))
        )

    @property
    def mechanism_stats(self) -> DataFrame:
        return self.table(MECHANISM_STATS.name)

    @property
    def player_daily(self) -> DataFrame:
        return self.table(PLAYER_DAILY.name)

    @property
    def cohort_base(self) -> DataFrame:
        return self.table(COHORT_BASE.name)

    @property
    def play(self) -> DataFrame:
        return filter_normal_play(self.mechanism_stats)

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> "Sources":
        """Apply the same transformation to all three tables."""
        return Sources(lambda name: transform_fn(self.table(name)))

    def of_games(self, game_filter: Callable[[DataFrame], DataFrame]) -> "Sources":
        """Apply ``game_filter``, which must accept any DataFrame with a ``game_id`` column."""
        return self.transform(game_filter)
